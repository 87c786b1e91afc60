"""Erase customer PII from the raw layer while retaining sales records."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.raw import raw_name
from tillworks.models.sessions import filter_session_events
from tillworks.models.shop import SourceShopModels
from tillworks.operators.joins import lookup_join, semi_join
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.plans.load import load_raw
from tillworks.session import run_in_parallel
from tillworks.sources.folders import Folder
from tillworks.sources.rewriting import (
    CHANGED,
    FILE,
    read_table_version,
    rewrite_changed_files,
    with_file_path,
)
from tillworks.sources.scratch import cached, checkpoint_eagerly
from tillworks.sources.warehouse import FINISHED_MARKER_FILE, Warehouse

log = logging.getLogger(__name__)

PII_TABLES = ("users", "orders", "events")
# Allowlist: all other account columns are erased, including any the source adds later.
RETAINED_ACCOUNT_COLUMNS = ("id", "traffic_source", "created_at")
VISITOR_PII_COLUMNS = ("ip_address", "city", "state", "postal_code")


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Erase PII from the stored users, orders and events for each ``user_id`` in ``customers``.

    Previous table versions are also redacted. Only files with PII to erase are rewritten, so the
    operation is idempotent and resumes after an interruption. A later load restores the PII from
    the source, so either erase it there too or run this after every load.
    """
    customers = checkpoint_eagerly(customers.select("user_id").dropna().distinct())
    versions = []
    for table in filter(lambda table: warehouse.holds(raw_name(table)), PII_TABLES):
        for folder in [
            warehouse.folder(raw_name(table)),
            *warehouse.leftovers(raw_name(table)),
        ]:
            if folder.has(FINISHED_MARKER_FILE):
                versions.append((table, folder))
            else:
                log.warning(
                    "%s was never finished and cannot be erased from; delete it",
                    folder.path,
                )

    def redact_version(version: tuple[str, Folder]) -> None:
        table, folder = version
        name = raw_name(table)
        stored_df = read_table_version(folder)
        if table != "events":
            rewrite_changed_files(
                warehouse,
                name,
                stored_df,
                _build_erasure_transform(table, stored_df, customers),
            )
            return
        signed_in, anonymous = _find_erasure_targets(stored_df, customers)
        # Unlike a checkpoint, a cache has size statistics, so Spark can broadcast a few sessions and avoid a shuffle.
        with cached(anonymous):
            transform = _build_erasure_transform(
                table, stored_df, customers, anonymous.select("session_id").distinct()
            )
            rewrite_changed_files(
                warehouse,
                name,
                stored_df,
                transform,
                changed=signed_in.unionByName(anonymous),
            )

    run_in_parallel(warehouse.spark, redact_version, versions)


def _find_erasure_targets(
    stored_df: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the (session, file) pairs to redact, separately for signed-in and anonymous events.

    A session's events from before sign-in also belong to the customer and can be in any file. The
    single scan of the events therefore also records the (session, file) pairs of anonymous events.
    """
    events = with_file_path(stored_df).select(
        "user_id",
        "session_id",
        FILE,
        _any_column_differs(_build_event_redactions()).alias(CHANGED),
    )
    flagged_df = lookup_join(
        events, customers.withColumn("_theirs", F.lit(True)), "user_id"
    )
    is_target = F.isnotnull("_theirs")
    session_files = checkpoint_eagerly(
        flagged_df.filter(is_target | (F.isnull("user_id") & F.col(CHANGED)))
        .drop("user_id")
        .distinct()
    )
    signed_in = session_files.filter(is_target)
    return signed_in.filter(CHANGED), semi_join(
        session_files.filter(~is_target), filter_session_events(signed_in), "session_id"
    )


def _build_erasure_transform(
    table: str,
    stored_df: DataFrame,
    customers: DataFrame,
    sessions: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return the redaction transform for a table. Anonymous events are redacted in the given ``sessions``."""
    null_value = F.lit(None)
    if table == "users":
        redactions = {
            column: null_value
            for column in stored_df.columns
            if column not in RETAINED_ACCOUNT_COLUMNS
        }
        return lambda df: _redact_rows(df, redactions, customers.toDF("id"))
    if table == "orders":
        return lambda df: _redact_rows(df, {"gender": null_value}, customers)
    return lambda df: _redact_rows(df, _build_event_redactions(), customers, sessions)


def _build_event_redactions() -> dict[str, Column]:
    base_uri = F.substring_index(F.substring_index("uri", "?", 1), "#", 1)
    return dict.fromkeys(VISITOR_PII_COLUMNS, F.lit(None)) | {"uri": base_uri}


def _any_column_differs(redactions: Mapping[str, Column]) -> Column:
    differences = F.array(
        *(~F.col(column).eqNullSafe(value) for column, value in redactions.items())
    )
    return F.array_contains(differences, True)


def _redact_rows(
    df: DataFrame,
    redactions: Mapping[str, Column],
    customers: DataFrame,
    sessions: DataFrame | None = None,
) -> DataFrame:
    flagged_df = lookup_join(
        df, customers.withColumn("_theirs", F.lit(True)), customers.columns
    )
    is_target = F.isnotnull("_theirs")
    if sessions is not None:
        flagged_df = lookup_join(
            flagged_df, sessions.withColumn("_their_visit", F.lit(True)), "session_id"
        )
        is_target |= F.isnull("user_id") & F.isnotnull("_their_visit")
    replacements = {
        column: F.when(is_target, value).otherwise(F.col(column))
        for column, value in redactions.items()
    }
    redacted_df = flagged_df.withColumn(
        CHANGED, is_target & _any_column_differs(redactions)
    ).withColumns(replacements)
    return redacted_df.select(*df.columns, CHANGED)


def erase_customer(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Process the source's erasure requests and report each stored row's non-null column count.

    Raw users, orders and events are loaded first if they are missing from the warehouse.
    """
    shop = SourceShopModels(spark, source, period)
    warehouse = Warehouse(spark, target)
    load_raw(
        shop,
        warehouse,
        [table for table in PII_TABLES if not warehouse.holds(raw_name(table))],
    )
    erase_customers(warehouse, shop.source("erasure_requests"))

    def build_report(
        table: str, row_id_column: str, customer_id_column: str
    ) -> DataFrame:
        df = warehouse.read(raw_name(table))
        return df.select(
            F.lit(raw_name(table)).alias("table_name"),
            F.col(row_id_column).alias("row_id"),
            F.col(customer_id_column).alias("customer_id"),
            sum(F.isnotnull(column).cast("long") for column in df.columns).alias(
                "filled_columns"
            ),
            (F.col("uri") if table == "events" else F.lit(None).cast("string")).alias(
                "uri"
            ),
        )

    users = build_report("users", "id", "id")
    orders = build_report("orders", "order_id", "user_id")
    return users.union(orders).union(build_report("events", "id", "user_id"))
