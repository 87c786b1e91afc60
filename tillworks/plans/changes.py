"""Change data capture (CDC) for the current fact table and the SCD Type 2 order line history.

Each change record is a full row image or a delete. Records become visible by arrival time and are
ordered by change time, so a late-arriving change never overwrites a newer one. Each run finds the
keys affected by new records, recomputes their rows, and rewrites only the affected partitions.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import HOUR_SECONDS, time_bucket
from tillworks.models.changes import CdcShop, filter_by_arrival_time, is_deletion
from tillworks.models.facts import attach_order, build_fact_subset
from tillworks.models.shop import SourceShopModels, period_labels
from tillworks.operators.joins import prefilter_by_keys, semi_join
from tillworks.operators.rows import deduplicate_by_key, union_all
from tillworks.operators.sequences import (
    SLICE_COLUMN,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from tillworks.period import DEFAULT_PERIOD, Instant, Period, utc_instant
from tillworks.plans.incremental import get_high_watermark
from tillworks.sources.increments import MergedTable, id_bucket
from tillworks.sources.scratch import checkpoint_eagerly
from tillworks.sources.warehouse import Warehouse

# Default schedule: an initial build and three refreshes. The last one simulates a scheduler retry.
REFRESH_PERIODS = tuple(
    Period.of(DEFAULT_PERIOD.cutoff, as_of)
    for as_of in ("2025-07-01", "2025-07-16", "2025-08-01", "2025-08-01")
)
TRACKED_COLUMNS = ("status", "sale_price")


def get_current_fact_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable(warehouse, "fct_order_items_current", partition="order_bucket")


def get_line_history_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable(warehouse, "order_item_history", partition="line_bucket")


def refresh_fact(shop: SourceShopModels, warehouse: Warehouse) -> None:
    """Refresh the current fact table up to the shop's ``as_of``. The first run applies no CDC records."""
    table = get_current_fact_table(warehouse)
    table.finish_saved_run()
    watermark = get_high_watermark(table, shop.period)
    labels = period_labels(shop.period)
    bucket = {table.partition: id_bucket("order_id")}
    if watermark is None:
        table.create(shop.fact.withColumns(bucket), **labels)
    elif watermark < shop.period.as_of:
        order_ids = checkpoint_eagerly(
            _find_affected_orders(
                shop, watermark, changes_from=watermark if table.next_run > 1 else None
            )
        )
        cdc_shop = CdcShop(shop.spark, shop.folder, shop.period, only_orders=order_ids)
        sales = attach_order(cdc_shop.lines, cdc_shop.staged("orders"))
        fact_df = build_fact_subset(
            sales, shop.staged("inventory_items"), shop.hot_units
        )
        table.replace_keys(
            table.next_run,
            order_ids.withColumns(bucket),
            fact_df.withColumns(bucket),
            **labels,
        )


def _find_affected_orders(
    shop: SourceShopModels, watermark: datetime, changes_from: datetime | None
) -> DataFrame:
    """Return IDs of orders that changed, ever contained a changed line, or have rows created since the watermark."""
    as_of = shop.period.as_of
    lines = shop.source("order_items")
    line_changes = shop.source("order_item_changes")
    all_lines = union_all([lines, filter_by_arrival_time(line_changes, None, as_of)])
    all_orders = union_all(
        [
            shop.source("orders"),
            filter_by_arrival_time(shop.source("order_changes"), None, as_of),
        ]
    )
    changed_line_ids = checkpoint_eagerly(
        filter_by_arrival_time(line_changes, changes_from, as_of).select("id")
    )
    is_new = (F.col("created_at") >= watermark) & (F.col("created_at") < as_of)
    affected_dfs = [
        filter_by_arrival_time(shop.source("order_changes"), changes_from, as_of),
        _filter_lines_by_ids(all_lines, changed_line_ids),
        all_orders.filter(is_new),
        all_lines.filter(is_new),
    ]
    return union_all(df.select("order_id") for df in affected_dfs).dropna().distinct()


def _filter_lines_by_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    return semi_join(prefilter_by_keys(lines, ids, "id"), ids, "id")


def refresh_fact_changed_rows(
    spark: SparkSession,
    source: str,
    periods: Sequence[Period] = REFRESH_PERIODS,
    target: str | None = None,
) -> DataFrame:
    """Apply later shipments, returns, corrections, deletes and backdated rows to the stored fact table.

    Refreshing to an ``as_of`` at or before the high watermark is a no-op.
    """
    warehouse = Warehouse(spark, target)
    for period in periods:
        refresh_fact(SourceShopModels(spark, source, period), warehouse)
    return get_current_fact_table(warehouse).read().drop("order_bucket")


def build_line_versions(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each order line's status and price, with their validity intervals.

    The source row is the initial version and has a null ``valid_from``. A change that alters neither
    value creates no version, and a delete only closes the current one. To handle skew, a single
    line's changes can be spread across many tasks.
    """
    state = F.when(~is_deletion(), F.struct(*TRACKED_COLUMNS))
    initial_states = deduplicate_by_key(
        lines.select("id", *TRACKED_COLUMNS), "id"
    ).select("id", F.struct(*TRACKED_COLUMNS).alias("state"))
    updates = changes.groupBy("id", "changed_at").agg(
        F.max_by(state, "change_id").alias("state")
    )
    events = union_all([initial_states, updates]).withColumn(
        SLICE_COLUMN, F.nvl(time_bucket("changed_at", HOUR_SECONDS), F.lit(-(2**62)))
    )

    previous_state_agg = {"previous": max_before(F.struct("changed_at", "state"))}
    with_previous = with_running_aggregates(
        checkpoint_eagerly(events), ["id"], ["changed_at"], previous_state_agg
    )
    transitions = checkpoint_eagerly(
        with_previous.filter(~F.col("state").eqNullSafe(F.col("previous.state"))).drop(
            "previous"
        )
    )
    version_aggs = {
        "versions_before": sum_before(F.isnotnull("state").cast("long")),
        "valid_to": min_after("changed_at"),
    }
    return (
        with_running_aggregates(transitions, ["id"], ["changed_at"], version_aggs)
        .filter(F.isnotnull("state"))
        .select(
            F.col("id").alias("order_item_id"),
            (F.col("versions_before") + 1).alias("version_number"),
            "state.*",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def update_line_history(
    shop: SourceShopModels, warehouse: Warehouse, arrived_before: datetime | None
) -> None:
    """Merge changes received before ``arrived_before`` (all if None), ordering late arrivals by change time."""
    table = get_line_history_table(warehouse)
    lines = shop.source("order_items")
    change_log = shop.source("order_item_changes")
    bucket = {table.partition: id_bucket("order_item_id")}
    table.finish_saved_run()
    if not table.next_run:
        table.create(_build_initial_versions(lines).withColumns(bucket), reached=None)
    watermark = table.labels()["reached"] and utc_instant(table.labels()["reached"])
    if arrived_before is None:
        latest_arrival = change_log.agg(F.max("arrived_at")).toArrow()[0][0].as_py()
        arrived_before = latest_arrival and utc_instant(latest_arrival) + timedelta(
            microseconds=1
        )
    if arrived_before is None or (watermark and watermark >= arrived_before):
        return
    changed_ids = checkpoint_eagerly(
        filter_by_arrival_time(change_log, watermark, arrived_before)
        .select("id")
        .dropna()
        .distinct()
    )
    input_dfs = lines, filter_by_arrival_time(change_log, None, arrived_before)
    versions = build_line_versions(
        *(_filter_lines_by_ids(df, changed_ids) for df in input_dfs)
    )
    keys = changed_ids.toDF("order_item_id").withColumns(bucket)
    table.replace_keys(
        table.next_run,
        keys,
        versions.withColumns(bucket),
        reached=arrived_before.isoformat(),
    )


def _build_initial_versions(lines: DataFrame) -> DataFrame:
    null_timestamp = F.lit(None).cast("timestamp")
    return deduplicate_by_key(lines.select("id", *TRACKED_COLUMNS), "id").select(
        F.col("id").alias("order_item_id"),
        F.lit(1).cast("long").alias("version_number"),
        *TRACKED_COLUMNS,
        null_timestamp.alias("valid_from"),
        null_timestamp.alias("valid_to"),
    )


def snapshot_order_items(
    spark: SparkSession,
    source: str,
    arrived_before: Sequence[Instant | None] = ("2025-07-16", None),
    target: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each order line's status and price for point-in-time queries.

    Runs once per timestamp in ``arrived_before``; None processes all available changes.
    """
    shop = SourceShopModels(spark, source, DEFAULT_PERIOD)
    warehouse = Warehouse(spark, target)
    for upper_bound in arrived_before:
        update_line_history(shop, warehouse, upper_bound and utc_instant(upper_bound))
    return get_line_history_table(warehouse).read().drop("line_bucket")
