"""End-to-end warehouse build: load, stage and validate the data, then write and validate the revenue fact table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.facts import FACT, FACT_LAYOUT, build_revenue_fact
from tillworks.models.metrics import aggregate_metrics
from tillworks.models.raw import raw_name
from tillworks.models.shop import SourceShopModels, WarehouseShopModels
from tillworks.models.staging import CURRENT_TIMESTAMP_SQL
from tillworks.operators.checks import Check, build_check_report
from tillworks.operators.rows import create_literal_df, union_all
from tillworks.period import DEFAULT_PERIOD, Instant, Period
from tillworks.plans.load import load_raw, run_labels
from tillworks.plans.marts import create_fact_view
from tillworks.plans.stage import create_staging_views
from tillworks.quality.declared import (
    ALL_CHECKS,
    BLOCKING_CHECKS,
    PRIMARY_KEYS,
    MART_CHECKS,
    STAGING_CHECKS,
)
from tillworks.session import run_in_parallel
from tillworks.sources.tables import CATALOG_PREFIX, SOURCE_KEYS, TABLES
from tillworks.sources.views import register_table
from tillworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS_TABLE = "check_results"
FACT_INPUT_TABLES = ("order_items", "inventory_items", "orders")
HEADLINE_METRICS = (
    "items_sold",
    "gross_revenue",
    "gross_margin_pct",
    "return_rate_pct",
    "cancellation_rate_pct",
)


@dataclass(frozen=True)
class BuildOutcome:
    """The result of a build. ``failures`` maps every check that ran to its failure count."""

    warehouse: Warehouse
    period: Period
    published: bool
    failures: dict[Check, int]

    def failed(self, checks: Sequence[Check] = ALL_CHECKS) -> list[Check]:
        return [check for check in checks if self.failures.get(check)]

    def headline_figures(self) -> DataFrame:
        """Return monthly sales, margin, return and cancellation KPIs from the stored fact table."""
        return aggregate_metrics(self.warehouse.read(FACT), ["month"], HEADLINE_METRICS)


class Build:
    """A single attempt at building a warehouse.

    With ``resume``, tables completed by earlier attempts for the same source and period are reused.
    Progress is stored in each table's metadata, so it survives any interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        period: Period,
        resume: bool = False,
    ) -> None:
        self.shop = SourceShopModels(spark, source, period)
        self.warehouse = Warehouse(spark, target)
        self.stored = WarehouseShopModels(self.warehouse, period)
        self.kept = self._finished_tables() if resume else {}
        self.attempt = max(self.kept.values(), default=0) + 1

    def _finished_tables(self) -> dict[str, int]:
        """Map each completed, reusable table to the attempt number that wrote it."""
        return {
            name: self.warehouse.labels(name).get("attempt", 1)
            for name in [*map(raw_name, TABLES), FACT]
            if self.warehouse.holds(name, **run_labels(self.shop))
            and self.warehouse.intact(name)
        }

    def load(self, tables: Sequence[str] = TABLES) -> None:
        pending_tables = [table for table in tables if raw_name(table) not in self.kept]
        load_raw(self.shop, self.warehouse, pending_tables, attempt=self.attempt)

    def check(self, checks: Sequence[Check]) -> dict[Check, int]:
        results = build_check_report(checks, self.stored.model).collect()
        failures = {
            check: result.failures
            for check, result in zip(checks, results, strict=True)
        }
        if failed := [str(check) for check in checks if failures[check]]:
            log.warning(
                "%d of %d checks failed: %s",
                len(failed),
                len(checks),
                ", ".join(failed),
            )
        return failures

    def store_fact(self) -> None:
        """Build the fact table from the raw tables, unless a reusable one was built from the same loads."""
        input_loads = list(map(self.stored.load_of, FACT_INPUT_TABLES))
        if FACT not in self.kept or not self.warehouse.holds(FACT, loads=input_loads):
            fact_df = build_revenue_fact(
                *map(self.stored.staged, FACT_INPUT_TABLES), self.stored.hot_units
            )
            self.warehouse.replace(
                FACT,
                fact_df,
                FACT_LAYOUT,
                **run_labels(self.shop),
                attempt=self.attempt,
                loads=input_loads,
            )

    def run(
        self, gated: bool, schema: str | None = None, clock: str | None = None
    ) -> BuildOutcome:
        """Run every build step. Without a quality gate, staging checks block nothing, so all checks run in one pass.

        Views are pinned to the build's ``as_of`` unless a ``clock`` SQL expression is given.
        """
        self.load()
        create_staging_views(
            self.warehouse,
            None if clock else self.shop.period.as_of,
            schema,
            clock or CURRENT_TIMESTAMP_SQL,
        )
        failures = self.check(STAGING_CHECKS) if gated else {}
        should_publish = not any(failures.get(check) for check in BLOCKING_CHECKS)
        if should_publish:
            self.store_fact()
        if self.warehouse.holds(FACT):
            create_fact_view(self.warehouse, schema)
        if should_publish:
            failures |= self.check(MART_CHECKS if gated else ALL_CHECKS)
        self._record(failures)
        return BuildOutcome(self.warehouse, self.shop.period, should_publish, failures)

    def _record(self, failures: dict[Check, int]) -> None:
        results = [
            (check.model, check.column, check.name, count, count == 0)
            for check, count in failures.items()
        ]
        result_schema = "model STRING, column_name STRING, check_name STRING, failures BIGINT, passed BOOLEAN"
        results_df = create_literal_df(self.shop.spark, results, result_schema)
        self.warehouse.replace(CHECK_RESULTS_TABLE, results_df, **run_labels(self.shop))


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None,
    cutoff: Instant,
    as_of: Instant | None = None,
    *,
    gated: bool = True,
    resume: bool = False,
    schema: str | None = None,
    clock: str = CURRENT_TIMESTAMP_SQL,
) -> BuildOutcome:
    """Build the warehouse at ``target`` from the source tables in a directory or in ``catalog:<schema>``.

    If ``as_of`` is omitted, the build evaluates the SQL expression ``clock`` once and uses that
    timestamp throughout, while the views re-evaluate it on every query. Future-dated rows then appear
    in the views once their timestamp has passed, but the stored fact table does not change.

    The results of all checks that ran are stored in ``check_results``. In a gated build, a failed
    check on the fact table's inputs blocks the write, and readers keep seeing the last good version.
    Checks on the fact table itself run after it is published and do not trigger a rollback.

    The staging and fact views are registered in the catalog ``schema`` if given, otherwise as temporary views.
    """
    period = Period.of(
        cutoff, as_of or spark.sql(f"SELECT {clock}").toArrow()[0][0].as_py()
    )
    return Build(spark, source, target, period, resume).run(
        gated, schema, None if as_of else clock
    )


def build_in_catalog(
    spark: SparkSession,
    source_schema: str,
    target_schema: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Build from ``source_schema`` and publish every layer to ``target_schema``, without a quality gate.

    The raw and fact tables are registered as catalog tables backed by the warehouse files at ``target``.
    Returns the row count and distinct key count of each of the fifteen relations, read through the catalog.
    """
    build = Build(spark, CATALOG_PREFIX + source_schema, target, period)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {target_schema}")
    build.run(gated=False, schema=target_schema)
    raw_keys = {raw_name(table): key for table, key in SOURCE_KEYS.items()}

    def register_and_summarise(name: str) -> DataFrame:
        layer = "raw" if name in raw_keys else "mart" if name == FACT else "staging"
        if layer != "staging":
            register_table(build.warehouse, name, target_schema)
        is_view = spark.catalog.getTable(f"{target_schema}.{name}").tableType == "VIEW"
        return spark.table(f"{target_schema}.{name}").agg(
            F.lit(name).alias("relation_name"),
            F.lit(layer).alias("layer"),
            F.lit(is_view).alias("is_view"),
            F.count("*").alias("row_count"),
            F.count_distinct((raw_keys | PRIMARY_KEYS)[name]).alias("key_count"),
        )

    return union_all(
        run_in_parallel(spark, register_and_summarise, raw_keys | PRIMARY_KEYS)
    )


def build_kpis_from_source(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Build the monthly KPIs from the source tables. Failed checks are recorded but do not stop the build."""
    return build_warehouse(
        spark, source, target, period.cutoff, period.as_of, gated=False
    ).headline_figures()


def build_warehouse_gated(
    spark: SparkSession,
    source: str,
    periods: Sequence[Period] = (Period.of("2024-07-01", "2025-01-01"), DEFAULT_PERIOD),
    target: str | None = None,
) -> DataFrame:
    """Run a gated build for each period in order, reporting failed check counts and fact table totals after each."""
    warehouse = Warehouse(spark, target)
    runs = []
    for run_number, period in enumerate(periods, start=1):
        outcome = build_warehouse(
            spark, source, warehouse.root.path, period.cutoff, period.as_of
        )
        staging_failed, blocking_failed, mart_failed = (
            len(outcome.failed(c))
            for c in (STAGING_CHECKS, BLOCKING_CHECKS, MART_CHECKS)
        )
        fact_totals = (None, None)
        if warehouse.holds(FACT):
            fact_totals = aggregate_metrics(
                warehouse.read(FACT), [], ["items_sold", "gross_revenue"]
            ).first()
        runs.append(
            (
                run_number,
                staging_failed,
                blocking_failed,
                outcome.published,
                mart_failed if outcome.published else None,
                *fact_totals,
            )
        )
    result_schema = """
        run_number BIGINT, staging_checks_failed BIGINT, blocking_checks_failed BIGINT, published BOOLEAN,
        mart_checks_failed BIGINT, fact_rows BIGINT, gross_revenue DOUBLE"""
    return create_literal_df(spark, runs, result_schema)
