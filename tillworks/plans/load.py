"""Jobs that ingest source tables into the raw layer.

Each job writes to the warehouse at ``target``, or to a new scratch warehouse if omitted, and builds
its result from the written data. Loads fully overwrite their tables, so they are idempotent.
"""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_date
from tillworks.models.raw import FACT_TABLES, LAYOUTS, raw_name
from tillworks.models.shop import SourceShopModels, period_labels
from tillworks.operators.joins import find_hot_keys, lookup_join
from tillworks.operators.rows import union_with_label, union_all
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.session import run_in_parallel
from tillworks.sources.scratch import checkpoint_eagerly
from tillworks.sources.tables import TABLES, get_source_size_bytes
from tillworks.sources.warehouse import Warehouse, preserve_write_parallelism


def run_labels(shop: SourceShopModels) -> dict[str, str]:
    """Return the run parameters recorded as labels on each output table."""
    return {"source": shop.folder, **period_labels(shop.period)}


def load_raw(
    shop: SourceShopModels,
    warehouse: Warehouse,
    tables: Sequence[str] = TABLES,
    **labels: Any
) -> None:
    """Overwrite raw tables with their in-scope source rows.

    All sources are opened before the first write, so a missing source fails the load without
    modifying the warehouse.
    """
    raw_dfs = {table: shop.raw(table) for table in tables}
    labels = {**run_labels(shop), "load_id": uuid.uuid4().hex, **labels}

    def load_table(table: str) -> None:
        size_bytes = get_source_size_bytes(shop.source(table))
        # Detect hot inventory keys once at load time for reuse by all downstream cost joins.
        collect_stats = _collect_hot_id_stats if table == "inventory_items" else None
        warehouse.replace(
            raw_name(table),
            raw_dfs[table],
            LAYOUTS[table],
            size_bytes,
            collect_stats,
            **labels
        )

    with preserve_write_parallelism(shop.spark):
        run_in_parallel(shop.spark, load_table, tables)


def _collect_hot_id_stats(stored: DataFrame) -> dict[str, list[int]]:
    return {"hot_ids": find_hot_keys(stored, "id")}


def ingest_table(
    spark: SparkSession,
    source: str,
    table: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Load one raw table and return it as stored."""
    warehouse = Warehouse(spark, target)
    load_raw(SourceShopModels(spark, source, period), warehouse, [table])
    return warehouse.read(raw_name(table))


def ingest_orders(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Load orders placed at or after the cutoff, partitioned by date and clustered by customer."""
    return ingest_table(spark, source, "orders", period, target)


def ingest_order_items(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Load all lines of in-scope orders, partitioned by line creation date and clustered by order."""
    return ingest_table(spark, source, "order_items", period, target)


def ingest_inventory_items(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Load inventory items received at or after the cutoff, partitioned by date."""
    return ingest_table(spark, source, "inventory_items", period, target)


def ingest_events(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Load clickstream events at or after the cutoff, partitioned by date and clustered by customer."""
    return ingest_table(spark, source, "events", period, target)


def ingest_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all customers, sorted by ID. Only the raw layer stores their PII."""
    return ingest_table(spark, source, "users", target=target)


def ingest_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the full product catalogue."""
    return ingest_table(spark, source, "products", target=target)


def ingest_distribution_centers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all distribution centers."""
    return ingest_table(spark, source, "distribution_centers", target=target)


def ingest_raw_layer(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Load all seven raw tables and report source row, loaded row and distinct date counts for each."""
    shop = SourceShopModels(spark, source, period)
    warehouse = Warehouse(spark, target)
    load_raw(shop, warehouse)

    def read_row_dates(table: str) -> DataFrame:
        day = (
            utc_date("created_at") if table in FACT_TABLES else F.lit(None).cast("date")
        )
        return warehouse.read(raw_name(table)).select(day.alias("day"))

    row_dates = union_with_label(
        "table_name", {raw_name(table): read_row_dates(table) for table in TABLES}
    )
    source_counts = {
        raw_name(table): shop.source(table).agg(F.count("*").alias("source_rows"))
        for table in TABLES
    }
    counts = union_all(
        [
            union_with_label("table_name", source_counts),
            row_dates.groupBy("table_name", "day").count(),
        ]
    )
    return counts.groupBy("table_name").agg(
        F.sum("source_rows").alias("source_rows"),
        F.zeroifnull(F.sum("count")).alias("raw_rows"),
        F.when(
            F.col("table_name").isin(*map(raw_name, FACT_TABLES)), F.count("day")
        ).alias("day_count"),
    )


def reload_raw_later_cutoff(
    spark: SparkSession,
    source: str,
    periods: Sequence[Period] = (
        DEFAULT_PERIOD,
        Period.of("2025-01-01", DEFAULT_PERIOD.as_of),
    ),
    target: str | None = None,
) -> DataFrame:
    """Overwrite the raw fact tables for each period in turn and return the final row counts by date."""
    warehouse = Warehouse(spark, target)
    for period in periods:
        load_raw(SourceShopModels(spark, source, period), warehouse, FACT_TABLES)
    day = utc_date("created_at").alias("created_date")
    date_dfs = {
        name: warehouse.read(name).select(day) for name in map(raw_name, FACT_TABLES)
    }
    return (
        union_with_label("table_name", date_dfs)
        .groupBy("table_name", "created_date")
        .agg(F.count("*").alias("row_count"))
    )


def repair_order_items(
    spark: SparkSession, source: str, target: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reload raw order lines that were filtered by their own timestamps, and count orphans before and after.

    Raw orders are not modified. ``early_rows`` counts lines created before the cutoff, which are
    retained only when filtering by parent order.
    """
    warehouse = Warehouse(spark, target)
    orders = (
        warehouse.read(raw_name("orders"))
        .select("order_id", F.lit(True).alias("has_order"))
        .distinct()
    )

    def compute_integrity_counts() -> DataFrame:
        return lookup_join(
            warehouse.read(raw_name("order_items")), orders, "order_id"
        ).agg(
            F.count("*").alias("item_rows"),
            F.count_if(F.isnotnull("order_id") & F.isnull("has_order")).alias(
                "orphan_rows"
            ),
            F.count_if(F.col("created_at") < period.cutoff).alias("early_rows"),
        )

    counts_before = checkpoint_eagerly(compute_integrity_counts())
    load_raw(SourceShopModels(spark, source, period), warehouse, ["order_items"])
    return union_with_label(
        "load_rule",
        {"own_time": counts_before, "parent_time": compute_integrity_counts()},
    )
