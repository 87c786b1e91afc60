"""Incremental table refreshes based on a high watermark.

A fact row becomes eligible once both its line and its order are dated before ``as_of``. Each refresh
processes the rows that became eligible since the table's high watermark (its last ``as_of``).
Detection is timestamp-based, so rows backdated before the watermark need a full rebuild or a stream.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import month_start
from tillworks.models.facts import (
    INCREMENTAL_FACT,
    build_fact_increment,
    build_revenue_fact,
)
from tillworks.models.metrics import metric
from tillworks.models.shop import ShopModels, open_shop_models, period_labels
from tillworks.period import DEFAULT_PERIOD, Period, utc_instant
from tillworks.sources.increments import AppendedTable, IncrementalTable, MergedTable
from tillworks.sources.warehouse import Warehouse

# Default schedule. The last period is repeated to simulate a scheduler retry.
MONTHLY_PERIODS = tuple(
    Period.of(DEFAULT_PERIOD.cutoff, as_of)
    for as_of in ("2025-05-01", "2025-06-01", "2025-07-01", "2025-07-01")
)


def get_incremental_fact_table(warehouse: Warehouse) -> AppendedTable:
    return AppendedTable(warehouse, INCREMENTAL_FACT)


def order_totals(warehouse: Warehouse) -> MergedTable:
    """Return the totals table, partitioned by order month because late-arriving lines only affect recent orders."""
    return MergedTable(warehouse, "order_totals", partition="order_month")


def get_high_watermark(table: IncrementalTable, period: Period) -> datetime | None:
    """Return the table's last processed ``as_of``, or None before its first run."""
    labels = table.labels()
    if not labels:
        return None
    if utc_instant(labels["cutoff"]) != period.cutoff:
        raise ValueError(
            f"{table.path} starts at {labels['cutoff']}; another cutoff needs a new table"
        )
    return utc_instant(labels["as_of"])


def get_new_fact_rows(shop: ShopModels, watermark: datetime | None) -> DataFrame:
    """Return the fact rows that became eligible since ``watermark``, or all rows if it is None."""
    lines = shop.lines
    units = shop.staged("inventory_items")
    orders = shop.staged("orders")
    if watermark is None:
        return build_revenue_fact(lines, units, orders, shop.hot_units)
    is_new = F.col("ordered_at") >= watermark
    split_dfs = (
        lines.filter(~is_new),
        lines.filter(is_new),
        orders.filter(~is_new),
        orders.filter(is_new),
    )
    return build_fact_increment(*split_dfs, units, shop.hot_units)


def append_new_fact_rows(shop: ShopModels, warehouse: Warehouse) -> None:
    """Append newly eligible rows to the incremental fact table, tagged with the run's ``loaded_as_of``."""
    table = get_incremental_fact_table(warehouse)
    watermark = get_high_watermark(table, shop.period)
    if watermark is None or watermark < shop.period.as_of:
        increment_df = get_new_fact_rows(shop, watermark).withColumn(
            "loaded_as_of", F.lit(shop.period.today)
        )
        table.append(table.next_run, increment_df, **period_labels(shop.period))


def advance_order_totals(shop: ShopModels, warehouse: Warehouse) -> None:
    """Upsert order totals, inserting new orders and adding late-arriving lines to existing ones."""
    table = order_totals(warehouse)
    table.finish_saved_run()
    watermark = get_high_watermark(table, shop.period)
    if watermark is None or watermark < shop.period.as_of:
        metric_names = ("items_sold", "gross_revenue", "net_revenue")
        changes = (
            get_new_fact_rows(shop, watermark)
            .groupBy("order_id")
            .agg(
                *map(metric, metric_names),
                month_start(F.min("order_date")).alias("order_month"),
            )
            .withColumns(
                dict.fromkeys(
                    ["inserted_as_of", "updated_as_of"], F.lit(shop.period.today)
                )
            )
        )
        merge_aggs = {
            **{name: F.sum(name) for name in metric_names},
            "order_month": F.min("order_month"),
            "inserted_as_of": F.min("inserted_as_of"),
            "updated_as_of": F.max("updated_as_of"),
        }
        table.upsert(
            table.next_run,
            changes,
            ["order_id"],
            merge_aggs,
            **period_labels(shop.period),
        )


def refresh_fact_incremental(
    spark: SparkSession,
    source: str,
    periods: Sequence[Period] = MONTHLY_PERIODS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally refresh the fact table for each period, including late-arriving lines, and return it.

    Refreshing to an ``as_of`` at or before the high watermark is a no-op.
    """
    warehouse = Warehouse(spark, target)
    for period in periods:
        append_new_fact_rows(open_shop_models(spark, source, period), warehouse)
    return get_incremental_fact_table(warehouse).read()


def upsert_order_totals(
    spark: SparkSession,
    source: str,
    periods: Sequence[Period] = MONTHLY_PERIODS,
    target: str | None = None,
) -> DataFrame:
    """Upsert per-order totals for each period and return the resulting table.

    Refreshing to an ``as_of`` at or before the high watermark is a no-op.
    """
    warehouse = Warehouse(spark, target)
    for period in periods:
        advance_order_totals(open_shop_models(spark, source, period), warehouse)
    return order_totals(warehouse).read().drop("order_month")
