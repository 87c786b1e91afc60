"""Streaming jobs that incrementally update tables from orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.facts import build_fact_increment, build_revenue_fact
from tillworks.models.metrics import metric, order_month
from tillworks.models.shop import SourceShopModels
from tillworks.models.staging import STAGING_MODELS, get_staging_name
from tillworks.operators.joins import lookup_join
from tillworks.operators.rows import union_with_label
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.quality.declared import PRIMARY_KEYS, LINE_STATUSES
from tillworks.sources.increments import AppendedTable, MergedTable, id_bucket
from tillworks.sources.scratch import checkpoint_eagerly
from tillworks.sources.tables import read_source, stream_source
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.runner import (
    StreamRunner,
    prefilter_for_batch,
    read_staged_stream,
)


def stream_fct_order_items(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Build the revenue fact table from streams of orders and order lines, regardless of which arrives first.

    A matching row can be arbitrarily late, so both inputs are stored in full, bucketed by order ID.
    Each micro-batch then runs a regular batch join against the affected buckets, which lets Spark
    split a skewed order across tasks.
    """
    warehouse = Warehouse(spark, target)
    fact = AppendedTable(warehouse, "live_order_items")
    streams = {
        "order_items": read_staged_stream(spark, source, "order_items", period),
        "orders": read_staged_stream(spark, source, "orders", period).select(
            "order_id", "customer_id", "ordered_at"
        ),
    }
    state_tables = {
        name: AppendedTable(warehouse, f"_arrived/{name}", partition="bucket")
        for name in streams
    }

    def process_batch(batch: DataFrame, run: int) -> None:
        shop, batch = SourceShopModels(spark, source, period), batch.withColumn(
            "bucket", id_bucket("order_id")
        )
        inventory = shop.staged("inventory_items")
        lines, orders = (
            checkpoint_eagerly(
                batch.filter(F.col("stream") == name).select(
                    *stream_df.columns, "bucket"
                )
            )
            for name, stream_df in streams.items()
        )
        state_tables["order_items"].append(run, lines)
        state_tables["orders"].append(run, orders)
        if run == 0:
            fact.append(
                run, build_revenue_fact(lines, inventory, orders, shop.hot_units)
            )
        else:
            old_lines = state_tables["order_items"].read(
                range(run), state_tables["orders"].partitions_of(orders)
            )
            old_orders = state_tables["orders"].read(
                range(run), state_tables["order_items"].partitions_of(lines)
            )
            fact.append(
                run,
                build_fact_increment(
                    old_lines, lines, old_orders, orders, inventory, shop.hot_units
                ),
            )

    StreamRunner(warehouse, fact.name, period).for_each_batch(
        union_with_label("stream", streams), process_batch
    )
    return fact.read()


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Maintain daily revenue, returns and cancellations. Late order lines update their order date's totals.

    Each line is joined to the orders and inventory available at processing time.
    """
    warehouse = Warehouse(spark, target)
    table = MergedTable(warehouse, "daily_revenue", partition="month")
    key_cols = ["month", "order_date"]

    def process_batch(lines: DataFrame, run: int) -> None:
        shop = SourceShopModels(spark, source, period)
        inventory = prefilter_for_batch(
            lines, run, shop.staged("inventory_items"), "inventory_item_id"
        )
        changes = (
            build_revenue_fact(
                lines,
                inventory,
                prefilter_for_batch(lines, run, shop.staged("orders"), "order_id"),
                shop.hot_units,
            )
            .groupBy(order_month(), "order_date")
            .agg(
                metric("items_sold"),
                F.count_if("is_returned").alias("returned_items"),
                F.count_if("is_cancelled").alias("cancelled_items"),
                *map(metric, ["gross_revenue", "gross_profit", "net_revenue"]),
            )
        )
        table.upsert(
            run,
            changes,
            key_cols,
            {name: F.sum(name) for name in changes.columns if name not in key_cols},
        )

    StreamRunner(warehouse, table.name, period).for_each_batch(
        read_staged_stream(spark, source, "order_items", period), process_batch
    )
    return table.read().drop("month")


def with_rejection_reason(
    lines: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Add each line's first failed check as ``reason``, or null if valid. All inputs use staging column names."""
    rejection_rules = {
        "null_id": F.isnull("order_item_id"),
        "null_order_id": F.isnull("order_id"),
        "bad_status": ~F.col("status").isin(*LINE_STATUSES),
    }
    joined = lines
    for entity, parent_df in {
        "order": orders,
        "product": products,
        "customer": users,
    }.items():
        join_key = f"{entity}_id"
        match_col = f"{entity}_known"
        joined = lookup_join(
            joined,
            parent_df.select(join_key, F.lit(True).alias(match_col)).distinct(),
            join_key,
        )
        rejection_rules[f"unknown_{entity}"] = F.isnotnull(join_key) & F.isnull(
            match_col
        )
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in rejection_rules.items())
    )
    return joined.select(*lines.columns, reason.alias("reason"))


def stream_item_checks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate order lines, route them to the accepted or quarantine table, and return the quarantined rows."""
    warehouse = Warehouse(spark, target)
    accepted = AppendedTable(warehouse, "accepted_order_items")
    quarantine = AppendedTable(warehouse, "quarantined_order_items")
    validation_table = "_judged_order_items"

    def validate_batch(lines: DataFrame, run: int) -> None:
        # Validate each batch only once. If a replayed batch were revalidated against parent tables
        # that have since changed, a line could end up in both output tables or in neither.
        if not warehouse.holds(validation_table, run=run):
            parent_dfs = [
                prefilter_for_batch(
                    lines,
                    run,
                    STAGING_MODELS[name].project(read_source(spark, source, name)),
                    PRIMARY_KEYS[get_staging_name(name)],
                )
                for name in ("orders", "products", "users")
            ]
            warehouse.replace(
                validation_table, with_rejection_reason(lines, *parent_dfs), run=run
            )
        validated = warehouse.read(validation_table)
        accepted.append(run, validated.filter(F.isnull("reason")).drop("reason"))
        quarantine.append(run, validated.filter(F.isnotnull("reason")))

    lines = STAGING_MODELS["order_items"].project(
        stream_source(spark, source, "order_items")
    )
    StreamRunner(warehouse, quarantine.name).for_each_batch(lines, validate_batch)
    return quarantine.read().select(
        "order_item_id", "order_id", "product_id", "customer_id", "status", "reason"
    )
