"""Jobs that build the fact, dimension and reporting tables.

Jobs that accept a ``target`` overwrite their table in that warehouse, or in a new scratch warehouse
if omitted, and return the written table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.dimensions import customer_dimension, with_center_name
from tillworks.models.facts import (
    FACT,
    FACT_LAYOUT,
    OUTCOME_TIMESTAMP_COLUMNS,
    SALE_COLUMNS,
    attach_cost,
    attach_order,
    build_order_fact,
)
from tillworks.models.metrics import aggregate_metrics
from tillworks.models.shop import (
    CUSTOMERS,
    PRODUCTS,
    SESSIONS,
    open_shop_models,
    period_labels,
)
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.sources.views import create_view
from tillworks.sources.warehouse import Warehouse


def int_order_items_costed(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return staged order lines with their unit cost, keeping lines with no matching inventory item."""
    shop = open_shop_models(spark, source, period)
    return attach_cost(
        shop.staged("order_items"), shop.staged("inventory_items"), shop.hot_units
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        "inventory_item_id",
        "status",
        "sale_price",
        "product_cost",
        F.col("ordered_at").alias("item_created_at"),
        *OUTCOME_TIMESTAMP_COLUMNS,
    )


def attach_order_context(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Add the order's customer and date to costed lines, keeping the timestamps that the fact table drops."""
    shop = open_shop_models(spark, source, period)
    costed_lines = attach_cost(
        shop.lines, shop.staged("inventory_items"), shop.hot_units
    )
    return attach_order(costed_lines, shop.staged("orders")).select(
        *SALE_COLUMNS, *OUTCOME_TIMESTAMP_COLUMNS
    )


def fct_order_items(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Write the revenue fact table: order lines with customer, date, cost, profit, outcome and durations."""
    fact = open_shop_models(spark, source, period).fact
    return Warehouse(spark, target).publish(
        FACT, fact, FACT_LAYOUT, **period_labels(period)
    )


def create_fact_view(warehouse: Warehouse, schema: str | None = None) -> str:
    """Create a view over the revenue fact table in the catalog ``schema``, or a temporary view if omitted."""
    columns = ", ".join(warehouse.schema(FACT).names)
    return create_view(
        warehouse.spark,
        FACT,
        f"SELECT {columns} FROM {warehouse.sql_relation(FACT)}",
        schema,
    )


def publish_mart_table(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Write the revenue fact table and expose it as a SQL view that stays valid across rebuilds."""
    warehouse = Warehouse(spark, target)
    fct_order_items(spark, source, period, warehouse.root.path)
    return spark.table(create_fact_view(warehouse))


def fct_orders(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Write the order-grain fact table: order headers with their aggregated line totals."""
    shop = open_shop_models(spark, source, period)
    orders = build_order_fact(shop.staged("orders"), shop.fact)
    return Warehouse(spark, target).publish(
        "fct_orders", orders, **period_labels(period)
    )


def fct_sessions(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Write one row per session, with its customer, entry point, length and outcome."""
    shop = open_shop_models(spark, source, period)
    labels = {"load_id": shop.load_of("events"), **period_labels(period)}
    return Warehouse(spark, target).publish(SESSIONS, shop.sessions, **labels)


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the customer dimension: one pseudonymised row per customer."""
    shop = open_shop_models(spark, source, DEFAULT_PERIOD)
    customers = customer_dimension(shop.staged("users"))
    return Warehouse(spark, target).publish(
        CUSTOMERS, customers, load_id=shop.load_of("users")
    )


def dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the product dimension: one row per product, with its distribution center name."""
    shop = open_shop_models(spark, source, DEFAULT_PERIOD)
    products = with_center_name(shop.products, shop.staged("distribution_centers"))
    return Warehouse(spark, target).publish(
        PRODUCTS, products, load_id=shop.load_of("products")
    )


def kpi_summary(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Write the reporting mart: one row with all 13 governed metrics aggregated over the full fact table."""
    metrics_df = aggregate_metrics(open_shop_models(spark, source, period).fact)
    return Warehouse(spark, target).publish(
        "kpi_summary", metrics_df, **period_labels(period)
    )
