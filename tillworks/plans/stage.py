"""Jobs and SQL views for the staging models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.raw import raw_name
from tillworks.models.shop import SourceShopModels, open_shop_models
from tillworks.models.staging import (
    CURRENT_TIMESTAMP_SQL,
    STAGING_MODELS,
    get_staging_name,
)
from tillworks.operators.profiles import fill_counts
from tillworks.operators.rows import union_with_label
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.plans.load import ingest_distribution_centers, ingest_products, load_raw
from tillworks.session import run_in_parallel
from tillworks.sources.views import create_view
from tillworks.sources.warehouse import Warehouse


def stg_orders(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return order headers with business column names, excluding future-dated rows."""
    return open_shop_models(spark, source, period).staged("orders")


def stg_order_items(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return order lines (the revenue grain) with business column names, excluding future-dated rows."""
    return open_shop_models(spark, source, period).staged("order_items")


def stg_inventory_items(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return inventory items without the source's denormalised product attributes."""
    return open_shop_models(spark, source, period).staged("inventory_items")


def stg_events(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return clickstream events without IP addresses, excluding future-dated rows."""
    return open_shop_models(spark, source, period).staged("events")


def stg_users(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with names and street addresses dropped and emails hashed."""
    return open_shop_models(spark, source, DEFAULT_PERIOD).staged("users")


def email_hash(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's email hash, for matching external lists without sharing addresses."""
    return stg_users(spark, source).select("customer_id", "email_hash")


def stg_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the product catalogue, the source of truth for product attributes, and stage the stored copy."""
    return STAGING_MODELS["products"].project(ingest_products(spark, source, target))


def stg_distribution_centers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the distribution centers and stage the stored copy."""
    return STAGING_MODELS["distribution_centers"].project(
        ingest_distribution_centers(spark, source, target)
    )


def create_staging_views(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    schema: str | None = None,
    clock: str = CURRENT_TIMESTAMP_SQL,
) -> list[str]:
    """Create a staging view over each raw table in the catalog ``schema``, or temporary views if omitted.

    Without ``as_of``, the views filter out future-dated rows at query time using the SQL expression ``clock``.
    """

    def create_staging_view(table: str) -> str:
        query = STAGING_MODELS[table].view_query(
            warehouse.sql_relation(raw_name(table)), as_of, clock
        )
        return create_view(warehouse.spark, get_staging_name(table), query, schema)

    return run_in_parallel(warehouse.spark, create_staging_view, STAGING_MODELS)


def publish_staging_views(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Load the raw layer, publish the seven staging views, and profile the columns they expose."""
    warehouse = Warehouse(spark, target)
    load_raw(SourceShopModels(spark, source, period), warehouse)
    view_names = create_staging_views(warehouse, period.as_of)
    views = run_in_parallel(spark, spark.table, view_names)
    return union_with_label(
        "view_name", dict(zip(view_names, map(fill_counts, views), strict=True))
    )
