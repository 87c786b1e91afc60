"""Audits of the source tables and the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.raw import FACT_TABLES, raw_name
from tillworks.models.shop import SourceShopModels, open_shop_models
from tillworks.operators.joins import lookup_join
from tillworks.operators.profiles import profile_columns, profile_duplicate_keys
from tillworks.operators.rows import union_with_label, since
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.sources.tables import SOURCE_KEYS, TABLES


def audit_source_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every source column to assess which keys are reliable.

    The result contains only counts, so it can be shared with people who have no access to the data.
    """
    shop = SourceShopModels(spark, source, DEFAULT_PERIOD)
    return union_with_label(
        "table_name",
        {f"src_{table}": profile_columns(shop.source(table)) for table in TABLES},
    )


def audit_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each source table's duplicate keys are exact duplicates (safe to drop) or conflicting rows."""
    shop = SourceShopModels(spark, source, DEFAULT_PERIOD)
    profiles = {
        f"src_{table}": profile_duplicate_keys(shop.source(table), key)
        for table, key in SOURCE_KEYS.items()
    }
    return union_with_label("table_name", profiles)


def audit_row_counts(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the rows in each raw table: expected rows for a source directory, stored rows for a warehouse."""
    shop = open_shop_models(spark, source, period)
    counts = {
        raw_name(table): shop.raw(table).agg(F.count("*").alias("row_count"))
        for table in TABLES
    }
    return union_with_label("table_name", counts)


def audit_future_rows(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the rows with a future or null ``created_at`` in each timestamped raw table."""
    shop = open_shop_models(spark, source, period)
    created_at = F.col("created_at")
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.count_if(created_at >= period.as_of).alias("future_rows"),
        F.count_if(created_at.isNull()).alias("undated_rows"),
        F.max(created_at).alias("latest_created_at"),
    ]
    dated_tables = (*FACT_TABLES, "users")
    return union_with_label(
        "table_name",
        {raw_name(table): shop.raw(table).agg(*agg_exprs) for table in dated_tables},
    )


def audit_boundary_orphans(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find lines that would be orphaned if lines and orders were filtered on their own timestamps, with the cause."""
    shop = SourceShopModels(spark, source, period)
    order_created_at = F.col("order_created_at")
    orders = (
        shop.source("orders")
        .groupBy("order_id")
        .agg(F.max("created_at").alias("order_created_at"))
    )
    lines = since(shop.source("order_items"), "created_at", period.cutoff)
    cause = (
        F.when(order_created_at.isNotNull(), "boundary")
        .when(F.isnull("order_id"), "no_key")
        .otherwise("no_dated_parent")
    )
    return (
        lookup_join(lines, orders, "order_id")
        .filter(order_created_at.isNull() | (order_created_at < period.cutoff))
        .select(
            F.col("id").alias("order_item_id"),
            "order_id",
            F.col("created_at").alias("item_created_at"),
            order_created_at,
            cause.alias("cause"),
        )
    )
