"""Dimension tables with exactly one row per key, so that joins never fan out sales rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import month_start
from tillworks.functions.ordering import descending_time_key
from tillworks.operators.joins import lookup_join
from tillworks.operators.rows import deduplicate_by_key
from tillworks.period import Period


def customer_dimension(users: DataFrame) -> DataFrame:
    """Deduplicate staged users by customer, keeping the row with the latest sign-up."""
    return deduplicate_by_key(
        users, "customer_id", descending_time_key("customer_since")
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """Deduplicate staged products by id. The catalogue has no timestamp, so keep the first row in sort order."""
    return deduplicate_by_key(products, "product_id")


def with_center_name(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Add each row's distribution center name, using the first in sort order if a center has several."""
    name_column = "distribution_center_name"
    center_names = centers.groupBy("distribution_center_id").agg(
        F.min(name_column).alias(name_column)
    )
    return lookup_join(df, center_names, "distribution_center_id").select(
        *df.columns, name_column
    )


def with_product(df: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Add attributes of the product dimension, null for an unknown product."""
    return lookup_join(df, products.select("product_id", *attributes), "product_id")


def with_customer(df: DataFrame, customers: DataFrame, *attributes: str) -> DataFrame:
    """Add attributes of the customer dimension, null for an unknown customer."""
    return lookup_join(df, customers.select("customer_id", *attributes), "customer_id")


def date_dimension(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per day of the period, covering every possible order date in the fact table."""
    day = F.date_add(F.lit(period.first_day), F.col("id").cast("int"))
    return spark.range(
        0, (period.last_day - period.first_day).days + 1, numPartitions=1
    ).select(
        day.alias("calendar_date"),
        (F.weekday(day) + 1).cast("long").alias("iso_weekday"),
        month_start(day).alias("month"),
        F.year(day).alias("year"),
    )
