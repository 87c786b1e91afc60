"""Inventory reports: sell-through, stock on hand and aging."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import days_between, utc_date, utc_month
from tillworks.functions.money import to_decimal
from tillworks.models.dimensions import with_product
from tillworks.models.shop import open_shop_models
from tillworks.operators.time_ranges import sum_spans_by_day
from tillworks.period import DEFAULT_PERIOD, Period

AGED_AFTER_DAYS = 180
RECENT_DAYS = 90


def sell_through(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report the sell-through rate and average days to sell by month of receipt and category."""
    shop = open_shop_models(spark, source, period)
    return (
        with_product(shop.staged("inventory_items"), shop.products, "category")
        .groupBy(utc_month("received_at").alias("received_month"), "category")
        .agg(
            F.count("*").alias("units_received"),
            F.count("sold_at").alias("units_sold"),
            (F.count("sold_at") / F.count("*")).alias("sell_through_rate"),
            F.avg(days_between(utc_date("received_at"), utc_date("sold_at"))).alias(
                "avg_days_to_sell"
            ),
        )
    )


def compute_daily_stock(
    inventory_items: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Compute daily units and value on hand per distribution center, omitting days with no stock."""
    stock_spans = (
        with_product(inventory_items, products, "distribution_center_id")
        .withColumns(
            {"from_day": utc_date("received_at"), "until_day": utc_date("sold_at")}
        )
        .groupBy("distribution_center_id", "from_day", "until_day")
        # Use a decimal so that the value added on receipt and subtracted on sale cancels exactly.
        .agg(
            F.count("*").alias("units"),
            to_decimal(F.zeroifnull(F.sum("cost"))).alias("value"),
        )
    )
    stock_levels = sum_spans_by_day(
        stock_spans,
        ["distribution_center_id"],
        ["units", "value"],
        period.first_day,
        period.last_day,
    )
    return stock_levels.select(
        "distribution_center_id",
        F.col("day").alias("stock_date"),
        F.col("units").alias("units_on_hand"),
        F.col("value").cast("double").alias("stock_value"),
    )


def stock_on_hand_daily(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report end-of-day units on hand and stock value for each distribution center."""
    shop = open_shop_models(spark, source, period)
    return compute_daily_stock(shop.staged("inventory_items"), shop.products, period)


def inventory_aging(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report stock age and days of cover at the recent sales rate for each product in stock at ``as_of``."""
    received_at = F.col("received_at")
    sold_at = F.col("sold_at")
    as_of = period.as_of
    is_on_hand = (received_at < as_of) & (sold_at.isNull() | (sold_at >= as_of))
    age_days = F.when(
        is_on_hand, days_between(utc_date(received_at), F.lit(period.today))
    )
    return (
        open_shop_models(spark, source, period)
        .staged("inventory_items")
        .groupBy("product_id")
        .agg(
            F.count_if(is_on_hand).alias("units_on_hand"),
            F.zeroifnull(F.sum(F.when(is_on_hand, F.col("cost")))).alias("stock_value"),
            F.max(age_days).alias("oldest_age_days"),
            F.count_if(age_days > AGED_AFTER_DAYS).alias("aged_units"),
            F.count_if(
                (sold_at >= as_of - timedelta(days=RECENT_DAYS)) & (sold_at < as_of)
            ).alias("units_sold_90d"),
        )
        .filter(F.col("units_on_hand") > 0)
        .withColumn(
            "days_of_cover",
            F.try_divide(RECENT_DAYS * F.col("units_on_hand"), "units_sold_90d"),
        )
    )
