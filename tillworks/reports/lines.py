"""Line-level reports on the revenue fact, for tracing a reported metric back to the underlying sales."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.metrics import kept_items
from tillworks.models.shop import open_shop_models
from tillworks.period import DEFAULT_PERIOD, Period

LINE_ID_COLUMNS = ("order_item_id", "order_id")


def filter_kept_items(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the order lines that were neither returned nor cancelled, the basis of all net metrics."""
    return kept_items(open_shop_models(spark, source, period).fact)


def order_date(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each line's reporting date: the UTC date of its order, not of the line itself."""
    return open_shop_models(spark, source, period).fact.select(
        *LINE_ID_COLUMNS, "order_date"
    )


def item_gross_profit(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each line's sale price minus its unit cost; null if either is null."""
    return open_shop_models(spark, source, period).fact.select(
        *LINE_ID_COLUMNS, "sale_price", "product_cost", "gross_profit"
    )


def item_margin_pct(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each line's gross profit as a fraction of its sale price; null if the price is zero."""
    return open_shop_models(spark, source, period).fact.select(
        *LINE_ID_COLUMNS, "sale_price", "gross_profit", "margin_pct"
    )


def is_returned(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each line's ``is_returned`` flag, derived from its return timestamp rather than its status."""
    return open_shop_models(spark, source, period).fact.select(
        *LINE_ID_COLUMNS, "status", "is_returned"
    )


def is_cancelled(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each line's ``is_cancelled`` flag; null if the status is null."""
    return open_shop_models(spark, source, period).fact.select(
        *LINE_ID_COLUMNS, "status", "is_cancelled"
    )


def days_to_ship(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the calendar days from order to shipment for each line; null if not yet shipped."""
    return open_shop_models(spark, source, period).fact.select(
        *LINE_ID_COLUMNS, "order_date", "days_to_ship"
    )


def days_to_deliver(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the calendar days from order to delivery for each line; null if not yet delivered."""
    return open_shop_models(spark, source, period).fact.select(
        *LINE_ID_COLUMNS, "order_date", "days_to_deliver"
    )
