"""Reports of the governed metrics, combined or individually, at any grain of the revenue fact.

``by`` lists the fact columns to group by; ``month`` refers to the order month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.metrics import METRICS, kept_items, aggregate_metrics
from tillworks.models.shop import open_shop_models
from tillworks.period import DEFAULT_PERIOD, Period

Grain = Sequence[str]
MONTHLY_GRAIN = ("month",)


def metrics_by_grain(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = ("order_id",),
    metrics: Sequence[str] = tuple(METRICS),
    kept_only: bool = False,
) -> DataFrame:
    """Aggregate the selected governed metrics at the given grain; defaults to all 13 per order."""
    fact = open_shop_models(spark, source, period).fact
    return aggregate_metrics(kept_items(fact) if kept_only else fact, by, metrics)


def metrics_by_month(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return all 13 governed metrics per order month."""
    return metrics_by_grain(spark, source, period, MONTHLY_GRAIN)


def metrics_by_customer(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return all 13 governed metrics per customer, covering sales, returns and fulfilment."""
    return metrics_by_grain(spark, source, period, ["customer_id"])


def metrics_by_product(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return all 13 governed metrics per product sold, including products missing from the catalogue."""
    return metrics_by_grain(spark, source, period, ["product_id"])


def gross_revenue(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """Return total revenue before returns and cancellations."""
    return metrics_by_grain(spark, source, period, by, ["gross_revenue"])


def gross_profit(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """Return revenue minus the cost of goods sold. Lines with a null cost do not contribute."""
    return metrics_by_grain(spark, source, period, by, ["gross_profit"])


def gross_margin_pct(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """Return gross profit as a fraction of gross revenue (a ratio of sums, not an average of ratios)."""
    return metrics_by_grain(spark, source, period, by, ["gross_margin_pct"])


def return_rate_pct(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """Return the fraction of lines that were returned. The denominator includes cancelled lines."""
    return metrics_by_grain(spark, source, period, by, ["return_rate_pct"])


def cancellation_rate_pct(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """Return the fraction of all lines that were cancelled."""
    return metrics_by_grain(spark, source, period, by, ["cancellation_rate_pct"])


def net_revenue(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """Return revenue excluding returned and cancelled lines."""
    return metrics_by_grain(spark, source, period, by, ["net_revenue"])


def net_profit(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """Return profit excluding returned and cancelled lines."""
    return metrics_by_grain(spark, source, period, by, ["net_profit"])


def return_cost(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """Return the profit lost to returns."""
    return metrics_by_grain(spark, source, period, by, ["return_cost"])


def items_sold(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """Return the number of order lines, regardless of status."""
    return metrics_by_grain(spark, source, period, by, ["items_sold"])


def order_count(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """The exact number of different orders."""
    return metrics_by_grain(spark, source, period, by, ["order_count"])


def avg_order_value(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
) -> DataFrame:
    """Return the average gross revenue per order."""
    return metrics_by_grain(spark, source, period, by, ["avg_order_value"])


def avg_days_to_ship(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
    kept_only: bool = False,
) -> DataFrame:
    """Return the average days from order to shipment. ``kept_only`` excludes returned and cancelled lines."""
    return metrics_by_grain(spark, source, period, by, ["avg_days_to_ship"], kept_only)


def avg_days_to_deliver(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    by: Grain = MONTHLY_GRAIN,
    kept_only: bool = False,
) -> DataFrame:
    """Return the average days from order to delivery. ``kept_only`` excludes returned and cancelled lines."""
    return metrics_by_grain(
        spark, source, period, by, ["avg_days_to_deliver"], kept_only
    )
