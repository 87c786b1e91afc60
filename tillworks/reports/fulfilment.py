"""Fulfilment reports: shipping and delivery times, backlog and distribution center coverage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import utc_date
from tillworks.functions.geo import position
from tillworks.models.dimensions import date_dimension, with_customer, with_product
from tillworks.models.metrics import KEPT_CONDITION, METRICS, metric, order_month
from tillworks.models.shop import open_shop_models
from tillworks.operators.nearest import find_nearest_site
from tillworks.operators.time_ranges import sum_spans_by_day
from tillworks.period import DEFAULT_PERIOD, Period


def fulfilment_averages(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report monthly average days to ship and deliver, both including and excluding returns and cancellations."""
    metric_names = ("avg_days_to_ship", "avg_days_to_deliver")
    fact = open_shop_models(spark, source, period).fact
    return fact.groupBy(order_month()).agg(
        F.count("days_to_ship").alias("shipped_items"),
        F.count("days_to_deliver").alias("delivered_items"),
        *map(metric, metric_names),
        *(
            F.expr(f"{METRICS[name]} FILTER (WHERE {KEPT_CONDITION})").alias(
                f"kept_{name}"
            )
            for name in metric_names
        ),
    )


def compute_delivery_time_stats(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of delivery days by distribution center and country.

    Durations are whole days, so percentiles are computed from a histogram instead of sorting every line.
    """
    route_cols = ["distribution_center_id", "country"]
    days = F.col("days_to_deliver")
    delivered_lines = with_product(
        fact.filter(days.isNotNull()), products, "distribution_center_id"
    )
    histogram = (
        with_customer(delivered_lines, customers, "country")
        .groupBy(*route_cols, days)
        .count()
    )
    route_window = Window.partitionBy(*route_cols)
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum("count").over(route_window.orderBy(days)),
            "lines": F.sum("count").over(route_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("lines") * percent, days))

    return cumulative_histogram.groupBy(*route_cols).agg(
        F.sum("count").alias("delivered_items"),
        (F.sum(days * F.col("count")) / F.sum("count")).alias("avg_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
    )


def delivery_times_by_center(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report mean, median and p90 delivery times by distribution center and customer country."""
    shop = open_shop_models(spark, source, period)
    return compute_delivery_time_stats(shop.fact, shop.products, shop.customers)


def compute_daily_backlog(lines: DataFrame, period: Period) -> DataFrame:
    """Count non-cancelled staged lines awaiting shipment or in transit at the end of each day of the period."""
    order_date, ship_date, delivery_date = (
        utc_date(f"{step}_at") for step in ("ordered", "shipped", "delivered")
    )
    stages = {
        "awaiting_shipment": (order_date, F.least(ship_date, delivery_date)),
        "in_transit": (
            F.when(ship_date.isNotNull(), F.greatest(order_date, ship_date)),
            delivery_date,
        ),
    }
    spans = [
        F.struct(
            start.alias("from_day"),
            end.alias("until_day"),
            *(
                F.lit(int(indicator_col == stage)).alias(indicator_col)
                for indicator_col in stages
            ),
        )
        for stage, (start, end) in stages.items()
    ]
    backlog_spans = lines.filter(~F.col("status").eqNullSafe("Cancelled")).select(
        F.inline(F.array(*spans))
    )
    daily_counts = sum_spans_by_day(
        backlog_spans, [], list(stages), period.first_day, period.last_day
    )
    calendar = date_dimension(lines.sparkSession, period).select(
        F.col("calendar_date").alias("day")
    )
    return (
        calendar.join(daily_counts, "day", "left")
        .fillna(0)
        .withColumnRenamed("day", "backlog_date")
    )


def fulfilment_backlog_daily(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report the number of order lines awaiting shipment or in transit at the end of each day."""
    return compute_daily_backlog(
        open_shop_models(spark, source, period).staged("order_items"), period
    )


def nearest_distribution_center(spark: SparkSession, source: str) -> DataFrame:
    """Find the nearest distribution center to each customer, to assess network coverage."""
    shop = open_shop_models(spark, source, DEFAULT_PERIOD)
    position_col = position("latitude", "longitude").alias("position")
    customers = shop.customers.select(F.col("customer_id").alias("point"), position_col)
    centers = shop.staged("distribution_centers").select(
        F.col("distribution_center_id").alias("site"), position_col
    )
    return find_nearest_site(customers, centers).toDF(
        "customer_id", "distribution_center_id", "distance_km"
    )
