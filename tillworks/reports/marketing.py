"""Marketing reports: acquisition channel performance and attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import HOUR_SECONDS, add_duration, time_bucket
from tillworks.models.dimensions import with_customer
from tillworks.models.metrics import metric, aggregate_metrics
from tillworks.models.shop import open_shop_models
from tillworks.operators.markov import compute_removal_effects
from tillworks.operators.rows import union_all
from tillworks.operators.sequences import SLICE_COLUMN, steps
from tillworks.operators.time_ranges import aggregate_events_in_ranges
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.sources.scratch import checkpoint_eagerly

ATTRIBUTION_LOOKBACK = timedelta(days=30)


def compute_channel_metrics(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, buyers and sales by acquisition channel. Sales to unknown customers get a null channel."""
    amount_cols = ["gross_revenue", "net_revenue", "net_profit"]
    sum_exprs = [F.sum(amount).alias(amount) for amount in amount_cols]
    orders = aggregate_metrics(fact, ["order_id", "customer_id"], amount_cols)
    sales = (
        with_customer(
            orders,
            customers.withColumn("buyer", F.col("customer_id")),
            "traffic_source",
            "buyer",
        )
        .groupBy("traffic_source")
        .agg(
            F.count_distinct("buyer").alias("buyer_count"),
            metric("order_count"),
            *sum_exprs,
        )
    )
    sign_ups = customers.groupBy("traffic_source").agg(
        F.count("*").alias("customer_count")
    )

    def sum_counts(name: str) -> Column:
        return F.zeroifnull(F.sum(name)).alias(name)

    return (
        union_all([sign_ups, sales])
        .groupBy("traffic_source")
        .agg(
            sum_counts("customer_count"),
            sum_counts("buyer_count"),
            F.try_divide(sum_counts("buyer_count"), sum_counts("customer_count")).alias(
                "buyer_rate"
            ),
            sum_counts("order_count"),
            *sum_exprs,
        )
    )


def acquisition_channel_metrics(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare acquisition channels by buyer conversion rate, revenue and profit."""
    shop = open_shop_models(spark, source, period)
    return compute_channel_metrics(shop.fact, shop.customers)


def attribute_orders(
    orders: DataFrame, events: DataFrame, lookback: timedelta = ATTRIBUTION_LOOKBACK
) -> DataFrame:
    """Summarize the customer's touchpoints in the ``lookback`` window before each staged order (bounds inclusive)."""
    ranges = orders.withColumns(
        {
            "range_start": add_duration("ordered_at", -lookback),
            "range_end": F.col("ordered_at"),
        }
    )
    touchpoints = events.filter(F.isnotnull("traffic_source")).select(
        "customer_id",
        F.col("event_at").alias("at"),
        F.col("traffic_source").alias("value"),
    )
    return aggregate_events_in_ranges(ranges, touchpoints, "customer_id").select(
        "order_id",
        "customer_id",
        "ordered_at",
        F.col("event_count").alias("touch_count"),
        F.col("first_value").alias("first_source"),
        F.col("last_value").alias("last_source"),
    )


def order_attribution(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Attribute each order to its first-touch and last-touch channels within a 30-day lookback window."""
    shop = open_shop_models(spark, source, period)
    return attribute_orders(shop.staged("orders"), shop.staged("events"))


def compute_journey_removal_effects(sessions: DataFrame) -> DataFrame:
    """Compute each channel's removal effect in the Markov chain of customer journeys.

    A journey is a sequence of a customer's sessions ending in a purchase. Sessions after the last
    purchase form a non-converting journey.
    """
    visits = sessions.dropna(subset=["customer_id", "traffic_source"]).select(
        "customer_id",
        "started_at",
        "session_id",
        F.struct("traffic_source", "has_purchase").alias("visit"),
        time_bucket("started_at", HOUR_SECONDS).alias(SLICE_COLUMN),
    )
    origin = F.when(~F.col("previous.has_purchase"), F.col("previous.traffic_source"))
    transitions = checkpoint_eagerly(
        steps(visits, "customer_id", ["started_at", "session_id"], "visit")
        .groupBy(origin.alias("origin"), F.col("current.traffic_source").alias("state"))
        .agg(
            F.count("*").alias("count"),
            F.count_if("current.has_purchase").alias("purchases"),
        )
    )
    channels = transitions.groupBy("state").agg(
        F.sum("count").alias("visits"),
        F.sum(F.when(F.isnull("origin"), F.col("count")).otherwise(0)).alias("starts"),
        F.sum("purchases").alias("successes"),
    )
    effects = compute_removal_effects(
        channels, transitions.filter(F.isnotnull("origin"))
    ).drop("starts", "successes")
    return effects.withColumnsRenamed(
        {"state": "traffic_source", "visits": "session_count"}
    )


def channel_removal_effects(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report each channel's removal effect: the drop in conversion probability if it were removed."""
    return compute_journey_removal_effects(
        open_shop_models(spark, source, period).sessions
    )
