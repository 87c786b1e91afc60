"""Traffic reports: conversion, funnel drop-off, cart abandonment, active customers and top pages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import month_start, add_duration, utc_date, utc_month
from tillworks.functions.pages import page_path
from tillworks.models.sessions import filter_session_events
from tillworks.models.shop import open_shop_models
from tillworks.operators.joins import lookup_join, force_shuffle_key
from tillworks.operators.rows import union_all
from tillworks.operators.time_ranges import aggregate_events_in_ranges
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.sources.scratch import checkpointed_with

RECOVERY_WINDOW = timedelta(days=7)
# Sketches of 2**14 registers have a standard error of 0.8%.
HLL_PRECISION = 14
# Tracking this many pages keeps the sketch's error below 0.025% of total views.
MAX_TRACKED_PAGES = 10_000
SKETCH_GROUPS = 256


def session_conversion_rate(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the share of sessions with a purchase, by start month and traffic source."""
    sessions = open_shop_models(spark, source, period).sessions
    return sessions.groupBy(
        utc_month("started_at").alias("month"), "traffic_source"
    ).agg(
        F.count("*").alias("session_count"),
        F.count_if("has_purchase").alias("purchase_sessions"),
        (F.count_if("has_purchase") / F.count("*")).alias("conversion_rate"),
    )


def compute_monthly_funnel(events: DataFrame) -> DataFrame:
    """Count sessions reaching each funnel stage (product, cart, purchase) in strictly increasing sequence order.

    A session converts if it has a cart event between its first product view and its last purchase.
    The first and last cart events nearly always determine this. The other cart events are looked up
    only when those two straddle the interval, so no session's events need to be collected or sorted.
    """

    def sequence_number_for(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("sequence_number"))

    def is_between_view_and_purchase(cart_col: str) -> Column:
        return (F.col("first_view") < F.col(cart_col)) & (
            F.col(cart_col) < F.col("last_purchase")
        )

    events = filter_session_events(events)
    sessions = events.groupBy("session_id").agg(
        utc_month(F.min("event_at")).alias("month"),
        F.min(sequence_number_for("product")).alias("first_view"),
        F.min(sequence_number_for("cart")).alias("first_cart"),
        F.max(sequence_number_for("cart")).alias("last_cart"),
        F.max(sequence_number_for("purchase")).alias("last_purchase"),
    )
    is_ambiguous = F.expr(
        "first_cart <= first_view AND first_view < last_purchase AND last_purchase <= last_cart"
    )
    ambiguous_key = F.when(
        is_ambiguous, F.struct("session_id", "first_view", "last_purchase")
    ).alias("unsettled")
    count_exprs = {
        "session_count": F.count("*"),
        "viewed": F.count("first_view"),
        "carted": F.count_if(F.col("first_view") < F.col("last_cart")),
        "purchased": F.count_if(
            is_between_view_and_purchase("first_cart")
            | is_between_view_and_purchase("last_cart")
        ),
    }
    # Unambiguous sessions aggregate to one row per month, which keeps the checkpoint small.
    partial_counts, stats = checkpointed_with(
        sessions.groupBy("month", ambiguous_key).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        ),
        unsettled=F.count("unsettled"),
    )
    if stats["unsettled"]:
        ambiguous_sessions = partial_counts.filter(F.isnotnull("unsettled")).select(
            "month", "unsettled.*"
        )
        resolved_counts = (
            lookup_join(
                events.filter(F.col("event_type") == "cart"),
                ambiguous_sessions,
                "session_id",
                "inner",
            )
            .filter(is_between_view_and_purchase("sequence_number"))
            .groupBy("month")
            .agg(F.count_distinct(force_shuffle_key("session_id")).alias("purchased"))
        )
        partial_counts = union_all([partial_counts, resolved_counts])
    return partial_counts.groupBy("month").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )


def purchase_funnel(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report the monthly session funnel from product view to cart to purchase, showing drop-off at each stage."""
    return compute_monthly_funnel(
        open_shop_models(spark, source, period).staged("events")
    )


def find_abandoned_carts(
    sessions: DataFrame, orders: DataFrame, window: timedelta = RECOVERY_WINDOW
) -> DataFrame:
    """Return known customers' sessions with a cart but no purchase, with their next order within ``window``."""
    ended_at = F.col("ended_at")
    carts = sessions.filter(
        F.col("has_cart") & ~F.col("has_purchase") & F.isnotnull("customer_id")
    ).select(
        "session_id",
        "customer_id",
        ended_at,
        add_duration(ended_at, timedelta(microseconds=1)).alias("range_start"),
        add_duration(ended_at, window).alias("range_end"),
    )
    order_events = orders.filter(F.isnotnull("order_id")).select(
        "customer_id",
        F.col("ordered_at").alias("at"),
        F.struct("order_id", "ordered_at").alias("value"),
    )
    return aggregate_events_in_ranges(carts, order_events, "customer_id").select(
        "session_id",
        "customer_id",
        ended_at.alias("abandoned_at"),
        F.col("first_value.order_id").alias("next_order_id"),
        F.col("first_value.ordered_at").alias("next_order_at"),
    )


def abandoned_carts(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report known customers' abandoned carts, with the next order placed within a week, if any."""
    shop = open_shop_models(spark, source, period)
    return find_abandoned_carts(shop.sessions, shop.staged("orders"))


def approx_active_customers(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate distinct signed-in customers and sessions per day, per month and for the whole period.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. Events are scanned
    once to build daily sketches, which are then rolled up to the coarser grains.
    """
    events = open_shop_models(spark, source, period).staged("events")
    daily_sketches = events.groupBy(utc_date("event_at").alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        F.hll_sketch_agg(F.nullif("session_id", F.lit("")), HLL_PRECISION).alias(
            "sessions"
        ),
    )
    rollups = (
        daily_sketches.withColumn("month", month_start("day"))
        .rollup("month", "day")
        .agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("approx_sessions"),
        )
    )
    return rollups.select(
        F.when(F.isnotnull("day"), "day")
        .when(F.isnotnull("month"), "month")
        .otherwise("all")
        .alias("grain"),
        F.coalesce("day", "month", F.lit(period.first_day)).alias("period_start"),
        "event_count",
        "approx_customers",
        "approx_sessions",
    )


def approx_top_pages(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    min_share: float = 0.0015,
) -> DataFrame:
    """Return pages with at least ``min_share`` of total views, with approximate view counts.

    Frequent-item sketches avoid shuffling the long tail of URLs. They are merged in two stages
    so that no single task receives a sketch from every input split.
    """
    if not 10 / MAX_TRACKED_PAGES <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {10 / MAX_TRACKED_PAGES} and 1 to stand out from the sketch's error"
        )
    events = open_shop_models(spark, source, period).staged("events")
    views = events.filter(F.isnotnull("uri")).select(
        page_path("uri").alias("path"),
        (F.spark_partition_id() % SKETCH_GROUPS).alias("split_group"),
    )
    sketches = views.groupBy("split_group").agg(
        F.count("*").alias("views"),
        F.expr(f"approx_top_k_accumulate(path, {MAX_TRACKED_PAGES})").alias("sketch"),
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("views").alias("total_views"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PAGES})").alias("sketch"),
    )
    pages = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_PAGES})")
    ).alias("page_path", "approx_views")
    return merged.select(pages, "total_views").filter(
        F.col("approx_views") >= min_share * F.col("total_views")
    )
