"""Customer reports: cohort retention, RFM scoring and identity resolution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import days_between
from tillworks.functions.money import sum_to_cents
from tillworks.models.metrics import kept_items, metric, aggregate_metrics
from tillworks.models.sessions import filter_session_events
from tillworks.models.shop import open_shop_models
from tillworks.operators.graphs import connected_components, build_star_edges
from tillworks.operators.joins import lookup_join, semi_join
from tillworks.operators.sequences import (
    assign_balanced_slices,
    sum_before,
    with_running_aggregates,
)
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.sources.scratch import checkpoint_eagerly, checkpointed_with

SCORE_LEVELS = 5


def compute_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue by first-order cohort. Window partitions hold one row per month."""
    monthly_activity = aggregate_metrics(
        fact.filter(F.isnotnull("customer_id")),
        ["customer_id", "month"],
        ["gross_revenue"],
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month")
            .cast("long")
            .alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("gross_revenue").alias("gross_revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention_rate"),
            "gross_revenue",
        )
    )


def customer_cohort_retention(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report active customers, retention and revenue by first-order month and months since."""
    return compute_cohort_retention(open_shop_models(spark, source, period).fact)


def with_quintile_scores(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Add a quintile score (1-5) for each non-null measure, based on the exact share of strictly lower rows.

    To avoid ranking every row, a running count over each measure's distinct values finds the lower
    bound of each quintile, and rows are compared with those few thresholds.
    """
    df, stats = checkpointed_with(df, total=F.count("*"))
    sort_cols = ["measure", "value"]
    frequencies = (
        df.withColumns(measures)
        .unpivot([], list(measures), *sort_cols)
        .groupBy(sort_cols)
        .count()
    )
    running_counts = with_running_aggregates(
        assign_balanced_slices(frequencies, sort_cols),
        ["measure"],
        ["value"],
        {"lower": sum_before("count")},
    )
    level = F.expr(f"{SCORE_LEVELS} * lower DIV {stats['total']}")
    thresholds = (
        running_counts.groupBy("measure", level.alias("level"))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        matched_levels = (
            F.when(measures[name] >= row.value, row.level)
            for row in thresholds
            if row.measure == name
        )
        return (F.array_max(F.array(F.lit(0), *matched_levels)) + 1).cast("long")

    return df.withColumns({name: compute_score(name) for name in measures})


def customer_rfm_scores(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, net of returns and cancellations."""
    kept_lines = kept_items(open_shop_models(spark, source, period).fact).filter(
        F.isnotnull("customer_id")
    )
    customers = kept_lines.groupBy("customer_id").agg(
        days_between(F.max("order_date"), F.lit(period.today)).alias("recency_days"),
        metric("order_count"),
        F.zeroifnull(sum_to_cents("sale_price")).cast("double").alias("net_revenue"),
    )
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("net_revenue"),
    }
    return with_quintile_scores(customers, measures)


def _find_shared_sessions(events: DataFrame) -> DataFrame:
    """Return the (session, customer) pairs of sessions with multiple customers, scanning the events once."""
    session_customers = checkpoint_eagerly(
        filter_session_events(events)
        .select("session_id", "customer_id")
        .dropna()
        .distinct()
    )
    customer_counts = session_customers.groupBy("session_id").count()
    return lookup_join(
        session_customers,
        customer_counts.filter(F.col("count") > 1),
        "session_id",
        "left_semi",
    )


def resolve_identity_groups(users: DataFrame, events: DataFrame) -> DataFrame:
    """Group staged accounts linked by a shared email hash or session, directly or transitively."""
    users = users.filter(F.isnotnull("customer_id"))
    emails = users.filter(F.col("email_hash") != F.sha2(F.lit(""), 256)).select(
        "email_hash", "customer_id"
    )
    shared_sessions = checkpoint_eagerly(
        semi_join(_find_shared_sessions(events), users, "customer_id")
    )
    edges = build_star_edges(emails, "email_hash", "customer_id").union(
        build_star_edges(shared_sessions, "session_id", "customer_id")
    )

    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    memberships = (
        users.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return (
        lookup_join(memberships, group_sizes, "group_id")
        .fillna({"group_size": 1})
        .select("customer_id", "group_id", "group_size")
    )


def customer_identity_groups(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Group accounts of the same person or household, using the smallest customer id as the group id."""
    shop = open_shop_models(spark, source, period)
    return resolve_identity_groups(shop.staged("users"), shop.staged("events"))
