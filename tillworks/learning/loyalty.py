"""Repeat purchase prediction and customer segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import days_between, utc_date
from tillworks.functions.money import to_decimal
from tillworks.learning.linear import Features, with_predicted_probability
from tillworks.models.dimensions import with_customer
from tillworks.models.metrics import metric
from tillworks.models.shop import open_shop_models
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.session import run_in_parallel
from tillworks.sources.scratch import checkpoint_eagerly, checkpointed_with

HORIZON = timedelta(days=90)
# K-means can converge to a poor local optimum, so fit with two seeds and keep the lower-cost model.
KMEANS_SEEDS = (1, 2)


def _build_customer_features(
    orders_df: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Build point-in-time features and the repeat purchase label for customers who ordered before ``as_of``."""
    is_prior_order = F.col("order_date") < as_of
    history_df = orders_df.groupBy("customer_id").agg(
        F.count_if(is_prior_order).alias("orders"),
        days_between(
            F.max(F.when(is_prior_order, F.col("order_date"))), F.lit(as_of)
        ).alias("recency_days"),
        F.bool_or(~is_prior_order & (F.col("order_date") < as_of + HORIZON)).alias(
            "ordered_again"
        ),
    )
    features_df = with_customer(
        history_df.filter(F.col("orders") > 0),
        customers,
        "traffic_source",
        "customer_since",
    )
    return features_df.withColumn(
        "account_days", days_between(utc_date("customer_since"), F.lit(as_of))
    )


def score_repeat_purchase(
    fact: DataFrame, customers: DataFrame, scored_on: date
) -> DataFrame:
    """Return each past buyer's probability of ordering within 90 days of ``scored_on``, with the actual outcome.

    The model is trained on a snapshot from 90 days earlier, whose labels are complete by ``scored_on``.
    """
    orders_df = (
        fact.filter(F.isnotnull("customer_id"))
        .select("customer_id", "order_id", "order_date")
        .distinct()
    )
    orders_df = checkpoint_eagerly(orders_df.drop("order_id"))

    def rounded_log1p(column: str) -> Column:
        return F.round(F.log1p(column), 1)

    features = Features(
        categories={
            "channel": F.lower(F.trim("traffic_source")),
            "new_account": F.col("account_days") < HORIZON.days,
        },
        numbers={
            "orders": rounded_log1p("orders"),
            "recency": rounded_log1p("recency_days"),
        },
    )
    training_df, scoring_df = (
        _build_customer_features(orders_df, customers, as_of)
        for as_of in (scored_on - HORIZON, scored_on)
    )
    scoring_df = with_predicted_probability(
        scoring_df, training_df, features, "ordered_again", "repeat_probability"
    )
    return scoring_df.select("customer_id", "ordered_again", "repeat_probability")


def repeat_purchase_model(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    scored_on: date = date(2025, 4, 1),
) -> DataFrame:
    """Predict which customers will order again within 90 days, to identify churn risk."""
    shop = open_shop_models(spark, source, period)
    return score_repeat_purchase(shop.fact, shop.customers, scored_on)


def segment_customers(fact: DataFrame, as_of: date, num_segments: int = 5) -> DataFrame:
    """Cluster customers by k-means on their standardised recency, log order count and log spend.

    Segments are numbered by descending spend so that segment IDs are comparable across runs.
    """
    features = [
        F.col("recency_days"),
        F.log("order_count"),
        F.log1p(F.greatest("gross_revenue", F.lit(0.0))),
    ]
    rfm_df, stats = checkpointed_with(
        fact.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            days_between(F.max("order_date"), F.lit(as_of)).alias("recency_days"),
            metric("order_count"),
            F.zeroifnull(F.sum(to_decimal(F.col("sale_price"))))
            .cast("double")
            .alias("gross_revenue"),
        )
        .sortWithinPartitions("customer_id"),
        means=F.array(*map(F.avg, features)),
        spreads=F.array(*map(F.stddev_pop, features)),
    )
    if not any(stats["spreads"]):
        return rfm_df.withColumn("segment", F.lit(0).cast("long"))

    feature_stats = zip(features, stats["means"], stats["spreads"], strict=True)
    scaled_features = F.array(
        *(
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in feature_stats
        )
    )
    features_df = rfm_df.withColumn("features", array_to_vector(scaled_features))
    candidate_models = run_in_parallel(
        fact.sparkSession,
        lambda seed: KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(
            features_df
        ),
        KMEANS_SEEDS,
    )
    model = min(candidate_models, key=lambda candidate: candidate.summary.trainingCost)

    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_df.columns, segment.alias("segment")
    )


def customer_segments(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(open_shop_models(spark, source, period).fact, period.today)
