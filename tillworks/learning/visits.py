"""Purchase propensity scoring from features available at the start of a session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import HOUR_SECONDS, time_bucket
from tillworks.functions.pages import site_section
from tillworks.learning.linear import Features, with_predicted_probability
from tillworks.models.shop import open_shop_models
from tillworks.period import DEFAULT_PERIOD, Instant, Period, utc_instant
from tillworks.sources.scratch import checkpoint_eagerly


def score_sessions(sessions: DataFrame, scored_from: Instant) -> DataFrame:
    """Predict purchase probability for sessions from ``scored_from`` onwards, training on earlier sessions."""
    sessions = checkpoint_eagerly(
        sessions.select(
            "session_id",
            "started_at",
            "has_purchase",
            "traffic_source",
            "browser",
            site_section("landing_uri").alias("section"),
        )
    )
    features = Features(
        categories={
            "channel": F.col("traffic_source"),
            "browser": F.col("browser"),
            "section": F.col("section"),
            "eighth_of_day": F.pmod(time_bucket("started_at", 3 * HOUR_SECONDS), 8),
        }
    )
    is_training = F.col("started_at") < utc_instant(scored_from)
    training_df = sessions.filter(is_training)
    scoring_df = sessions.filter(~is_training)
    scoring_df = with_predicted_probability(
        scoring_df, training_df, features, "has_purchase", "purchase_probability"
    )
    return scoring_df.select("session_id", "has_purchase", "purchase_probability")


def session_purchase_model(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    scored_from: Instant = "2025-01-01",
) -> DataFrame:
    """Train a conversion model on channel, browser, landing page and time of day, and score later sessions."""
    return score_sessions(open_shop_models(spark, source, period).sessions, scored_from)
