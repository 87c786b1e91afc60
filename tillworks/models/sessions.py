"""Clickstream events aggregated to session grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.ordering import descending_time_key, nulls_last
from tillworks.functions.pages import is_product_page, extract_product_id

ENTRY_COLUMNS = ("traffic_source", "browser", "uri")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Drop events whose ``session_id`` is null or empty."""
    return events.filter(F.col("session_id") != "")


def product_views(events: DataFrame) -> DataFrame:
    """Return product events with a valid product page URI, adding the extracted ``product_id``."""
    views = events.filter((F.col("event_type") == "product") & is_product_page("uri"))
    return views.withColumn("product_id", extract_product_id("uri"))


def build_session_fact(events: DataFrame) -> DataFrame:
    """Aggregate staged events to one row per session, with its customer, entry point, length and outcome.

    Visitors often sign in mid-session, so the latest non-null customer is used. Traffic source, browser and
    landing page all come from the session's first event. Every expression supports partial aggregation, so
    even a very large crawler session is reduced to one row per input split before the shuffle.
    """
    event_type = F.col("event_type")
    customer_by_recency = F.when(
        F.col("customer_id").isNotNull(),
        F.struct(descending_time_key("event_at"), "customer_id"),
    )
    first_event = F.min(
        nulls_last("sequence_number", "event_at", "event_id", *ENTRY_COLUMNS)
    )
    return (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(
            F.min(customer_by_recency)["customer_id"].alias("customer_id"),
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.count_if(event_type == "product").alias("product_views"),
            (F.count_if(event_type == "cart") > 0).alias("has_cart"),
            (F.count_if(event_type == "purchase") > 0).alias("has_purchase"),
            first_event["traffic_source"].alias("traffic_source"),
            first_event["browser"].alias("browser"),
            first_event["uri"].alias("landing_uri"),
        )
    )
