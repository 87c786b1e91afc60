"""Audits of the PII that remains after staging."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.models.shop import open_shop_models
from tillworks.operators.joins import prefilter_by_keys
from tillworks.operators.rows import filter_before
from tillworks.period import DEFAULT_PERIOD, Period

QUASI_IDENTIFIERS = ("gender", "age", "country", "postal_code")


def find_events_with_pii(events: DataFrame, users: DataFrame) -> DataFrame:
    """Find raw events whose URI contains the user's email or IP address (case-insensitive).

    A user may have several emails, so a semi-join and an anti-join check them all without duplicating
    events. Both inputs are prefiltered to few rows: a URI without an ``@`` can only contain a
    malformed email, and the anti-join only needs the events that leak their IP address.
    """
    uri = F.lower("uri")
    ip_address = F.lower("ip_address")
    page_views = events.select(
        F.col("id").alias("event_id"),
        F.col("created_at").alias("event_at"),
        "user_id",
        uri.alias("address"),
        F.coalesce((ip_address != "") & uri.contains(ip_address), F.lit(False)).alias(
            "leaks_ip"
        ),
    )
    emails = (
        users.filter(F.col("email") != "")
        .select("id", F.lower("email"))
        .toDF("owner", "email")
        .distinct()
    )
    malformed_email_users = emails.filter(~F.col("email").contains("@")).select(
        F.col("owner").alias("user_id")
    )
    has_at_sign = F.col("address").contains("@")
    candidates = page_views.filter(has_at_sign).unionByName(
        prefilter_by_keys(
            page_views.filter(~has_at_sign), malformed_email_users, "user_id"
        )
    )

    contains_email = (F.col("user_id") == F.col("owner")) & F.col("address").contains(
        F.col("email")
    )
    email_leaks = candidates.join(emails, contains_email, "left_semi").withColumn(
        "leaks_email", F.lit(True)
    )
    ip_only_leaks = (
        page_views.filter("leaks_ip")
        .join(emails, contains_email, "left_anti")
        .withColumn("leaks_email", F.lit(False))
    )
    return email_leaks.unionByName(ip_only_leaks).select(
        "event_id", "event_at", "leaks_email", "leaks_ip"
    )


def audit_pii_leaks(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find staged events whose URI still contains the email or IP address that staging drops.

    The result identifies the events without including the leaked values.
    """
    shop = open_shop_models(spark, source, period)
    return find_events_with_pii(
        filter_before(shop.raw("events"), "created_at", period.as_of), shop.raw("users")
    )


def audit_reidentification_risk(spark: SparkSession, source: str) -> DataFrame:
    """Count customers by k-anonymity group size over gender, age, country and postal code.

    A customer in a group of one can be re-identified even though staging hides their name.
    """
    customers = open_shop_models(spark, source, DEFAULT_PERIOD).customers
    groups = customers.groupBy(*QUASI_IDENTIFIERS).agg(F.count("*").alias("group_size"))
    histogram = groups.groupBy("group_size").agg(
        F.count("*").alias("group_count"), F.sum("group_size").alias("customer_count")
    )
    # N customers yield fewer than sqrt(2N) distinct group sizes, so an unpartitioned window is safe.
    running_total = F.sum("customer_count").over(Window.orderBy("group_size"))
    return histogram.withColumn(
        "cumulative_share",
        running_total / F.sum("customer_count").over(Window.partitionBy()),
    )
