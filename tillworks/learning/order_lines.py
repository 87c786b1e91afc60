"""Return risk and delivery time predictions for order lines at checkout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.learning.linear import (
    Features,
    with_predicted_probability,
    with_predicted_mean,
)
from tillworks.models.dimensions import with_customer, with_product
from tillworks.models.shop import open_shop_models
from tillworks.period import DEFAULT_PERIOD, Period

SCORED_FROM = date(2025, 1, 1)
DEFAULT_AGE = 40


def _split_by_date(
    lines_df: DataFrame, scored_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split order lines into a training set (before ``scored_from``) and a scoring set."""
    is_training = F.col("order_date") < scored_from
    return lines_df.filter(is_training), lines_df.filter(~is_training)


def score_return_risk(
    fact: DataFrame, products: DataFrame, customers: DataFrame, scored_from: date
) -> DataFrame:
    """Predict return probability for non-cancelled lines from ``scored_from`` onwards, training on earlier lines."""
    lines_df = with_product(fact.filter(~F.col("is_cancelled")), products, "category")
    lines_df = with_customer(lines_df, customers, "age").select(
        "order_item_id",
        "order_id",
        "order_date",
        "is_returned",
        "sale_price",
        "category",
        "age",
    )
    # Bin numeric features to limit the number of training combinations. Impute invalid ages with the default.
    age = F.when(F.col("age").between(10, 110), F.col("age")).otherwise(DEFAULT_AGE)
    features = Features(
        categories={"category": F.col("category"), "priced": F.col("sale_price") > 0},
        numbers={
            "age_decade": F.round(age / 10),
            "price_octave": F.zeroifnull(F.round(F.log2("sale_price"))),
        },
    )
    training_df, scoring_df = _split_by_date(lines_df, scored_from)
    scoring_df = with_predicted_probability(
        scoring_df, training_df, features, "is_returned", "return_probability"
    )
    return scoring_df.select(
        "order_item_id", "order_id", "is_returned", "return_probability"
    )


def return_risk_model(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    scored_from: date = SCORED_FROM,
) -> DataFrame:
    """Train a return risk model on category, price and customer age, and score later order lines."""
    shop = open_shop_models(spark, source, period)
    return score_return_risk(shop.fact, shop.products, shop.customers, scored_from)


def predict_delivery_days(
    fact: DataFrame, products: DataFrame, customers: DataFrame, scored_from: date
) -> DataFrame:
    """Predict delivery days for order lines from ``scored_from`` onwards, training on earlier orders."""
    lines_df = with_customer(
        with_product(fact, products, "distribution_center_id"), customers, "country"
    ).select(
        "order_item_id",
        "order_id",
        "order_date",
        "days_to_deliver",
        "distribution_center_id",
        "country",
    )
    training_df, scoring_df = _split_by_date(lines_df, scored_from)
    scoring_df = with_predicted_mean(
        scoring_df,
        training_df,
        "country",
        "distribution_center_id",
        "days_to_deliver",
        "expected_days",
    )
    predicted_days = F.greatest("expected_days", F.lit(0.0))
    return scoring_df.select(
        "order_item_id",
        "order_id",
        "days_to_deliver",
        predicted_days.alias("predicted_days"),
    )


def delivery_days_model(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    scored_from: date = SCORED_FROM,
) -> DataFrame:
    """Estimate delivery time at checkout as the country mean plus a distribution centre effect."""
    shop = open_shop_models(spark, source, period)
    return predict_delivery_days(shop.fact, shop.products, shop.customers, scored_from)
