"""Weekly demand forecasts for inventory planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import days_between
from tillworks.models.dimensions import with_product
from tillworks.models.shop import open_shop_models
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.sources.scratch import checkpoint_eagerly

LEVEL_WEEKS = 8
SHARE_WEEKS = 26
YEAR_WEEKS = 52
# An estimate based on this many items is weighted equally with its more stable prior.
CREDIBILITY_PRIOR_ITEMS = 400
# Damping factor for last year's change, since one year of history cannot separate seasonality from noise.
SEASON_WEIGHT = 0.5


def _in_lookback_window(week: int, num_weeks: int) -> Column:
    return F.col("week").between(week - num_weeks, week - 1)


def _sum_items(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("items"))))


def _credibility_weight(item_count: Column) -> Column:
    return item_count / (item_count + CREDIBILITY_PRIOR_ITEMS)


def _estimate_trend_and_seasonality(
    weekly_df: DataFrame, horizon: int
) -> tuple[float, float]:
    """Return the shop-wide ratio of recent to long-run sales and the seasonal factor for the horizon.

    Seasonality compares last year's weekly medians, which are robust to promotions and bulk orders.
    """
    in_baseline = _in_lookback_window(-YEAR_WEEKS, LEVEL_WEEKS)
    in_horizon = _in_lookback_window(horizon - YEAR_WEEKS, horizon)
    change = (
        F.try_divide(
            F.median(F.when(in_horizon, F.col("items"))),
            F.median(F.when(in_baseline, F.col("items"))),
        )
        - 1
    )
    trend_ratio, seasonal_factor = (
        weekly_df.filter(F.col("week") < 0)
        .groupBy("week")
        .agg(F.sum("items").alias("items"))
        .agg(
            F.zeroifnull(
                F.try_divide(
                    _sum_items(_in_lookback_window(0, LEVEL_WEEKS)),
                    _sum_items(_in_lookback_window(0, SHARE_WEEKS)),
                )
            ),
            1
            + SEASON_WEIGHT
            * _credibility_weight(
                F.least(_sum_items(in_horizon), _sum_items(in_baseline))
            )
            * F.zeroifnull(change),
        )
        .first()
    )
    return trend_ratio, seasonal_factor


def forecast_demand(
    fact: DataFrame, products: DataFrame, first_week: date, horizon: int = 4
) -> DataFrame:
    """Forecast weekly items sold per category from ``first_week`` onwards, using only earlier sales.

    A category's level is its mean over the last eight weeks. Low-volume categories are shrunk
    towards the level implied by their 26-week share of total sales. The level is then scaled by a
    seasonal factor derived from shop-wide sales in the same period last year.
    """
    week = F.floor(days_between(F.lit(first_week), "order_date") / 7).alias("week")
    lines_df = with_product(fact, products, "category").filter(F.isnotnull("category"))
    weekly_df = checkpoint_eagerly(
        lines_df.groupBy("category", week).agg(F.count("*").alias("items"))
    )
    trend_ratio, seasonal_factor = _estimate_trend_and_seasonality(weekly_df, horizon)

    observed = _sum_items(_in_lookback_window(0, LEVEL_WEEKS))
    prior = trend_ratio * _sum_items(_in_lookback_window(0, SHARE_WEEKS))
    level = (
        prior + _credibility_weight(F.greatest(observed, prior)) * (observed - prior)
    ) / LEVEL_WEEKS
    return (
        weekly_df.groupBy("category")
        .agg(
            F.min("week").alias("first_sold"),
            (level * seasonal_factor).alias("forecast_items"),
            F.array(
                *(_sum_items(F.col("week") == offset) for offset in range(horizon))
            ).alias("actuals"),
        )
        .filter(F.col("first_sold") < 0)
        .select(
            "category",
            F.posexplode("actuals").alias("week", "actual_items"),
            "forecast_items",
        )
        .select(
            "category",
            F.date_add(F.lit(first_week), 7 * F.col("week")).alias("week_start"),
            "actual_items",
            "forecast_items",
        )
    )


def category_demand_forecast(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    first_week: date = date(2025, 6, 2),
) -> DataFrame:
    """Forecast four weeks of demand per category and return it alongside the actuals."""
    shop = open_shop_models(spark, source, period)
    return forecast_demand(shop.fact, shop.products, first_week)
