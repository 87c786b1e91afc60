"""Sales reports by date, category and country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.models.dimensions import date_dimension, with_customer, with_product
from tillworks.models.metrics import (
    RETURNED_OR_CANCELLED_CONDITION,
    KEPT_CONDITION,
    group_by_grain,
    metric,
    order_month,
    aggregate_metrics,
)
from tillworks.models.shop import open_shop_models
from tillworks.period import DEFAULT_PERIOD, Period

CUBE_DIMENSIONS = ("month", "category", "country")
ACTIVE_WINDOW_DAYS = 28
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
ROUNDING_TOLERANCE = 1e-6


def summarise_returns_and_cancellations(
    fact: DataFrame, grain: Sequence[str] = ()
) -> DataFrame:
    """Compare returned or cancelled order lines with all lines at the given grain. A line that is both counts once."""
    is_returned_or_cancelled = F.expr(RETURNED_OR_CANCELLED_CONDITION)
    return group_by_grain(fact, grain).agg(
        metric("items_sold"),
        F.count_if(is_returned_or_cancelled).alias("erased_items"),
        F.try_divide(F.count_if(is_returned_or_cancelled), F.count("*")).alias(
            "erased_share"
        ),
        F.sum(F.when(is_returned_or_cancelled, F.col("sale_price"))).alias(
            "erased_revenue"
        ),
        F.sum(F.when(is_returned_or_cancelled, F.col("gross_profit"))).alias(
            "erased_profit"
        ),
    )


def margin_eraser_share(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report sales and profit lost to returns and cancellations, by month and category."""
    shop = open_shop_models(spark, source, period)
    return summarise_returns_and_cancellations(
        with_product(shop.fact, shop.products, "category"), ["month", "category"]
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Emit each row once per grouping set. Unlike ``cube``, this preserves the input partitioning."""
    grouping_ids = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(2 ** len(CUBE_DIMENSIONS) - 1))
    )
    masked_dimensions = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return df.withColumn("rolled_up", grouping_ids).withColumns(masked_dimensions)


def build_sales_cube(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate sales for every grouping set of month, category and country.

    ``rolled_up`` is a bitmask of the rolled-up dimensions that distinguishes subtotals from real
    nulls: 4 for month, 2 for category and 1 for country.

    A plain ``cube`` with two distinct counts would shuffle each line up to 16 times. Instead, each
    order and customer is pre-aggregated to at most one row per cube cell and repartitioned by ID, so
    it is counted for all subtotals within one partition. The order rows carry the additive measures.
    """
    lines = with_customer(
        with_product(fact, products, "category"), customers, "country"
    )
    exploded = lines.withColumn("month", order_month()).withColumn(
        "is_order", F.explode(F.lit([True, False]))
    )
    is_order = F.col("is_order")
    price = F.col("sale_price")
    measures = {
        "lines": F.lit(1),
        "gross": price,
        "net": F.when(F.expr(KEPT_CONDITION), price),
        "profit": F.col("gross_profit"),
    }
    pre_aggregated = (
        exploded.withColumn(
            "id", F.when(is_order, F.col("order_id")).otherwise(F.col("customer_id"))
        )
        .groupBy("is_order", "id", *CUBE_DIMENSIONS)
        .agg(
            *(
                F.sum(F.when(is_order, measure)).alias(name)
                for name, measure in measures.items()
            )
        )
        .repartition("id")
    )
    group_cols = ["rolled_up", *CUBE_DIMENSIONS]
    return (
        _expand_grouping_sets(pre_aggregated)
        .groupBy("is_order", "id", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .groupBy(group_cols)
        .agg(
            F.sum("lines").alias("items_sold"),
            F.count_if(is_order).alias("order_count"),
            F.count_if(~is_order & F.isnotnull("id")).alias("customer_count"),
            F.sum("gross").alias("gross_revenue"),
            F.sum("net").alias("net_revenue"),
            F.try_divide(F.sum("profit"), F.sum("gross")).alias("gross_margin_pct"),
        )
    )


def metrics_cube(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute dashboard metrics by month, category and country, with subtotals and a grand total."""
    shop = open_shop_models(spark, source, period)
    return build_sales_cube(shop.fact, shop.products, shop.customers)


def compute_daily_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute sales, running totals and rolling active customers for each day in the date dimension.

    Each purchase date opens an activity interval (+1) that closes (-1) after 28 days or at the
    customer's next purchase, whichever comes first. A running sum of these deltas gives an exact
    distinct count without exploding each purchase into 28 rows. Every window partition holds at
    most one row per day.
    """
    purchases = aggregate_metrics(
        fact, ["customer_id", "order_date"], ["items_sold", "gross_revenue"]
    )
    next_purchase = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    is_purchase = F.col("change") > 0
    daily_totals = (
        purchases.withColumn(
            "lapses_on",
            F.least(next_purchase, F.date_add("order_date", ACTIVE_WINDOW_DAYS)),
        )
        .selectExpr(
            "*", "stack(2, order_date, 1, lapses_on, -1) AS (calendar_date, change)"
        )
        .groupBy("calendar_date")
        .agg(
            F.sum(F.when(is_purchase, F.col("items_sold"))).alias("items_sold"),
            F.sum(F.when(is_purchase, F.col("gross_revenue"))).alias("gross_revenue"),
            F.sum(F.when(F.isnotnull("customer_id"), F.col("change"))).alias("change"),
        )
    )

    def cumulative_revenue(period_col: str) -> Column:
        return F.sum("gross_revenue").over(
            Window.partitionBy(period_col).orderBy("calendar_date")
        )

    return (
        calendar.join(daily_totals, "calendar_date", "left")
        .fillna(0)
        .withColumn(
            "customers_28d", F.sum("change").over(Window.orderBy("calendar_date"))
        )
        .select(
            "calendar_date",
            "iso_weekday",
            "items_sold",
            "gross_revenue",
            cumulative_revenue("month").alias("month_to_date_revenue"),
            cumulative_revenue("year").alias("year_to_date_revenue"),
            "customers_28d",
        )
    )


def sales_to_date(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return gap-filled daily sales with month-to-date and year-to-date revenue and 28-day active customers."""
    return compute_daily_sales(
        open_shop_models(spark, source, period).fact, date_dimension(spark, period)
    )


def approx_order_value_percentiles(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate monthly p50, p90 and p95 order values, since bulk orders skew the mean."""
    priced_lines = open_shop_models(spark, source, period).fact.filter(
        F.isnotnull("sale_price")
    )
    percentiles = (50, 90, 95)
    estimates = F.percentile_approx(
        "gross_revenue",
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    return (
        aggregate_metrics(priced_lines, ["month", "order_id"], ["gross_revenue"])
        .groupBy("month")
        .agg(
            F.count("*").alias("order_count"),
            *(
                estimates[index].alias(f"p{percentile}_value")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def compute_revenue_bridge(fact: DataFrame, months: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in gross revenue into five additive effects for each ``month``.

    Products sold in only one of the two months count as new or lost. For continuing products, volume
    is the change in line count at the previous mean price, price is each product's change in mean price
    at its current volume, and mix is the residual: the shift between higher- and lower-priced products.
    """
    sales = aggregate_metrics(
        fact.filter(F.isnotnull("sale_price")),
        ["month", "product_id"],
        ["items_sold", "gross_revenue"],
    )
    sales = sales.toDF("month", "product_id", "lines", "revenue")
    # Emit each month's sales twice: for that month (lag 0) and as the next month's baseline (lag 1).
    lagged_sales = sales.withColumn("lag", F.explode(F.lit([0, 1]))).withColumn(
        "month", F.add_months("month", F.col("lag"))
    )
    products = lagged_sales.groupBy("month", "product_id").agg(
        *(
            F.sum(F.when(F.col("lag") == lag, F.col(measure))).alias(
                f"{measure}_{period}"
            )
            for lag, period in enumerate(("now", "before"))
            for measure in ("lines", "revenue")
        )
    )
    curr_lines, curr_revenue, prev_lines, prev_revenue = map(
        F.col, products.columns[2:]
    )
    is_continuing = F.isnotnull(curr_lines) & F.isnotnull(prev_lines)

    def sum_continuing(amount: Column) -> Column:
        return F.sum(F.when(is_continuing, amount))

    volume_effect = (
        sum_continuing(curr_lines - prev_lines)
        * sum_continuing(prev_revenue)
        / sum_continuing(prev_lines)
    )
    price_effect = sum_continuing(curr_revenue - curr_lines * prev_revenue / prev_lines)
    amounts = {
        "previous_revenue": F.sum(prev_revenue),
        "gross_revenue": F.sum(curr_revenue),
        "volume_effect": volume_effect,
        "mix_effect": sum_continuing(curr_revenue - prev_revenue)
        - volume_effect
        - price_effect,
        "price_effect": price_effect,
        "new_effect": F.sum(F.when(~is_continuing, curr_revenue)),
        "lost_effect": -F.sum(F.when(~is_continuing, prev_revenue)),
    }
    bridge = products.groupBy("month").agg(
        *(amount.alias(name) for name, amount in amounts.items())
    )
    cleaned_amounts = {
        name: F.when(F.abs(name) > ROUNDING_TOLERANCE, F.col(name)).otherwise(0.0)
        for name in amounts
    }
    return months.join(bridge, "month", "left").withColumns(cleaned_amounts)


def revenue_bridge_by_month(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Attribute each month's change in gross revenue to volume, mix, price, and new or lost products."""
    months = (
        date_dimension(spark, period)
        .select("month")
        .filter(F.col("month") > period.first_day)
        .distinct()
    )
    return compute_revenue_bridge(open_shop_models(spark, source, period).fact, months)
