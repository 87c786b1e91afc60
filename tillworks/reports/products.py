"""Product reports: sales rankings, discounts, market basket analysis and page conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.money import sum_to_cents
from tillworks.models.dimensions import with_product
from tillworks.models.metrics import kept_items, metric, order_month, aggregate_metrics
from tillworks.models.sessions import filter_session_events, product_views
from tillworks.models.shop import open_shop_models
from tillworks.operators.baskets import find_frequent_pairs
from tillworks.operators.graphs import page_rank
from tillworks.operators.sequences import (
    assign_balanced_slices,
    count_before,
    steps,
    sum_before,
    with_running_aggregates,
)
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.sources.scratch import checkpoint_eagerly, checkpointed_with

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def discount_depth(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute total discount as a share of total list value, by category and brand."""
    shop = open_shop_models(spark, source, period)
    sale_price = F.col("sale_price")
    retail_price = F.col("retail_price")
    return (
        with_product(shop.fact, shop.products, "category", "brand", "retail_price")
        .filter(sale_price.isNotNull() & (retail_price > 0))
        .groupBy("category", "brand")
        .agg(
            metric("items_sold"),
            F.count_if(sale_price < retail_price).alias("discounted_items"),
            F.sum(retail_price).alias("list_value"),
            F.sum(retail_price - sale_price).alias("discount_value"),
            (F.sum(retail_price - sale_price) / F.sum(retail_price)).alias(
                "discount_depth"
            ),
        )
    )


def top_products_per_category(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD, top_n: int = 5
) -> DataFrame:
    """Return the top products by net revenue for each category and month, breaking ties by lowest product ID."""
    shop = open_shop_models(spark, source, period)
    sales = (
        kept_items(shop.fact)
        .dropna(subset=["product_id", "sale_price"])
        .groupBy(order_month(), "product_id")
        .agg(
            sum_to_cents("sale_price").cast("double").alias("net_revenue"),
            F.count("*").alias("kept_items"),
        )
    )
    # Spark also applies the row_number limit before the shuffle, so even a large category shuffles few rows.
    rank_window = Window.partitionBy("month", "category").orderBy(
        F.desc("net_revenue"), "product_id"
    )
    return (
        with_product(sales, shop.products, "category")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .select(
            "month",
            "category",
            F.col("sales_rank").cast("long"),
            "product_id",
            "net_revenue",
            "kept_items",
        )
    )


def assign_abc_classes(fact: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify each by the cumulative revenue of higher-ranked products.

    Running totals use exact decimals and are computed per slice to avoid sorting the catalogue in a single task.
    """
    revenue = F.col("revenue")
    products, stats = checkpointed_with(
        fact.filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(sum_to_cents("sale_price").alias("revenue"))
        .filter(revenue > 0),
        total=F.zeroifnull(F.sum(revenue)),
    )
    sort_cols = ["best_first", "product_id"]
    total = stats["total"]
    sliced = assign_balanced_slices(
        products.withColumn("best_first", -revenue), sort_cols
    )
    ranked = with_running_aggregates(
        sliced,
        [],
        sort_cols,
        {"ahead": count_before(), "revenue_ahead": sum_before("revenue")},
    )
    class_exprs = (
        F.when(F.col("revenue_ahead") * 100 < total * threshold, name)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked.select(
        "product_id",
        revenue.cast("double").alias("gross_revenue"),
        (F.col("ahead") + 1).alias("revenue_rank"),
        F.try_divide(
            (F.col("revenue_ahead") + revenue).cast("double"), F.lit(float(total))
        ).alias("cumulative_share"),
        F.coalesce(*class_exprs).alias("abc_class"),
    )


def product_abc_classes(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Classify products by revenue contribution: top sellers (A), mid-range (B) and long tail (C)."""
    return assign_abc_classes(open_shop_models(spark, source, period).fact)


def products_bought_together(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    basket_items = (
        open_shop_models(spark, source, period)
        .fact.select("order_id", "product_id")
        .toDF("basket", "item")
    )
    return find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )


def product_page_conversion(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare page views with sales per product to identify low-converting products."""
    shop = open_shop_models(spark, source, period)
    views = (
        product_views(shop.staged("events"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("view_count"),
            F.count_distinct(F.nullif("session_id", F.lit(""))).alias(
                "viewing_sessions"
            ),
        )
    )
    sales = aggregate_metrics(
        shop.fact.filter(F.isnotnull("product_id")), ["product_id"], ["items_sold"]
    )
    joined = views.join(sales, "product_id", "full").fillna(0)
    return joined.withColumn(
        "items_per_session", F.try_divide("items_sold", "viewing_sessions")
    )


def browse_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for every viewed product from transitions between consecutive product pages in a session."""
    sort_cols = ["sequence_number", "event_at", "product_id"]
    views = (
        product_views(filter_session_events(events))
        .filter(F.isnotnull("sequence_number"))
        .select("session_id", *sort_cols)
    )
    transitions = checkpoint_eagerly(
        steps(
            assign_balanced_slices(views, ["session_id", *sort_cols]),
            "session_id",
            sort_cols,
            "product_id",
        )
        .filter(~F.col("previous").eqNullSafe(F.col("current")))
        .groupBy(F.col("previous").alias("origin"), F.col("current").alias("node"))
        .agg(F.count("previous").alias("weight"))
    )
    # A session's first view has a null origin and zero weight, so it contributes a node but no edge.
    products = (
        transitions.selectExpr(
            "stack(2, node, weight, 0L, origin, 0L, weight) AS (node, arriving, leaving)"
        )
        .filter(F.isnotnull("node"))
        .groupBy("node")
        .agg(F.sum("arriving").alias("moves_in"), F.sum("leaving").alias("moves_out"))
    )
    ranked = page_rank(products, transitions.filter(F.isnotnull("origin")), iterations)
    return ranked.withColumnsRenamed({"node": "product_id", "score": "browse_rank"})


def product_browse_rank(
    spark: SparkSession, source: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank products by their centrality in the graph of product page transitions."""
    return browse_rank(open_shop_models(spark, source, period).staged("events"))
