"""Product recommendations based on purchase history.

Most customers have bought too few products for item-item similarity, but they tend to buy from
the same categories. A product's score is the customer's purchase count in its category, multiplied
by its share of that category's sales. Sparse histories are backfilled using a global popularity
prior.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.models.dimensions import with_product
from tillworks.models.shop import open_shop_models
from tillworks.operators.joins import lookup_join
from tillworks.operators.sequences import (
    assign_balanced_slices,
    count_before,
    with_running_aggregates,
)
from tillworks.period import DEFAULT_PERIOD, Period
from tillworks.sources.scratch import checkpointed_with

# The global popularity prior has the same weight as this many of a customer's own purchases.
PRIOR_PURCHASES = 2.0
# The ``chart`` column identifies a popularity ranking: one per category, plus a global one under this key.
GLOBAL_RANKING = "shop"
PAGE_SIZE = 16


def _add_global_ranking_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("chart", F.explode(F.array("chart", F.lit(GLOBAL_RANKING))))


def _paginate_rankings(purchases_df: DataFrame) -> DataFrame:
    """Build popularity rankings in numbered pages, whose ``entries`` hold each product's rank and buyer count."""
    buyer_counts_df = purchases_df.groupBy("product_id", "chart").agg(
        F.count("*").alias("buyers")
    )
    entries_df = _add_global_ranking_rows(buyer_counts_df).withColumn(
        "rarity", -F.col("buyers")
    )
    sort_cols = ["rarity", "product_id"]
    entries_df = assign_balanced_slices(entries_df, ["chart", *sort_cols])
    pages_df = (
        with_running_aggregates(
            entries_df, ["chart"], sort_cols, {"place": count_before()}
        )
        .groupBy("chart", F.floor(F.col("place") / PAGE_SIZE).alias("page"))
        .agg(F.collect_list(F.struct("place", "product_id", "buyers")).alias("entries"))
    )
    return lookup_join(
        pages_df,
        entries_df.groupBy("chart").agg(F.sum("buyers").alias("chart_buyers")),
        "chart",
    )


def recommend(fact: DataFrame, products: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top-scoring products in ``fact`` for each of its customers, excluding past purchases.

    This avoids a cross join of customers and products. Each ranking has the same order for all
    customers, so candidates come from the top of the global ranking and of the customer's category
    rankings, to a depth of ``top_k`` plus the number of products they already bought in that ranking.
    """
    customer_products_df = fact.select("customer_id", "product_id").dropna().distinct()
    ranking_key = F.concat_ws(":", F.lit("category"), "category").alias("chart")
    purchases_df, stats = checkpointed_with(
        with_product(customer_products_df, products, "category").select(
            "customer_id", "product_id", ranking_key
        ),
        total=F.count("*"),
    )
    purchase_counts_df = (
        _add_global_ranking_rows(purchases_df)
        .groupBy("customer_id", "chart")
        .agg(F.count("*").alias("owned"))
    )
    max_rank = F.col("owned") + top_k - 1
    candidate_pages_df = purchase_counts_df.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.floor(max_rank / PAGE_SIZE)))
    )

    category_weight = F.when(
        F.col("chart") != GLOBAL_RANKING, F.col("owned") / F.col("chart_buyers")
    ).otherwise(0.0)
    prior_weight = PRIOR_PURCHASES / max(stats["total"], 1)
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        lookup_join(
            candidate_pages_df,
            _paginate_rankings(purchases_df),
            ["chart", "page"],
            "inner",
        )
        .select(
            "customer_id",
            "owned",
            (category_weight + prior_weight).alias("taste"),
            F.inline("entries"),
        )
        .filter(F.col("place") <= max_rank)
        .groupBy("customer_id", "product_id")
        .agg(F.max(F.col("taste") * F.col("buyers")).alias("score"))
        .join(purchases_df, ["customer_id", "product_id"], "left_anti")
        .withColumn("pick_rank", F.row_number().over(rank_window))
        .filter(F.col("pick_rank") <= top_k)
        .select("customer_id", F.col("pick_rank").cast("long"), "product_id", "score")
    )


def product_recommendations(
    spark: SparkSession,
    source: str,
    period: Period = DEFAULT_PERIOD,
    training_cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Recommend ten products each customer has not bought, based on orders before ``training_cutoff``."""
    shop = open_shop_models(spark, source, period)
    return recommend(
        shop.fact.filter(F.col("order_date") < training_cutoff), shop.products
    )
