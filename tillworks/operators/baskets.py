"""Exact co-occurrence counts for frequent item pairs in baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.sources.scratch import checkpoint_eagerly, checkpointed_with

# Approximate items per hash bucket when tiling a basket. Affects only performance, never the result.
ITEMS_PER_TILE = 128


def find_frequent_pairs(
    basket_items: DataFrame, tile_size: int = ITEMS_PER_TILE
) -> DataFrame:
    """Find pairs ``item_a`` < ``item_b`` that share at least two baskets, given ``basket`` and ``item`` rows.

    ``together`` counts the baskets containing both items, ``baskets_a`` and ``baskets_b`` count those
    containing each, and ``lift`` is the ratio of observed co-occurrence to that expected by chance.

    Prefix filtering avoids expanding a huge basket into all its pairs. If a pair shares two baskets,
    the smaller is neither item's largest. Each item can therefore be excluded from its largest
    basket, and the remaining rows still generate every frequent pair. The excluded baskets are then
    probed only for those candidate pairs.
    """
    basket_items = checkpoint_eagerly(
        basket_items.select("basket", "item").dropna().distinct()
    )
    basket_sizes, stats = checkpointed_with(
        basket_items.groupBy("basket").agg(F.count("*").alias("size")),
        baskets=F.count("*"),
    )
    items_with_size = lookup_join(basket_items, basket_sizes, "basket", "inner")
    is_large = F.col("size") > tile_size
    frequent_items = checkpoint_eagerly(
        items_with_size.groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.max(F.when(is_large, F.struct("size", "basket")))["basket"].alias(
                "aside"
            ),
        )
        .filter(F.col("baskets") > 1)
    )
    prefix_items = lookup_join(items_with_size, frequent_items, "item", "inner").filter(
        ~F.col("basket").eqNullSafe(F.col("aside"))
    )

    pairs = (
        _generate_candidate_pairs(prefix_items, tile_size)
        .groupBy("item_a", "item_b")
        .count()
    )
    large_basket_items = items_with_size.filter(is_large).select(
        "basket", "item", F.lit(1)
    )
    for side, other_side in ("ab", "ba"):
        pairs = lookup_join(
            pairs,
            frequent_items.toDF(f"item_{side}", f"baskets_{side}", f"aside_{side}"),
            f"item_{side}",
        )
        join_keys = [f"aside_{side}", f"item_{other_side}"]
        pairs = lookup_join(
            pairs, large_basket_items.toDF(*join_keys, f"met_{side}"), join_keys
        )

    same_basket = F.col("aside_a").eqNullSafe(F.col("aside_b"))
    pair_count = (
        F.col("count")
        + F.zeroifnull("met_a")
        + F.zeroifnull(F.when(~same_basket, F.col("met_b")))
    )
    lift = pair_count / F.col("baskets_a") * stats["baskets"] / F.col("baskets_b")
    return pairs.filter(pair_count > 1).select(
        "item_a",
        "item_b",
        pair_count.alias("together"),
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def _generate_candidate_pairs(items_with_size: DataFrame, tile_size: int) -> DataFrame:
    """Generate each basket's candidate pairs. Large baskets are hashed into buckets, with one tile per bucket pair."""
    num_buckets = F.ceil(F.col("size") / tile_size)
    bucket = F.col("band")
    paired_bucket = F.col("partner")
    tiles = (
        items_with_size.withColumn("band", F.pmod(F.xxhash64("item"), num_buckets))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .groupBy(
            "basket",
            F.least(bucket, paired_bucket).alias("row"),
            F.greatest(bucket, paired_bucket).alias("column"),
        )
        .agg(
            F.collect_list(F.when(bucket <= paired_bucket, F.col("item"))).alias(
                "ones"
            ),
            F.collect_list(F.when(bucket >= paired_bucket, F.col("item"))).alias(
                "others"
            ),
        )
    )
    return (
        tiles.withColumn("one", F.explode("ones"))
        .withColumn("other", F.explode("others"))
        .filter((F.col("row") < F.col("column")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )
