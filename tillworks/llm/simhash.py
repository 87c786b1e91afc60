"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

To find pairs within Hamming distance k, fingerprints are split into k // 2 + 1 segments instead of
k + 1, so some segment differs in at most one bit. Each segment is indexed once per bit, with that
bit as a wildcard, and fingerprints that share such a variant are compared. The longer segments
produce far fewer false-positive candidates. See Zhang et al., "HmSearch" (2013).
"""

from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.documents import Corpus, text_bytes
from tillworks.llm.runtime import make_arrow_udf, hint_shuffle_join, stored
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import lookup_join

BITS = 64
HASH_SEED = 42
MAX_BUCKET = 32
VOTE_BATCH_SIZE = 2**15
VARIANT_KEY = ["variant", "signature"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    the XXH64 of over half the shingles, including duplicates. Fingerprints within Hamming distance
    ``max_distance`` are connected, and ``component_id`` is the smallest id in the connected component.

    A text shorter than a shingle is treated as one shingle. A null or blank text has fingerprint 0,
    which is matched like any other. Long texts are not truncated. Rows are grouped by text alone, even
    if they are duplicates or share an id. A row with a null id adds no edges and has no component.
    Empty input gives an empty result, and extra columns are ignored.
    """
    grouped_df = _assign_groups(
        docs, F.lit(0), shingle_words, max_distance, max_bucket_size
    )
    component_id = F.when(F.isnotnull("doc_id"), F.col("first.doc_id"))
    return grouped_df.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, with all its columns.

    Ties are broken by text hash, and identical rows are deduplicated. All rows with a null id are kept.
    """
    corpus = Corpus.of(docs)
    grouped_df = _assign_groups(
        docs, corpus.text_key, shingle_words, max_distance, max_bucket_size
    )
    representatives = grouped_df.filter(
        F.struct("doc_id", "text_key") == F.col("first")
    ).select("doc_id", "text_key", "fingerprint")
    joined_df, fingerprint_col = corpus.joined(
        stored(representatives.distinct(), "group-firsts"), "fingerprint"
    )
    if not corpus.ids_repeat:
        return joined_df.filter(F.isnotnull(fingerprint_col) | F.isnull("doc_id")).drop(
            fingerprint_col
        )
    deduplicated_df = (
        joined_df.filter(F.isnotnull(fingerprint_col))
        .dropDuplicates([fingerprint_col])
        .drop(fingerprint_col)
    )
    return deduplicated_df.union(docs.filter(F.isnull("doc_id")))


def _assign_groups(
    docs: DataFrame,
    text_key: Column,
    shingle_words: int,
    max_distance: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return each row's id, text key and fingerprint, with its group representative's id and key in ``first``."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprint_expr = make_arrow_udf(docs.sparkSession, compute_fingerprints, "long")(
        text_bytes()
    )
    fingerprints = stored(
        docs.select(
            "doc_id", text_key.alias("text_key"), fingerprint_expr.alias("fingerprint")
        ),
        "fingerprints",
    )
    # Deduplicate by fingerprint, so that exact duplicates become a single graph node.
    by_fingerprint = fingerprints.filter(F.isnotnull("doc_id")).groupBy("fingerprint")
    nodes = stored(
        by_fingerprint.agg(F.min(F.struct("doc_id", "text_key")).alias("first")),
        "distinct-fingerprints",
    )

    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance, max_bucket_size)
    )
    members = nodes.join(
        hint_shuffle_join(components.withColumnRenamed("node", "fingerprint")),
        "fingerprint",
        "left",
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    members = lookup_join(
        members.drop("first"), hint_shuffle_join(representatives), "component"
    ).drop("component")
    return lookup_join(fingerprints, hint_shuffle_join(members), "fingerprint")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.uint32)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return edges that put any two within ``max_distance`` bits in one component.

    Fingerprints that share a variant are compared pairwise in buckets of up to ``max_bucket_size``.
    Larger buckets are connected through midpoints instead, which preserves connectivity.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    masks = _long_array_literal(_variant_masks(max_distance))
    variants = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("variant", "mask")
    ).select(
        "fingerprint",
        "variant",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("signature"),
    )
    bucket_sizes = (
        variants.groupBy(VARIANT_KEY)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = stored(
        lookup_join(variants, hint_shuffle_join(bucket_sizes), VARIANT_KEY, "inner"),
        "shared-variants",
    )

    small_buckets = candidates.filter(F.col("size") <= max_bucket_size)
    left_df, right_df = (
        small_buckets.select(*VARIANT_KEY, F.col("fingerprint").alias(name))
        for name in ("one", "other")
    )
    within_distance = (
        F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
    )
    pairs = (
        left_df.join(hint_shuffle_join(right_df), VARIANT_KEY)
        .filter((F.col("one") < F.col("other")) & within_distance)
        .select("one", "other")
    )
    large_bucket_fingerprints = (
        candidates.filter(F.col("size") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    return pairs.union(_find_midpoint_edges(large_bucket_fingerprints, max_distance))


def _variant_masks(max_distance: int) -> list[int]:
    """Return the bitmask for each variant: one segment with its wildcard bit cleared.

    For an even distance the last segment needs no wildcard: if every other segment differs in two
    bits, it must match exactly.
    """
    n_segments = max_distance // 2 + 1
    masks = []
    for low, high in pairwise(BITS * i // n_segments for i in range(n_segments + 1)):
        segment_mask = (1 << high) - (1 << low)
        exact_match = high == BITS and max_distance % 2 == 0
        masks += (
            [segment_mask]
            if exact_match
            else [segment_mask - (1 << wildcard) for wildcard in range(low, high)]
        )
    return masks


def _find_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges without pairwise comparison. Any two near duplicates are within half the distance of some midpoint.

    All fingerprints around a midpoint are near duplicates of any within its inner radius, so one edge each is enough.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(outer_radius + 1)
        for bits in combinations(range(BITS), n_bits)
    ]
    midpoints = fingerprints.select(
        "fingerprint", F.explode(_long_array_literal(flip_masks)).alias("flip")
    )
    midpoints = midpoints.withColumn(
        "midpoint", F.col("fingerprint").bitwiseXOR(F.col("flip"))
    )
    hubs = midpoints.groupBy("midpoint").agg(
        F.min(F.when(F.bit_count("flip") <= inner_radius, F.col("fingerprint"))).alias(
            "hub"
        ),
        F.count("*").alias("size"),
    )
    edges = lookup_join(
        midpoints,
        hint_shuffle_join(hubs.filter(F.col("size") > 1)),
        "midpoint",
        "inner",
    )
    return edges.filter(F.col("fingerprint") != F.col("hub")).select(
        "fingerprint", "hub"
    )


def _long_array_literal(unsigned_values: list[int]) -> Column:
    return F.lit(np.array(unsigned_values, np.uint64).astype(np.int64))
