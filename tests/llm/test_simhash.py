import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm import brute_force, samples
from tillworks.llm.simhash import (
    find_near_duplicate_edges,
    fingerprint,
    near_duplicate_groups,
    without_near_duplicates,
)


def generate_near_duplicates(rng, count):
    words = samples.random_text(rng, 1500).split()
    for _ in range(count):
        words[rng.randrange(len(words))] = "changed"
        yield " ".join(words)


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_reference_implementation(shingle_words):
    for text in [
        *samples.EDGE_CASE_TEXTS,
        "a b c d",
        "tie break",
        samples.random_text(random.Random(0), 20_000),
    ]:
        assert fingerprint(
            (text or "").encode(), shingle_words
        ) % 2**64 == brute_force.simhash(text, shingle_words)


def test_edge_cases_and_near_duplicate_chains_match_brute_force(spark):
    docs = [
        *samples.make_edge_case_corpus(),
        *enumerate(generate_near_duplicates(random.Random(1), 30), start=1000),
    ]
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in zip(
            docs, brute_force.simhash_components(docs), strict=True
        )
    ]

    rows = near_duplicate_groups(
        samples.with_conflicting_columns(samples.create_documents_df(spark, docs))
    ).collect()

    assert Counter(
        (doc_id, value % 2**64, component) for doc_id, value, component in rows
    ) == Counter(expected)
    assert len({component for _, _, component in expected[-30:]}) < len(
        {value for _, value, _ in expected[-30:]}
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(1, 2), (2, 1000), (2, 3), (3, 1000), (3, 3)]
)
def test_edges_respect_max_distance_and_connect_all_near_duplicates(
    spark, max_distance, max_bucket
):
    rng = random.Random(2)
    values = {0, 2**64 - 1, 0x0123456789ABCDEF}
    while len(values) < 150:
        flipped_bits = rng.sample(
            [0, 1, 5, 20, 31, 32, 33, 47, 62, 63, rng.randrange(6, 20)],
            rng.randint(1, 4),
        )
        values.add(rng.choice(sorted(values)) ^ sum(1 << bit for bit in flipped_bits))
    signed_values = [value - 2**64 * (value >= 2**63) for value in values]

    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed_values})),
        max_distance,
        max_bucket,
    ).collect()

    components = {value: frozenset([value]) for value in signed_values}
    for src, dst in edges:
        assert 0 < ((src ^ dst) % 2**64).bit_count() <= max_distance
        components |= dict.fromkeys(
            components[src] | components[dst], components[src] | components[dst]
        )
    assert components == brute_force.groups(signed_values, max_distance)


@pytest.mark.parametrize(
    "repeated_rows", [[], [(1, "Same Text"), (1, "same  text"), (4, "other")]]
)
def test_deduplication_keeps_one_row_per_group(spark, repeated_rows):
    docs = [
        (2, "same text"),
        (1, "Same Text"),
        (None, "same text"),
        (4, "other"),
        (6, ""),
        (5, None),
        *repeated_rows,
    ]

    result = without_near_duplicates(
        samples.with_conflicting_columns(samples.create_documents_df(spark, docs))
    )

    assert samples.counted(result, "doc_id") == Counter([(1,), (None,), (4,), (5,)])
    samples.assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert near_duplicate_groups(samples.create_documents_df(spark, [])).collect() == []
