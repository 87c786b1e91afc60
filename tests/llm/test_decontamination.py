import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, samples
from tests.support import physical_plan
from tillworks.llm import arrays
from tillworks.llm.decontamination import (
    BenchmarkIndex,
    find_benchmark_overlap,
    without_benchmark_passages,
    without_contaminated_documents,
)


def benchmark(spark, items):
    return samples.create_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    )


def assert_overlap_found(spark, docs, items, **options):
    expected = Counter(
        (
            doc_id,
            n_words,
            samples.positions_to_spans(hits),
            tuple(ids),
            len(hits),
            bool(hits) and 20 * len(hits) >= n_words,
        )
        for (doc_id, _), (n_words, hits, ids) in zip(
            docs, brute_force.benchmark_hits(docs, items), strict=True
        )
    )
    result = find_benchmark_overlap(
        samples.create_documents_df(spark, docs), benchmark(spark, items), **options
    )
    assert (
        samples.counted(
            result,
            "doc_id",
            "n_words",
            "hit_spans",
            "item_ids",
            "n_hit",
            "contaminated",
        )
        == expected
    )


@pytest.mark.parametrize("options", [{}, {"block_bytes": 500}])
def test_overlap_matches_brute_force_on_edge_cases(spark, options):
    long_text = samples.random_text(random.Random(0), 50_000)
    docs = [*samples.make_edge_case_corpus(), (900, long_text)]
    texts = [text for _, text in docs if text and len(text) > 400]
    items = [
        (item_id, text[100:260].replace(" ", "; "))
        for item_id, text in enumerate(texts[:6], start=7)
    ]
    items += [
        (1, "ONE"),
        (2, "two words"),
        (2, "ab ab ab"),
        (None, "lead and"),
        (3, None),
        (4, "?!"),
        (5, long_text[-200:]),
    ]

    assert_overlap_found(spark, docs, [*items, items[0], (99, items[0][1])], **options)


def test_empty_tables(spark):
    assert_overlap_found(spark, [(1, "some text"), (2, None)], [])
    assert_overlap_found(spark, [], [(1, "some text")])


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(arrays, "scrambled", lambda values: np.zeros_like(values))
    no_hits = arrays.record(
        n=[0, 0],
        spans=arrays.build_span_lists(2, *np.zeros((3, 0), np.int32)),
        items=pa.nulls(2),
    )

    overlap = BenchmarkIndex(["x", "y"], [b"a b c", b"c b a"], 3).scan(
        pa.array([b"a c b", b"a c b a"]), no_hits
    )

    assert overlap.field("item_ids").to_pylist() == [[], ["y"]]


def test_drops_documents_at_five_percent_overlap_and_always_removes_passages(spark):
    docs = samples.create_documents_df(
        spark,
        [
            (1, "Secret, answer! " + "w " * 38),
            (2, "é secret answer " + "w " * 38),
            (3, None),
        ],
    )
    docs = samples.with_conflicting_columns(docs)
    items = benchmark(spark, [(1, "secret answer")])

    filtered_df = without_contaminated_documents(docs, items)
    cleaned_df = without_benchmark_passages(docs, items)

    assert samples.counted(filtered_df, "doc_id") == Counter([(2,), (3,)])
    assert samples.counted(cleaned_df, "text") == Counter(
        [("! " + "w " * 38,), ("é  " + "w " * 38,), (None,)]
    )
    assert filtered_df.dtypes == cleaned_df.dtypes == docs.dtypes
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    samples.assert_conflicting_columns_preserved(
        find_benchmark_overlap(docs.selectExpr("*", "'old' AS n_hit"), items)
    )
