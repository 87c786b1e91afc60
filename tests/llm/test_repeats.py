"""Tests for byte-level and word-level substring deduplication."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force, samples
from tillworks.llm import arrays, superkmers
from tillworks.llm.documents import Corpus
from tillworks.llm.runtime import prepare
from tillworks.llm.substring_dedup import WordWindows, remove_repeated_words
from tillworks.llm.suffix_dedup import (
    ByteWindows,
    longest_previous_factors,
    remove_repeated_bytes,
    suffix_array,
)

# Small enough to force three shuffle rounds and hot minimisers on the test corpora, simulating a very large corpus.
TINY_BUCKETS = {"bucket_bytes": 2048, "max_fan_out": 5}


def assert_bytes_removed(spark, docs, min_bytes, **routing):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = Counter(
        (
            doc_id,
            len(data),
            samples.positions_to_spans(removed),
            bytes(b for i, b in enumerate(data) if i not in removed),
        )
        for (doc_id, data), removed in zip(
            encoded, brute_force.repeated_positions(encoded, min_bytes), strict=True
        )
    )
    result = remove_repeated_bytes(
        samples.create_documents_df(spark, docs), min_bytes, **routing
    )
    assert (
        samples.counted(result, "doc_id", "n_bytes", "removed_spans", "kept_bytes")
        == expected
    )


def assert_words_removed(spark, docs, min_words, **routing):
    tokenized = [
        (doc_id, tuple(brute_force.split_words(text))) for doc_id, text in docs
    ]
    expected = Counter(
        (
            doc_id,
            len(words),
            samples.positions_to_spans(removed),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        )
        for (doc_id, words), removed in zip(
            tokenized, brute_force.repeated_positions(tokenized, min_words), strict=True
        )
    )
    result = remove_repeated_words(
        samples.create_documents_df(spark, docs), min_words, **routing
    )
    assert (
        samples.counted(result, "doc_id", "n_words", "removed_spans", "kept_text")
        == expected
    )


parametrize_dedup_checks = pytest.mark.parametrize(
    "check", [assert_bytes_removed, assert_words_removed]
)


@parametrize_dedup_checks
@pytest.mark.parametrize(("length", "routing"), [(50, {}), (50, TINY_BUCKETS), (3, {})])
def test_dedup_matches_brute_force_on_edge_cases(spark, check, length, routing):
    check(spark, samples.make_edge_case_corpus(), length, **routing)


@parametrize_dedup_checks
def test_long_and_periodic_texts_are_compared_without_truncation(spark, check):
    text = samples.random_text(random.Random(1), 70_000)
    docs = [
        (1, text),
        (2, text[-900:]),
        (0, text[60_000:70_000]),
        (4, "a" * 70_000),
        (3, "a" * 50),
        (5, "a " * 900),
    ]

    check(spark, docs, 50)


@parametrize_dedup_checks
def test_empty_table(spark, check):
    check(spark, [], 50)


def test_keeps_first_occurrence_and_matches_below_min_length(spark):
    docs = samples.create_documents_df(
        spark, [(2, "xx a b c yy a b"), (1, "a b c a b c"), (3, "a b")]
    )

    actual = samples.counted(
        remove_repeated_words(docs, min_words=3), "doc_id", "kept_text"
    )

    assert actual == Counter([(1, "a b c a b c"), (2, "xx yy a b"), (3, "a b")])


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_preserves_extra_columns(spark, operator):
    docs = samples.create_documents_df(spark, [(1, "a b c"), (2, "a b c")]).selectExpr(
        "*", "'stale' AS removed_spans"
    )

    samples.assert_conflicting_columns_preserved(
        operator(samples.with_conflicting_columns(docs), 2)
    )


def collect_map_output(batches, windows, hot_minimisers):
    outputs = superkmers._generate_map_output(
        superkmers._extract_runs(batches, windows),
        windows,
        hot_minimisers,
        superkmers.BUCKET_BYTES,
    )
    runs, resolved_spans = zip(*outputs, strict=True)
    return superkmers.Runs.together(runs), np.concatenate(resolved_spans)


@pytest.mark.parametrize("is_crowded", [False, True])
@pytest.mark.parametrize(
    "windows", [ByteWindows(50, 16), WordWindows(50, 4)], ids=["bytes", "words"]
)
def test_map_side_dedup_emits_one_span_per_duplicate_text(windows, is_crowded):
    text = samples.random_text(random.Random(4), 400).encode()
    batch = pa.record_batch(
        {"doc_id": range(300), "text_key": [0] * 300, "text": [text] * 300}
    )
    minimisers = np.unique(
        next(superkmers._extract_runs([batch], windows)).places["route"]
    )

    runs, resolved_spans = collect_map_output(
        [batch], windows, minimisers if is_crowded else minimisers[:0]
    )

    length = windows.symbols(batch["text"]).text_offsets[1]
    assert set(runs.places["doc_id"]) == {0}
    assert resolved_spans.tolist() == [
        (doc_id, 0, 0, length) for doc_id in range(1, 300)
    ]


def test_spans_of_duplicate_texts_are_distributed_across_buckets():
    def get_span_bucket(task):
        batch = pa.record_batch(
            {
                "doc_id": [2 * task, 2 * task + 1],
                "text_key": [0, 0],
                "text": [b"=" * 50] * 2,
            }
        )
        runs, resolved_spans = collect_map_output(
            [batch], ByteWindows(50, 16), np.zeros(0, np.uint64)
        )
        runs.places["route"] %= 100 * superkmers.CELLS_PER_BUCKET
        blocks = superkmers._pack_shuffle_blocks(
            runs, resolved_spans, base=0, fan_out=100, stride=1, lane=0
        )
        return blocks.filter(blocks["settled"].is_valid())["address"][0].as_py()

    bucket_counts = Counter(map(get_span_bucket, range(300)))

    assert bucket_counts.keys() <= set(range(100)) and max(bucket_counts.values()) <= 15


@pytest.mark.parametrize("run_bytes", [0, 10**9, 10**11, 4 * 10**14])
def test_buckets_and_tasks_stay_bounded_at_any_size(run_bytes):
    routing = superkmers.Routing.of(
        run_bytes, superkmers.BUCKET_BYTES, superkmers.MAX_FAN_OUT, least_tasks=8
    )

    buckets_per_wave = routing.fan_out**routing.hops
    assert routing.fan_out <= superkmers.MAX_FAN_OUT
    assert run_bytes <= routing.hops * buckets_per_wave * superkmers.BUCKET_BYTES
    assert (
        8
        <= routing.tasks
        <= buckets_per_wave
        <= routing.tasks * superkmers.MAX_BUCKETS_PER_TASK
    )


def test_buckets_are_distributed_evenly_across_tasks(spark):
    blocks = spark.range(120).select((F.col("id") % 12).cast("int").alias("address"))
    routing = superkmers.Routing.of(
        0, superkmers.BUCKET_BYTES, superkmers.MAX_FAN_OUT, least_tasks=4
    )

    buckets = (
        routing.delivered(blocks).count().withColumn("task", F.spark_partition_id())
    )

    assert samples.counted(buckets, "task", "count") == {
        (task, 10): 3 for task in range(4)
    }


def test_hot_minimiser_is_distributed_across_buckets(spark):
    rng = random.Random(2)
    windows = ByteWindows(50, 16)
    phrase = samples.random_text(rng, 7)
    docs = [
        (
            doc_id,
            f"{samples.random_text(rng, 9)} {phrase} {samples.random_text(rng, 9)}",
        )
        for doc_id in range(600)
    ]
    texts = Corpus.of(samples.create_documents_df(prepare(spark), docs)).texts()

    def get_max_runs_per_key(hot_minimisers):
        runs, _ = collect_map_output(
            texts.toArrow().to_batches(), windows, hot_minimisers
        )
        return max(Counter(runs.places["route"].tolist()).values())

    assert get_max_runs_per_key(np.zeros(0, np.uint64)) > 400
    assert (
        get_max_runs_per_key(
            superkmers._find_hot_minimisers(texts, windows, crowded_bytes=2000)
        )
        <= 40
    )


def test_repeat_detection_uses_bounded_memory_on_periodic_text():
    batch = pa.record_batch(
        {"doc_id": [1, 2], "text_key": [0, 0], "text": [b"ab" * 30, b"ab" * 2_000_000]}
    )
    runs = superkmers.Runs.together(
        list(superkmers._extract_runs([batch], ByteWindows(50, 16)))
    )

    tracemalloc.start()
    spans = superkmers._find_run_repeats(runs, ByteWindows(50, 16))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert list(
        zip(*arrays.merge_spans(spans["doc_id"], spans["start"], spans["end"]))
    ) == [(2, 0, 4_000_000)]
    assert peak_bytes < 50 * 1024**2


@hypothesis_settings(deadline=None)
@given(st.text("ab\x00", min_size=1, max_size=60), st.integers(1, 5))
def test_suffix_array_and_longest_previous_factors(text, min_length):
    data = text.encode() + b"\xff"
    starts = np.arange(len(text))

    def compute_lcp(i, j):
        return len(os.path.commonprefix([text[i:], text[j:]]))

    order, lcp = suffix_array(
        np.frombuffer(data, np.uint8), starts, len(text) - starts, depth=64
    )
    factors = [
        max((compute_lcp(start, prev_start) for prev_start in range(start)), default=0)
        for start in order
    ]

    assert order.tolist() == sorted(starts, key=lambda start: data[start:])
    assert lcp.tolist() == [0, *map(compute_lcp, order, order[1:])]
    assert longest_previous_factors(order, lcp, min_length).tolist() == [
        n * (n >= min_length) for n in factors
    ]


def test_runs_are_far_smaller_than_their_windows():
    text = samples.random_text(random.Random(3), 5000).encode()
    batch = pa.record_batch({"doc_id": [1], "text_key": [0], "text": [text]})

    run_metadata, _ = superkmers.Runs.together(
        list(superkmers._extract_runs([batch], ByteWindows(50, 16)))
    )

    assert (run_metadata["bytes"] - 49).sum() == len(text) - 49
    assert run_metadata["bytes"].sum() < 4 * len(text)
