import zlib
from collections import Counter

import pytest

from tests.llm import brute_force, samples
from tillworks.llm.documents import Corpus
from tillworks.llm.line_dedup import (
    keep_bitmaps,
    remove_common_lines,
    without_common_lines,
)


def assert_lines_removed(spark, docs, min_documents, keep_first=False):
    expected = Counter()
    for (doc_id, text), kept_lines in zip(
        docs,
        brute_force.filter_common_lines(docs, min_documents, keep_first),
        strict=True,
    ):
        n_lines = (text or "").count("\n") + 1
        expected[doc_id, n_lines, n_lines - len(kept_lines), "\n".join(kept_lines)] += 1
    result = remove_common_lines(
        samples.create_documents_df(spark, docs), min_documents, keep_first
    )
    assert (
        samples.counted(result, "doc_id", "n_lines", "n_dropped", "kept_text")
        == expected
    )


@pytest.mark.parametrize("min_documents", [2, 10])
def test_line_dedup_matches_brute_force_on_edge_cases(spark, min_documents):
    assert_lines_removed(spark, samples.make_edge_case_corpus(), min_documents)


@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_are_counted_across_batches_and_partitions(
    spark, settings, many_partitions, keep_first
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    doc_counts = {
        "Footer ": 90,
        "\tfooter": 5,
        "in ten": 10,
        "in nine": 9,
        "Été": 6,
        "été": 6,
    }
    docs = [
        (
            i,
            "\n".join(
                2 * [line for line, n in doc_counts.items() if i < n] + [f"own {i}"]
            ),
        )
        for i in range(90)
    ]

    assert_lines_removed(spark, docs, 10, keep_first)


def test_long_texts_and_empty_tables(spark):
    many_lines = "\n".join(map(str, range(60_000)))

    assert_lines_removed(
        spark, [(1, many_lines), (2, "59999\n7"), (3, "x" * 10**6), (4, "X" * 10**6)], 2
    )
    assert_lines_removed(spark, [], 2)


def test_builds_bitmaps_only_for_documents_with_dropped_lines(spark):
    docs = samples.create_documents_df(
        spark, [(1, "a\nshared\nb"), (2, "shared"), (3, "c")]
    )

    bitmaps = {
        row.doc_id: zlib.decompress(row.keep_bitmap)
        for row in keep_bitmaps(Corpus.of(docs), 2).collect()
    }

    assert bitmaps == {1: bytes([0b10111111]), 2: bytes([0b01111111])}


def test_line_dedup_preserves_schema_and_recomputes_n_chars(spark):
    docs = samples.create_documents_df(
        spark, [(1, "é\nshared"), (2, "shared"), (3, None)]
    ).selectExpr("*", "99L AS n_chars")
    docs = samples.with_conflicting_columns(docs)

    result = without_common_lines(docs, 2)

    assert result.dtypes == docs.dtypes
    assert samples.counted(result, "doc_id", "text", "n_chars") == Counter(
        [(1, "é", 1), (2, "", 0), (3, None, None)]
    )
    samples.assert_conflicting_columns_preserved(result)
