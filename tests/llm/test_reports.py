"""Tests for the reports and the corpus pipeline, run on the sample corpus."""

import hashlib
import random
import struct
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force, samples
from tests.support import assert_same_rows
from tillworks.llm import reports
from tillworks.llm.runtime import stored
from tillworks.llm.vocabularies import tokenizer_path


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(source):
    return sorted(samples.read_documents(source))


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_report(report, schema, docs, expected):
    """Assert that the report's leading columns are ``doc_id`` plus ``schema`` and contain the expected values.

    ``expected`` has one tuple of values per document, in the same order as ``docs``.
    """
    column_names = ["doc_id", *(field.split()[0] for field in schema.split(", "))]
    assert (
        ", ".join(map(" ".join, report.dtypes[: len(column_names)]))
        == f"doc_id bigint, {schema}"
    )
    expected_rows = [
        (doc_id, *values) for (doc_id, _), values in zip(docs, expected, strict=True)
    ]
    assert samples.counted(report, *column_names) == Counter(expected_rows)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.repeated_words, reports.REPEATED_WORDS_SQL),
        (reports.common_lines, reports.COMMON_LINES_SQL),
    ],
    ids=["repeated_words", "common_lines"],
)
def test_report_matches_reference_sql(spark, typical, report, sql):
    connection = duckdb.connect().register(
        "documents", pq.read_table(f"{typical}/documents.parquet")
    )

    assert_same_rows(report(spark, typical), connection.sql(sql).to_arrow_table())


def test_stored_tokens(spark, source, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(reports.WORD_TOKENIZER))
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for _, text in docs
    ]
    expected = zip(
        accumulate(map(len, ids[:-1]), initial=0),
        map(len, ids),
        map(zlib.crc32, map(packed, ids)),
    )

    assert_report(
        reports.stored_tokens(spark, source),
        "start bigint, n_tokens bigint, ids_crc32 bigint",
        docs,
        expected,
    )


def test_near_duplicates(spark, source, docs):
    expected = [
        (f"{fingerprint:016x}", component)
        for fingerprint, component in brute_force.simhash_components(docs)
    ]

    assert_report(
        reports.near_duplicates(spark, source),
        "fingerprint string, component_id bigint",
        docs,
        expected,
    )


def test_repeated_bytes(spark, source, docs):
    encoded = [(doc_id, text.encode()) for doc_id, text in docs]
    expected = []
    for (_, data), removed in zip(
        encoded, brute_force.repeated_positions(encoded, 50), strict=True
    ):
        kept_bytes = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        expected.append(
            (
                len(data),
                len(removed),
                len(samples.positions_to_spans(removed)),
                sha256(kept_bytes),
            )
        )

    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert_report(reports.repeated_bytes(spark, source), schema, docs, expected)


def test_personal_data(spark, typical):
    docs = samples.read_documents(typical)
    expected = []
    for _, text in docs:
        spans = brute_force.find_high_confidence_pii(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (*counts, sha256(",".join("{}:{}:{}".format(*span) for span in spans)))
        )

    schema = (
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string"
    )
    assert_report(reports.personal_data(spark, typical), schema, docs, expected)


def test_benchmark_overlap(spark, typical):
    docs = samples.read_documents(typical)
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{typical}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(ids)),
            bool(hits) and 20 * len(hits) >= n_words,
        )
        for n_words, hits, ids in brute_force.benchmark_hits(docs, items)
    ]

    schema = "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    assert_report(reports.benchmark_overlap(spark, typical), schema, docs, expected)
    assert any(row[-1] for row in expected)


def test_document_quality(spark, source, docs):
    expected = [brute_force.text_counts(text) for _, text in docs]

    schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    assert_report(reports.document_quality(spark, source), schema, docs, expected)


def test_token_round_trip(spark, source, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(reports.BYTE_TOKENIZER))
    encoded = [tokenizer.encode(text, add_special_tokens=False).ids for _, text in docs]
    expected = [
        (len(ids), sha256(packed(ids)), sha256(tokenizer.decode(ids, False)))
        for ids in encoded
    ]

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_report(reports.token_round_trip(spark, source), schema, docs, expected)


def write_corpus(spark, folder, docs, items):
    metadata_exprs = "'en' AS lang", "'web' AS source", "bigint(len(text)) AS n_chars"
    samples.create_documents_df(spark, docs).selectExpr(
        "*", *metadata_exprs
    ).write.parquet(f"{folder}/documents.parquet")
    samples.create_documents_df(spark, items).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [samples.random_text(rng, 120) for _ in range(12)]
    question = samples.random_text(rng, 20)
    docs = [
        (doc_id, f"{text}\nAll rights reserved")
        for doc_id, text in enumerate(clean_texts)
    ]
    docs += [
        (20, "too short"),
        (21, samples.random_text(rng, 100) + " $$$" * 30),
        (22, None),
    ]
    docs += [
        (30, clean_texts[0].replace(" ", "  ")),
        (40, f"{samples.random_text(rng, 100)} {question}"),
    ]

    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, [(1, question)])
    )

    expected = Counter(
        (doc_id, len(text), sha256(text)) for doc_id, text in enumerate(clean_texts)
    )
    assert samples.counted(result, "doc_id", "n_chars", "decoded_sha256") == expected


@pytest.mark.parametrize(
    "rows", [samples.make_edge_case_corpus(), []], ids=["odd", "empty"]
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path, rows):
    folder = write_corpus(spark, tmp_path, rows, [(1, "one")])
    docs = samples.with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )

    results = [
        stored(stage(spark, docs, folder), name)
        for name, stage in corpus_pipeline.STAGES
    ]

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert [result.count() == len(rows) for result in results] == [
        not rows,
        True,
        not rows,
        not rows,
        True,
    ]
