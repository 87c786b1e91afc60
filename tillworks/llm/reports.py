"""Reports that run each document operator on a source directory and summarise its output as counts and digests.

The reports are small enough to retain for comparing runs or corpora. A source directory contains
``documents.parquet`` and ``benchmark.parquet``. The SQL constants are DuckDB reference
implementations of some of the reports, which the tests compare against.
"""

import hashlib
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import arrays
from tillworks.llm.bpe import decode_tokens, encode_documents
from tillworks.llm.decontamination import find_benchmark_overlap
from tillworks.llm.documents import read_table, total_length
from tillworks.llm.line_dedup import remove_common_lines
from tillworks.llm.pii import HIGH_CONFIDENCE_KINDS, find_personal_data
from tillworks.llm.quality_rules import evaluate_quality
from tillworks.llm.runtime import make_arrow_udf
from tillworks.llm.simhash import near_duplicate_groups
from tillworks.llm.substring_dedup import remove_repeated_words
from tillworks.llm.suffix_dedup import remove_repeated_bytes
from tillworks.llm.token_store import read_token_store, write_token_store
from tillworks.llm.vocabularies import tokenizer_path
from tillworks.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def stored_tokens(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token store, then read back each document's start offset, token count and checksum."""
    target = target or new_scratch_path(spark, "token-store")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_store(
        read_table(spark, source, "documents"), target, tokenizer, END_ID, by_word=True
    )
    checksum = make_arrow_udf(spark, _crc32_of_ids, "long")("token_ids")
    return read_token_store(spark, target).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document results of removing 50-byte substrings that also occur in an earlier document."""
    return remove_repeated_bytes(_read_texts(spark, source), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        total_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for emails, IP addresses, cards and phone numbers."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(_read_texts(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def repeated_words(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document results of removing 50-word sequences that also occur in an earlier document."""
    return remove_repeated_words(_read_texts(spark, source), min_words=50).select(
        "doc_id",
        "n_words",
        total_length(F.col("removed_spans")).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS words FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= n_words
), later AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY words)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM later) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def common_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document results of removing lines that occur in ten or more documents."""
    deduplicated_df = remove_common_lines(_read_texts(spark, source), min_documents=10)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and which items match."""
    return find_benchmark_overlap(
        _read_texts(spark, source), read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's counts and its quality result under the thresholds for its language and source."""
    docs = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return evaluate_quality(docs, keep_text=False).select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    return with_round_trip(_read_texts(spark, source), tokenizer_dir).drop(
        "text", "token_ids"
    )


def with_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": make_arrow_udf(docs.sparkSession, _sha256_of_ids, "string")(
            "token_ids"
        ),
        "decoded_sha256": F.sha2(
            decode_tokens(docs.sparkSession, F.col("token_ids"), tokenizer), 256
        ),
    }
    return encode_documents(docs, tokenizer).withColumns(digests)


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _as_uint32(token_ids: pa.Array) -> Iterator[np.ndarray]:
    ids, offsets = arrays.flatten_lists(token_ids)
    packed = ids.astype("<u4")
    return (packed[start:end] for start, end in pairwise(offsets.tolist()))


def _crc32_of_ids(token_ids: pa.Array) -> pa.Array:
    return pa.array(map(zlib.crc32, _as_uint32(token_ids)), pa.int64())


def _sha256_of_ids(token_ids: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in _as_uint32(token_ids)], pa.string()
    )
