"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, footers and notices.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position,
which spreads even the most frequent line over many tasks to avoid skew, and lets each task see a
line's earliest occurrences first. The results are joined back as one compressed bitmap per document.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm import arrays
from tillworks.llm.documents import Corpus, text_bytes, with_fields, with_text
from tillworks.llm.runtime import make_arrow_udf, prepare, stored
from tillworks.operators.joins import lookup_join

HASH_COLUMNS = ["hash_high", "hash_low"]
LOCATION_COLUMNS = ["doc_id", "text_key", "position"]
OCCURRENCE_SCHEMA = (
    "hash_high long, hash_low long, doc_id long, text_key long, position int"
)


def remove_common_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, which omits lines found in ``min_documents`` or more documents.

    Text is split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII whitespace
    and lowercasing A-Z; blank lines are always kept. With ``keep_first``, the first occurrence of a
    common line is kept in the document with the smallest id.

    Every row is returned. Null or empty text counts as one empty line, and there is no limit on text
    or line length. Rows with the same id count as one document, and duplicate rows get the same
    result. Rows with a null id are neither counted nor changed. Empty input yields an empty result.
    Other columns pass through unless an output column has the same name.
    """
    corpus = Corpus.of(docs)
    joined_df, bitmap_col = corpus.joined(
        keep_bitmaps(corpus, min_documents, keep_first), "keep_bitmap"
    )
    return with_fields(joined_df, _filter_lines(joined_df, bitmap_col)).drop(bitmap_col)


def without_common_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Like ``remove_common_lines``, but overwrite ``text`` instead of adding columns. Null texts stay null."""
    corpus = Corpus.of(docs)
    joined_df, bitmap_col = corpus.joined(
        keep_bitmaps(corpus, min_documents, keep_first), "keep_bitmap"
    )
    return with_text(joined_df, _filter_lines(joined_df, bitmap_col)["kept_text"]).drop(
        bitmap_col
    )


def keep_bitmaps(
    corpus: Corpus, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and ``keep_bitmap`` for each document with at least one dropped line.

    Each bitmap is zlib-compressed and has one bit per line, most significant bit first, set if the
    line is kept. It is truncated after the byte containing the last dropped line.
    """
    spark = prepare(corpus.docs.sparkSession)
    # Materialise the hashes, since range partitioning needs an extra pass to sample the partition boundaries.
    hashes_df = stored(
        corpus.texts().mapInArrow(_hash_lines, OCCURRENCE_SCHEMA), "line-hashes"
    )
    sorted_df = hashes_df.repartitionByRange(
        *HASH_COLUMNS, *LOCATION_COLUMNS
    ).sortWithinPartitions(*HASH_COLUMNS, *LOCATION_COLUMNS)

    def flag_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_common_lines_in_batch(batch, min_documents, keep_first)
            for batch in batches
            if len(batch)
        )

    flagged_df = stored(
        sorted_df.mapInArrow(flag_lines, f"{OCCURRENCE_SCHEMA}, undecided boolean"),
        "line-verdicts",
    )
    boundary_drops_df = _resolve_boundary_lines(
        flagged_df.filter("undecided"), min_documents, keep_first
    )
    dropped_df = (
        flagged_df.filter(~F.col("undecided"))
        .select(LOCATION_COLUMNS)
        .unionByName(boundary_drops_df)
    )
    positions_df = dropped_df.groupBy("doc_id", "text_key").agg(
        F.collect_list("position").alias("dropped")
    )
    bitmap = make_arrow_udf(spark, _build_bitmaps, "binary")("dropped")
    return stored(
        positions_df.select("doc_id", "text_key", bitmap.alias("keep_bitmap")),
        "keep-bitmaps",
    )


def _hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, rows, positions = bytearray(), [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            for position, line in enumerate(text.lower().split(b"\n")):
                if key := line.strip():
                    digests += xxhash.xxh3_128_digest(key)
                    rows.append(row)
                    positions.append(position)
        hash_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
        doc_keys = batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int32()))
        yield pa.record_batch(
            [*hash_halves, *doc_keys.columns, pa.array(positions, pa.int32())],
            [*HASH_COLUMNS, *LOCATION_COLUMNS],
        )


def _find_common_lines_in_batch(
    batch: pa.RecordBatch, min_documents: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the line occurrences to drop from a sorted batch, plus those flagged ``undecided``.

    The first and last line hashes may continue in adjacent batches. For those two, occurrences in the
    first ``min_documents`` documents are undecided; later ones are guaranteed to be common and not first.
    """
    hash_high, hash_low, doc_ids = (
        batch[name].to_numpy() for name in (*HASH_COLUMNS, "doc_id")
    )
    is_first = arrays.run_start_mask(hash_high, hash_low)
    group_starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    running_doc_count = np.cumsum(is_first | arrays.run_start_mask(doc_ids))
    doc_rank = running_doc_count - running_doc_count[group_starts][group_ids] + 1

    is_common = np.maximum.reduceat(doc_rank, group_starts)[group_ids] >= min_documents
    is_undecided = ((group_ids == 0) | (group_ids == group_ids[-1])) & (
        doc_rank <= min_documents
    )
    should_drop = is_common & ~(is_first & keep_first)
    return batch.append_column("undecided", pa.array(is_undecided)).filter(
        is_undecided | should_drop
    )


def _resolve_boundary_lines(
    undecided_df: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    stats_df = undecided_df.groupBy(HASH_COLUMNS).agg(
        F.count_distinct("doc_id").alias("documents"),
        F.min(F.struct(*LOCATION_COLUMNS)).alias("first"),
    )
    common_df = lookup_join(
        undecided_df,
        stats_df.filter(F.col("documents") >= min_documents),
        HASH_COLUMNS,
        "inner",
    )
    return (
        common_df.filter(F.struct(*LOCATION_COLUMNS) != F.col("first"))
        if keep_first
        else common_df
    ).select(LOCATION_COLUMNS)


def _build_bitmaps(dropped: pa.Array) -> pa.Array:
    def build_bitmap(positions: list[int]) -> bytes:
        keep_mask = np.ones(max(positions) // 8 * 8 + 8, bool)
        keep_mask[positions] = False
        return zlib.compress(np.packbits(keep_mask))

    return pa.array(map(build_bitmap, dropped.to_pylist()), pa.binary())


def _filter_lines(docs: DataFrame, bitmap_col: str) -> Column:
    filter_udf = make_arrow_udf(
        docs.sparkSession,
        _apply_bitmaps,
        "n_lines long, n_dropped long, kept_text string",
    )
    return filter_udf(text_bytes(), bitmap_col)


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept_texts = texts.to_pylist()
    n_lines = np.array([text.count(b"\n") + 1 for text in kept_texts], np.int64)
    n_dropped = np.zeros_like(n_lines)
    for row, bitmap in enumerate(bitmaps.to_pylist()):
        if bitmap is not None:
            lines = kept_texts[row].split(b"\n")
            keep_mask = np.unpackbits(
                np.frombuffer(zlib.decompress(bitmap), np.uint8)
            ).tolist()
            kept_lines = [
                line for line, keep in zip(lines, keep_mask, strict=False) if keep
            ] + lines[len(keep_mask) :]
            kept_texts[row], n_dropped[row] = b"\n".join(kept_lines), len(lines) - len(
                kept_lines
            )
    kept_text = pa.array(kept_texts, pa.binary()).view(pa.string())
    return arrays.record(n_lines=n_lines, n_dropped=n_dropped, kept_text=kept_text)
