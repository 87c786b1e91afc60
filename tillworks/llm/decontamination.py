"""Benchmark decontamination: find benchmark passages in training text and remove them or their documents.

Hashes of the benchmark's word windows (n-grams) are broadcast. Every document window is looked up
in them and each hit is verified word by word, so the documents are never shuffled.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm import arrays
from tillworks.llm.documents import (
    SPANS_SCHEMA,
    text_bytes,
    total_length,
    unique_column_name,
    with_fields,
    with_text,
)
from tillworks.llm.runtime import make_arrow_udf, stored

# An index uses under 50 bytes per word, and therefore under 25 bytes per byte of benchmark text.
DEFAULT_BLOCK_BYTES = 8 * 1024**2
FILTER_BITS = 22

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)
WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
OVERLAP_SCHEMA = (
    f"struct<n_words: long, hit_spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: float = 5,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's n-gram overlap with the ``text`` of the benchmark items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Every n-gram of
    ``window`` words in an item is matched; shorter items must match in full. Adds ``n_words``,
    ``hit_spans`` (merged word offsets, end-exclusive), ``item_ids`` (distinct, sorted strings),
    ``n_hit`` and ``contaminated`` (true if there are hits covering at least ``percent`` of the words).
    The benchmark is broadcast in blocks of about ``block_bytes``, with one pass per block.

    Rows are scanned independently, without truncation or deduplication, regardless of id. Null or
    empty text has no words, in either table. Duplicate ``item_id`` values are listed once; items
    with a null id produce hits but are not listed. An empty benchmark produces no hits, and empty
    input yields an empty result. Other columns pass through unless an output column has the same name.
    """
    scanned_df, overlap_col = _scan_benchmark(docs, benchmark, window, block_bytes)
    overlap = F.col(overlap_col)
    metrics = {
        "n_hit": total_length(overlap["hit_spans"]),
        "contaminated": _is_contaminated(overlap, percent),
    }
    return with_fields(scanned_df, overlap).withColumns(metrics).drop(overlap_col)


def without_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: float = 5,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_benchmark_overlap`` flags as contaminated, leaving the rest unchanged."""
    scanned_df, overlap_col = _scan_benchmark(docs, benchmark, window, block_bytes)
    return scanned_df.filter(~_is_contaminated(F.col(overlap_col), percent)).drop(
        overlap_col
    )


def without_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by ``find_benchmark_overlap`` from each text, keeping all rows. Null texts stay null."""
    scanned_df, overlap_col = _scan_benchmark(docs, benchmark, window, block_bytes)
    remove_udf = make_arrow_udf(docs.sparkSession, _remove_passages, "binary")
    return with_text(
        scanned_df, remove_udf(text_bytes(), F.col(overlap_col)["hit_spans"])
    ).drop(overlap_col)


def _is_contaminated(overlap: Column, percent: float) -> Column:
    n_hit = total_length(overlap["hit_spans"])
    return (n_hit > 0) & (100 * n_hit >= percent * overlap["n_words"])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = arrays.flatten_strings(texts)
    return arrays.split_words(
        arrays.build_string_array(
            data.tobytes().translate(NORMALISATION_TABLE), offsets
        )
    )


class WindowSet(NamedTuple):
    """The distinct benchmark windows of one length, sorted by hash."""

    length: int
    hashes: np.ndarray
    starts: np.ndarray
    items: pa.Array

    @classmethod
    def of(
        cls, codes: np.ndarray, length: int, starts: np.ndarray, items: np.ndarray
    ) -> Self:
        hashes = arrays.window_hashes(codes.astype(np.uint64), length)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        unique_idx = np.flatnonzero(
            arrays.run_start_mask(*(codes[starts + i] for i in range(length)))
        )
        return cls(
            length,
            hashes[unique_idx],
            starts[unique_idx],
            arrays.build_list_array(items[order], np.append(unique_idx, len(order))),
        )


class BenchmarkIndex:
    """An index over one block of benchmark items, holding dictionary-encoded words and window hashes."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window: int
    ) -> None:
        words, offsets = _words(pa.array(texts, pa.binary()))
        encoded = words.dictionary_encode()
        self.item_ids = pa.array(item_ids, pa.string())
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.window_sets: list[WindowSet] = []
        # A hash-prefix filter rejects most document windows without a binary search.
        self.is_taken = np.zeros(1 << FILTER_BITS, bool)
        word_counts = np.diff(offsets)
        lengths = np.minimum(word_counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length).astype(np.int32)
            n_windows = word_counts[items] - length + 1
            windows = WindowSet.of(
                self.codes,
                length,
                arrays.expand_ranges(offsets[items], n_windows),
                np.repeat(items, n_windows),
            )
            self.window_sets.append(windows)
            self.is_taken[windows.hashes >> (64 - FILTER_BITS)] = True

    def scan(self, texts: pa.Array, previous_overlap: pa.Array) -> pa.Array:
        """Scan texts against this block and merge the hits with the overlap from previous blocks."""
        words, offsets = _words(texts)
        codes = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        _, previous_spans, previous_items = previous_overlap.flatten()
        spans = [arrays.flatten_spans(previous_spans)]
        item_ids = [set(ids or ()) for ids in previous_items.to_pylist()]
        for windows in self.window_sets:
            starts, window_idx = self._occurrences(codes, windows)
            rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + windows.length <= offsets[rows + 1]
            rows, starts, window_idx = (
                rows[in_bounds],
                (starts - offsets[rows])[in_bounds],
                window_idx[in_bounds],
            )
            spans.append((rows, starts, starts + windows.length))
            rows, window_idx = _distinct_pairs(rows, window_idx)
            items, item_offsets = arrays.flatten_lists(windows.items.take(window_idx))
            rows, items = _distinct_pairs(np.repeat(rows, np.diff(item_offsets)), items)
            for row, item_id in zip(
                rows.tolist(), self.item_ids.take(items).to_pylist(), strict=True
            ):
                item_ids[row].add(item_id)
        merged = arrays.merge_spans(*map(np.concatenate, zip(*spans, strict=True)))
        return arrays.record(
            n_words=np.diff(offsets),
            hit_spans=arrays.build_span_lists(len(texts), *merged),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        )

    def _occurrences(
        self, codes: np.ndarray, windows: WindowSet
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start position in ``codes`` and its index in ``windows``."""
        hashes = arrays.window_hashes(codes.astype(np.uint64), windows.length)
        starts = np.flatnonzero(self.is_taken[hashes >> (64 - FILTER_BITS)])
        low, high = (
            np.searchsorted(windows.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, window_idx = np.repeat(starts, high - low), arrays.expand_ranges(
            low, high - low
        )
        for i in range(windows.length):
            is_match = codes[starts + i] == self.codes[windows.starts[window_idx] + i]
            starts, window_idx = starts[is_match], window_idx[is_match]
        return starts, window_idx


def _distinct_pairs(
    rows: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((rows << 32) + indices), 1 << 32)


def _build_indexes(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Yield one or more indexes, each covering up to ``block_bytes`` of the benchmark or a single oversized item."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_ids, texts, size = [], [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), text_bytes()
    ).toLocalIterator():
        item_bytes = len(text) + len(item_id or "") + 1
        if texts and size + item_bytes > block_bytes:
            yield BenchmarkIndex(item_ids, texts, window)
            item_ids, texts, size = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        size += item_bytes
    yield BenchmarkIndex(item_ids, texts, window)


def _scan_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a temporary overlap column and return the DataFrame and the column name."""
    overlap_col = unique_column_name(docs, "overlap")
    docs = docs.withColumn(overlap_col, F.lit(None).cast(OVERLAP_SCHEMA))
    for pass_number, index in enumerate(_build_indexes(benchmark, window, block_bytes)):
        # Materialise between passes so that a task holds only one block at a time.
        docs = _scan_index(
            stored(docs, "benchmark-pass") if pass_number else docs, overlap_col, index
        )
    return docs, overlap_col


def _scan_index(docs: DataFrame, overlap_col: str, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def scan(texts: pa.Array, previous_overlap: pa.Array) -> pa.Array:
        return broadcast_index.value.scan(texts, previous_overlap)

    return docs.withColumn(
        overlap_col,
        make_arrow_udf(docs.sparkSession, scan, OVERLAP_SCHEMA)(
            text_bytes(), overlap_col
        ),
    )


def _remove_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: bytes, hits: list[dict[str, int]]) -> bytes:
        words = [word.span() for word in WORD_PATTERN.finditer(text)] if hits else []
        bounds = [
            0,
            *(
                pos
                for hit in hits
                for pos in (words[hit["start"]][0], words[hit["end"] - 1][1])
            ),
            len(text),
        ]
        return b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )

    return pa.array(
        map(remove_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
    )
