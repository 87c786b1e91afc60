"""Byte-level substring deduplication using suffix arrays and longest previous factors (LPF).

Among the suffixes of earlier documents, the one with the longest common prefix (LCP) with a given
suffix is the nearest to its left or right in suffix order (Crochemore and Ilie, "Computing Longest
Previous Factor in linear time and applications", 2008). A corpus-wide suffix array would not fit in
memory, so suffixes are partitioned by the minimiser of their leading bytes, which keeps sufficiently
long matches together. Each partition builds its own suffix, LCP and LPF arrays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm import arrays
from tillworks.llm.documents import SPANS_SCHEMA, Corpus, text_bytes, with_fields
from tillworks.llm.runtime import make_arrow_udf
from tillworks.llm.superkmers import (
    BUCKET_BYTES,
    MAX_FAN_OUT,
    Symbols,
    Windows,
    repeated_spans,
)

# Long enough that few seeds of natural text are frequent, short enough that runs stay long.
SEED_BYTES = 16
# This byte never occurs in valid UTF-8.
TERMINATOR = 0xFF
BYTE_PLACE_VALUES = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``removed_spans`` (maximal, end-exclusive byte ranges) and ``kept_bytes``, which
    is binary because a span may split a multi-byte character. Matches never cross document boundaries
    and use the original input, so the first occurrence is always kept.

    Every row is returned. A null text is treated as empty, and long texts are not truncated. Rows with
    the same id do not match each other, so repeats within a document are kept and duplicate rows get
    the same result. A row with a null id is not compared and has nothing removed. Empty input gives an
    empty result. Extra columns pass through unless their names collide with an output column.
    """
    corpus = Corpus.of(docs)
    windows = ByteWindows(min_bytes, min(min_bytes, SEED_BYTES))
    joined_df, spans_col = corpus.joined(
        repeated_spans(corpus.texts(), windows, bucket_bytes, max_fan_out), "spans"
    )
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession,
        _remove_byte_spans,
        f"n_bytes long, removed_spans {SPANS_SCHEMA}, kept_bytes binary",
    )
    return with_fields(joined_df, remove_spans_udf(text_bytes(), spans_col)).drop(
        spans_col
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_strings(texts)
    merged_spans = arrays.merge_spans(*arrays.flatten_spans(spans))
    keep_mask, kept_offsets = arrays.mask_outside_spans(offsets, *merged_spans)
    return arrays.record(
        n_bytes=np.diff(offsets),
        removed_spans=arrays.build_span_lists(len(texts), *merged_spans),
        kept_bytes=arrays.build_string_array(data[keep_mask], kept_offsets).cast(
            pa.binary()
        ),
    )


class ByteWindows(Windows):
    def symbols(self, texts: pa.Array) -> Symbols:
        return Symbols(*arrays.flatten_strings(texts))

    def seed_hashes(self, symbols: Symbols, start: int, end: int) -> np.ndarray:
        width = min(self.seed, 8)
        chunks = arrays.sliding_uint64(symbols.data[start:end])[
            : end - start - width + 1
        ] << np.uint64(64 - 8 * width)
        return arrays.window_hashes(chunks, self.seed, covered=width)

    def repeats(self, runs: pa.Array, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        data, offsets = arrays.flatten_strings(runs)
        run_lengths = np.diff(offsets)
        data = np.insert(data, offsets[1:], TERMINATOR)
        run_starts = offsets[:-1] + np.arange(len(runs))
        # Skip suffixes below the minimum match length; they are checked in the run that holds their full window.
        run_ids = np.repeat(np.arange(len(runs)), run_lengths - self.length + 1)
        starts = arrays.expand_ranges(run_starts, run_lengths - self.length + 1)

        order, lcp = suffix_array(
            data,
            starts,
            (run_starts + run_lengths)[run_ids] - starts,
            depth=2 * self.length,
        )
        lpf = np.empty_like(lcp)
        lpf[order] = longest_previous_factors(doc_ids[run_ids[order]], lcp, self.length)
        duplicate_indices = np.flatnonzero(lpf)
        offsets_in_run = (
            starts[duplicate_indices] - run_starts[run_ids[duplicate_indices]]
        )
        return (
            run_ids[duplicate_indices],
            offsets_in_run,
            offsets_in_run + lpf[duplicate_indices],
        )


def suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Sort suffixes by their first ``depth`` bytes, and return the order and each one's LCP with its predecessor.

    Each pass sorts only the suffixes that are still tied, using a key of their tie group id followed
    by as many further bytes as fit in 64 bits.
    """
    chunks = arrays.sliding_uint64(data, ">", beyond=depth).astype(np.uint64)
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth)
    lcp[:1] = 0
    tied_ranks = order.copy()
    group_ids = np.zeros(len(starts), np.uint64)
    sorted_depth = 0
    while len(tied_ranks) and sorted_depth < depth:
        step = min(depth - sorted_depth, (64 - int(group_ids[-1]).bit_length()) // 8)
        suffix_ids = order[tied_ranks]
        keys = (group_ids << np.uint64(8 * step)) | (
            chunks[starts[suffix_ids] + sorted_depth] >> np.uint64(64 - 8 * step)
        )
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        key_order = np.argsort(keys, kind="stable" if sorted_depth else None)
        keys, order[tied_ranks] = keys[key_order], suffix_ids[key_order]

        key_diffs = keys[1:] ^ keys[:-1]
        split_indices = np.flatnonzero(
            (key_diffs != 0) & (group_ids[1:] == group_ids[:-1])
        )
        lcp[tied_ranks[split_indices + 1]] = (
            sorted_depth
            + step
            - (key_diffs[split_indices] >= BYTE_PLACE_VALUES[:step, None]).sum(
                0, np.int16
            )
        )
        is_group_start = arrays.run_start_mask(keys)
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied_ranks = tied_ranks[still_tied]
        group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        sorted_depth = sorted_depth + step
    lengths = lengths[order]
    return order, np.minimum(lcp, np.minimum(lengths, np.roll(lengths, 1)))


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """For each suffix in sorted order, return its maximum LCP with one at a smaller position, or 0 if below ``min_length``."""
    left_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    lpf = np.maximum(left_lcp, right_lcp)
    return lpf * (lpf >= min_length)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest suffix to its left that has a smaller position.

    Uses pointer jumping, and stops early for a suffix once its LCP falls below ``min_length``.
    """
    pointers = np.arange(len(lcp)) - 1
    running_lcp = lcp.copy()
    active = np.flatnonzero(running_lcp >= min_length)
    while len(active):
        active = active[positions[pointers[active]] >= positions[active]]
        skipped = pointers[active]
        running_lcp[active], pointers[active] = (
            np.minimum(running_lcp[active], running_lcp[skipped]),
            pointers[skipped],
        )
        active = active[running_lcp[active] >= min_length]
    return running_lcp
