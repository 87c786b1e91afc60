"""Exact deduplication of word sequences across documents.

Consecutive windows that share a minimiser are shuffled to its bucket as one string (see ``superkmers``).
Each bucket sorts its windows by their words, so matching is exact rather than hash-based.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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

SEED_WORDS = 4
SPACE = pa.scalar(b" ", pa.large_binary())
EMPTY_BYTES = pa.scalar(b"", pa.large_binary())


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Adds ``n_words``,
    ``removed_spans`` (maximal, end-exclusive word ranges) and ``kept_text``, the remaining words joined
    by single spaces. Matching uses the original input, so the first occurrence is always kept.

    Every row is returned. A null text has no words, and long texts are not truncated. Rows with the
    same id do not match each other, so repeats within a document are kept and duplicate rows get the
    same result. A row with a null id is not compared and has nothing removed. Empty input gives an
    empty result. Extra columns pass through unless their names collide with an output column.
    """
    corpus = Corpus.of(docs)
    windows = WordWindows(min_words, min(min_words, SEED_WORDS))
    joined_df, spans_col = corpus.joined(
        repeated_spans(corpus.texts(), windows, bucket_bytes, max_fan_out), "spans"
    )
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession,
        _remove_word_spans,
        f"n_words long, removed_spans {SPANS_SCHEMA}, kept_text string",
    )
    return with_fields(joined_df, remove_spans_udf(text_bytes(), spans_col)).drop(
        spans_col
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, offsets = arrays.split_words(texts)
    merged_spans = arrays.merge_spans(*arrays.flatten_spans(spans))
    keep_mask, kept_offsets = arrays.mask_outside_spans(offsets, *merged_spans)
    kept_text = pc.binary_join(
        arrays.build_list_array(words.filter(keep_mask), kept_offsets), SPACE
    )
    return arrays.record(
        n_words=np.diff(offsets),
        removed_spans=arrays.build_span_lists(len(texts), *merged_spans),
        kept_text=kept_text.cast(pa.binary()).view(pa.string()),
    )


class WordWindows(Windows):
    def symbols(self, texts: pa.Array) -> Symbols:
        words, offsets = arrays.split_words(texts)
        data, bounds = arrays.flatten_strings(
            pc.binary_join_element_wise(words, EMPTY_BYTES, SPACE)
        )
        return Symbols(data, offsets, bounds)

    def seed_hashes(self, symbols: Symbols, start: int, end: int) -> np.ndarray:
        """Hash seeds using only each word's length and first and last eight bytes, which is enough for bucketing."""
        bounds = symbols.bounds[start : end + 1]
        chunks = arrays.sliding_uint64(symbols.data[bounds[0] : bounds[-1]])
        word_starts = bounds[:-1] - bounds[0]
        word_lengths = np.diff(bounds)
        excess_bits = (8 * np.maximum(8 - word_lengths, 0)).astype(np.uint64)
        prefixes = chunks[word_starts] << excess_bits
        suffixes = chunks[word_starts + np.maximum(word_lengths - 8, 0)] << excess_bits
        return arrays.window_hashes(
            arrays.scrambled(prefixes + word_lengths.astype(np.uint64)) + suffixes,
            self.seed,
        )

    def repeats(self, runs: pa.Array, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        data, offsets = arrays.flatten_strings(runs)
        bounds = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
        words = arrays.build_string_array(data, bounds).dictionary_encode()
        codes = words.indices.to_numpy().astype(
            np.min_scalar_type(len(words.dictionary))
        )
        run_starts = np.searchsorted(bounds, offsets)
        windows_per_run = np.diff(run_starts) - self.length + 1
        run_ids = np.repeat(np.arange(len(runs)), windows_per_run)
        starts = arrays.expand_ranges(run_starts[:-1], windows_per_run)

        # View each window as a fixed-width byte string of its words' dictionary codes.
        shape = len(codes) - self.length + 1
        dtype = f"S{self.length * codes.itemsize}"
        windows = np.ndarray(shape, dtype, codes, strides=codes.strides)[starts]
        order = np.argsort(windows, kind="stable")
        group_starts = np.flatnonzero(arrays.run_start_mask(windows[order]))
        group_sizes = np.diff(group_starts, append=len(order))
        window_doc_ids = doc_ids[run_ids[order]]
        duplicate_indices = order[
            window_doc_ids
            > np.repeat(np.minimum.reduceat(window_doc_ids, group_starts), group_sizes)
        ]
        offsets_in_run = (
            starts[duplicate_indices] - run_starts[run_ids[duplicate_indices]]
        )
        return run_ids[duplicate_indices], offsets_in_run, offsets_in_run + self.length
