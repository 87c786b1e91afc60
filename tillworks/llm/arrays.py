"""NumPy and Arrow helpers shared by the operators. String batches are stored as one buffer plus offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio. It mixes bits well and is odd, so multiplication modulo 2**64 is invertible.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat word array and each text's offset into it."""
    tokens = pc.ascii_split_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    data, offsets = flatten_strings(tokens.values)
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(offsets[1:] == offsets[:-1])
    text_offsets = tokens.offsets.to_numpy()
    return build_string_array(
        data, np.delete(offsets, empty_indices)
    ), text_offsets - np.searchsorted(empty_indices, text_offsets)


def sliding_uint64(
    data: np.ndarray, byte_order: str = "<", beyond: int = 0
) -> np.ndarray:
    """Read a uint64 at every byte offset, plus ``beyond`` offsets past the end, padding the data with zeros."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, f"{byte_order}u8", padded, strides=(1,))


def scrambled(values: np.ndarray) -> np.ndarray:
    """Apply a fast bijective hash to 64-bit integers."""
    mixed = values * np.uint64(HASH_MULTIPLIER)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(HASH_MULTIPLIER)
    return mixed


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols by doubling from hashes of windows of size ``covered``."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = scrambled(hashes[:-step]) + hashes[step:]
        covered += step
    return scrambled(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by repeatedly doubling the window size."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per group. Return group IDs, starts and ends, sorted in that order."""
    group_prefix = group_ids.astype(np.int64) << 32
    starts = np.sort(group_prefix + starts, kind="stable")
    ends = np.sort(group_prefix + ends, kind="stable")
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a column of span lists into row indices, starts and ends."""
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return rows, *(bounds.to_numpy() for bounds in spans.flatten().flatten())


def build_span_lists(
    num_rows: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a column of span lists from row indices, starts and ends. Inverse of ``flatten_spans``."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return build_list_array(spans, np.searchsorted(rows, np.arange(num_rows + 1)))


def mask_outside_spans(
    offsets: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of symbols outside the already merged spans, and the text offsets after removing the spans."""
    boundaries = np.column_stack([offsets[rows] + starts, offsets[rows] + ends]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=offsets[-1])
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(rows, np.arange(len(offsets)))
    ]
    return (
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths),
        offsets - cumulative_removed,
    )


def record(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
