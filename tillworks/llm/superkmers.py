"""Co-locate identical windows of a corpus without shuffling each window individually.

A window's *minimiser* is the minimum hash of its short seeds, so identical windows share a minimiser
and adjacent windows usually do. A *run* of consecutive windows with the same minimiser (a
super-k-mer) is shuffled as a single string, with the minimiser as its bucketing key. Each bucket can
then be checked for duplicates independently. See Deorowicz et al., "KMC 2" (2015).

* Bucket and task counts scale with the corpus size. A task holds one bucket in memory at a time.
* A task packs its runs for one bucket into a compressed *shuffle block*. If there are so many buckets
  that blocks would be tiny, runs are shuffled in two or three hops, each resolving part of the address.
  The work is then split into as many passes, so shuffle files never exceed one copy of all runs.
* Identical runs are deduplicated in each task and hop, keeping those with the smallest document id. The
  rest are resolved locally into merged spans, so a duplicate of a whole text is shuffled as one span.
* Sampling detects hot minimisers that would skew a bucket. Their deduplicated runs are split into windows,
  each routed by its own hash. The sample only affects routing and cannot change the result.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillworks.llm import arrays
from tillworks.llm.runtime import prepare, stored
from tillworks.operators.rows import union_all

BUCKET_BYTES = 16 * 1024**2
MAX_FAN_OUT = 2048
MAX_BUCKETS_PER_TASK = 32
# Texts are split in blocks of this many symbols, and buckets are processed in cells of about this many bytes.
# Both sizes keep each step's arrays in the CPU cache.
BLOCK_SYMBOLS = 1 << 16
CELL_BYTES = 1 << 17
CELLS_PER_BUCKET = BUCKET_BYTES // CELL_BYTES
# A minimiser is hot once it exceeds a quarter of a bucket, which corresponds to this many bytes in the sample.
HOT_MINIMISER_SAMPLE_BYTES = 1 << 15
# Only the hottest minimisers are rerouted, to keep the broadcast within 32 MB.
MAX_HOT_MINIMISERS = 4_000_000

LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_key", "<i8"),
        ("start", "<i4"),
        ("bytes", "<i4"),
        ("route", "<u8"),
    ]
)
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_key", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
SHUFFLE_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int32(),
        "places": pa.binary(),
        "texts": pa.binary(),
        "settled": pa.binary(),
    }
)
SHUFFLE_BLOCK_SCHEMA = "address int, places binary, texts binary, settled binary"


class Symbols(NamedTuple):
    """Texts flattened into one symbol sequence. ``bounds`` holds symbol offsets in ``data``; if None, symbols are bytes."""

    data: np.ndarray
    text_offsets: np.ndarray
    bounds: np.ndarray | None = None

    def byte_offsets(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.bounds is None else self.bounds[positions]


@dataclass(frozen=True)
class Windows(ABC):
    """Base class for hashing and matching windows of ``length`` symbols, using seeds of ``seed`` symbols."""

    length: int
    seed: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.length:
            raise ValueError(
                "a window needs at least one symbol, and no fewer than its seed"
            )

    @property
    def seeds_per_window(self) -> int:
        return self.length - self.seed + 1

    @abstractmethod
    def symbols(self, texts: pa.Array) -> Symbols:
        """Convert documents, or runs extracted from them, to symbols."""

    @abstractmethod
    def seed_hashes(self, symbols: Symbols, start: int, end: int) -> np.ndarray:
        """Hash each seed between two symbol positions."""

    @abstractmethod
    def repeats(self, runs: pa.Array, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return run indices, starts and ends of spans covering exactly the windows that also occur under a smaller id."""


class Routing(NamedTuple):
    """Shuffle plan: each of ``hops`` passes fills ``fan_out ** hops`` buckets, distributed across ``tasks`` tasks."""

    hops: int
    fan_out: int
    bucket_bytes: int
    tasks: int

    @classmethod
    def of(
        cls, run_bytes: float, bucket_bytes: int, max_fan_out: int, least_tasks: int
    ) -> Self:
        n_buckets = max(math.ceil(run_bytes / bucket_bytes), 3 * least_tasks)
        hops = math.ceil(math.log(n_buckets, max_fan_out))
        fan_out = math.ceil((n_buckets / hops) ** (1 / hops))
        return cls(
            hops,
            fan_out,
            bucket_bytes,
            max(least_tasks, math.ceil(fan_out**hops / MAX_BUCKETS_PER_TASK)),
        )

    def delivered(self, blocks: DataFrame) -> GroupedData:
        """Group shuffle blocks by address. Addresses are assigned round-robin, as hashing so few keys would cause skew."""
        return blocks.repartitionById(self.tasks, "address").groupBy("address")


class Runs(NamedTuple):
    places: np.ndarray
    texts: pa.Array

    @classmethod
    def of_documents(cls, batch: pa.RecordBatch) -> Self:
        """Wrap each document as a single unsplit run."""
        locations = np.zeros(len(batch), LOCATION_DTYPE)
        locations["doc_id"], locations["text_key"] = (
            batch["doc_id"].to_numpy(),
            batch["text_key"].to_numpy(),
        )
        return cls(locations, batch["text"])

    @classmethod
    def together(cls, chunks: list[Self]) -> Self:
        return cls(
            np.concatenate([chunk.places for chunk in chunks]),
            pa.concat_arrays([chunk.texts for chunk in chunks]),
        )

    def take(self, indices: np.ndarray) -> Self:
        return Runs(self.places.take(indices), self.texts.take(indices))

    def spans(
        self, indices: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
    ) -> np.ndarray:
        """Convert spans within the runs at ``indices`` to document-relative spans."""
        locations = self.places.take(indices)
        spans = np.empty(len(indices), SPAN_DTYPE)
        spans["doc_id"], spans["text_key"] = locations["doc_id"], locations["text_key"]
        spans["start"], spans["end"] = (
            locations["start"] + starts,
            locations["start"] + ends,
        )
        return spans


def repeated_spans(
    texts: DataFrame,
    windows: Windows,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the unmerged ``spans`` of windows that also occur under a smaller id.

    ``texts`` comes from a ``Corpus``. Documents with no such window are omitted.
    """
    spark = prepare(texts.sparkSession)
    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # An average run has about seeds_per_window / 2 windows, plus an overlap of length - 1 symbols.
    run_bytes = corpus_bytes * (
        1 + 2 * (windows.length - 1) / (windows.seeds_per_window + 1)
    )
    routing = Routing.of(
        run_bytes,
        bucket_bytes,
        max_fan_out,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_minimisers = spark.sparkContext.broadcast(
        _find_hot_minimisers(texts, windows, bucket_bytes // 4)
    )
    spans = union_all(
        stored(
            _find_repeats_in_pass(texts, windows, hot_minimisers, routing, pass_index),
            "spans",
        )
        for pass_index in range(routing.hops)
    )
    # Spans are already merged within each bucket, so a map-side combine would not shrink this shuffle.
    by_document = spans.repartition("doc_id", "text_key").groupBy("doc_id", "text_key")
    return stored(
        by_document.agg(F.collect_list(F.struct("start", "end")).alias("spans")),
        "repeated-spans",
    )


def _find_repeats_in_pass(
    texts: DataFrame,
    windows: Windows,
    hot_minimisers: Broadcast,
    routing: Routing,
    pass_index: int,
) -> DataFrame:
    """Find the repeated spans for the minimisers assigned to one pass."""
    hops, fan_out, bucket_bytes, _ = routing

    def filter_to_pass(runs: Runs) -> Runs:
        return runs.take(np.flatnonzero(runs.places["route"] % hops == pass_index))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        stride = fan_out ** (hops - 1)
        chunks = map(filter_to_pass, _extract_runs(batches, windows))
        for runs, resolved_spans in _generate_map_output(
            chunks, windows, hot_minimisers.value, bucket_bytes
        ):
            runs.places["route"] = (arrays.scrambled(runs.places["route"]) >> 16) % (
                fan_out**hops * CELLS_PER_BUCKET
            )
            yield _pack_shuffle_blocks(
                runs, resolved_spans, 0, fan_out, stride, int(rng.integers(stride))
            )

    # Sort so that a retried task produces identical blocks regardless of input row order.
    blocks = texts.sortWithinPartitions("doc_id", "text_key").mapInArrow(
        map_partition, SHUFFLE_BLOCK_SCHEMA
    )
    for hops_left in reversed(range(hops - 1)):
        blocks = _forward_shuffle_blocks(
            routing.delivered(blocks), windows, fan_out**hops_left, fan_out
        )
    return routing.delivered(blocks).applyInArrow(
        lambda bucket: _find_bucket_repeats(bucket, windows),
        "doc_id long, text_key long, start int, end int",
    )


def _find_hot_minimisers(
    texts: DataFrame, windows: Windows, crowded_bytes: int
) -> np.ndarray:
    """Return the sorted minimisers whose runs are estimated to exceed ``crowded_bytes``.

    Each document's contribution is capped, so a single long text cannot make a minimiser hot.
    """
    scale_factor = max(1, crowded_bytes // HOT_MINIMISER_SAMPLE_BYTES)

    def extract_run_sizes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for locations, _ in _extract_runs(batches, windows):
            yield pa.record_batch(
                {
                    name: locations[name].astype(np.int64)
                    for name in ("route", "doc_id", "bytes")
                }
            )

    run_sizes = texts.sample(1 / scale_factor, seed=0).mapInArrow(
        extract_run_sizes, "route long, doc_id long, bytes long"
    )
    capped_bytes = F.least(
        F.sum("bytes") * scale_factor, F.lit(crowded_bytes // 8)
    ).alias("bytes")
    totals = (
        run_sizes.groupBy("route", "doc_id")
        .agg(capped_bytes)
        .groupBy("route")
        .agg(F.sum("bytes").alias("bytes"))
    )
    hot_minimisers = (
        totals.filter(F.col("bytes") > crowded_bytes)
        .orderBy(F.desc("bytes"))
        .limit(MAX_HOT_MINIMISERS)
    )
    return np.sort(
        hot_minimisers.select("route").toArrow()["route"].to_numpy().astype(np.uint64)
    )


def _extract_runs(
    batches: Iterable[pa.RecordBatch], windows: Windows
) -> Iterator[Runs]:
    """Split documents into runs, using each run's minimiser as its routing key."""
    return _split_by_route(
        map(Runs.of_documents, batches), windows, arrays.window_minima
    )


def _split_by_route(
    chunks: Iterable[Runs],
    windows: Windows,
    route_fn: Callable[[np.ndarray, int], np.ndarray],
) -> Iterator[Runs]:
    """Split texts block by block wherever the windows' routing key changes. Each window belongs to exactly one run."""
    for source_locations, texts in chunks:
        symbols = windows.symbols(texts)
        offsets = symbols.text_offsets
        n_windows = symbols.text_offsets[-1] - windows.length + 1
        high = 0
        while high < n_windows:
            low = high
            high = min(high + BLOCK_SYMBOLS, n_windows)
            routes = route_fn(
                windows.seed_hashes(symbols, low, high + windows.length - 1),
                windows.seeds_per_window,
            )
            is_run_start = arrays.run_start_mask(routes)
            is_run_start[
                offsets[slice(*np.searchsorted(offsets, [low, high]))] - low
            ] = True
            starts = low + np.flatnonzero(is_run_start)
            if high < n_windows and len(starts) > 1:
                # Defer the last run to the next block so that identical texts are split at the same positions.
                starts, high = starts[:-1], starts[-1]
            rows = np.searchsorted(offsets, starts, "right") - 1
            ends = np.minimum(
                np.append(starts[1:], high) + windows.length - 1, offsets[rows + 1]
            )
            has_full_window = ends - starts >= windows.length
            starts = starts[has_full_window]
            ends = ends[has_full_window]
            rows = rows[has_full_window]

            byte_starts = symbols.byte_offsets(starts)
            sizes = symbols.byte_offsets(ends) - byte_starts
            locations = source_locations.take(rows)
            locations["start"] += starts - offsets[rows]
            locations["bytes"], locations["route"] = sizes, routes[starts - low]
            content = symbols.data.take(arrays.expand_ranges(byte_starts, sizes))
            yield Runs(
                locations,
                arrays.build_string_array(content, arrays.lengths_to_offsets(sizes)),
            )


def _generate_map_output(
    chunks: Iterable[Runs],
    windows: Windows,
    hot_minimisers: np.ndarray,
    batch_bytes: int,
) -> Iterator[tuple[Runs, np.ndarray]]:
    """Yield a map task's output in batches: the runs to shuffle and the spans resolved locally.

    Individual windows are many times larger than their run, so hot runs are deduplicated before being split.
    """
    for batch in _batch_runs(chunks, batch_bytes):
        batch, resolved_spans = _deduplicate_runs(batch, windows)
        low, high = (
            np.searchsorted(hot_minimisers, batch.places["route"], side)
            for side in ("left", "right")
        )
        hot_runs, batch = batch.take(np.flatnonzero(low < high)), batch.take(
            np.flatnonzero(low == high)
        )
        yield batch, resolved_spans
        for window_batch in _batch_runs(
            _split_by_route([hot_runs], windows, arrays.window_hashes), batch_bytes
        ):
            yield _deduplicate_runs(window_batch, windows)


def _batch_runs(chunks: Iterable[Runs], min_bytes: int) -> Iterator[Runs]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += chunk.places["bytes"].sum()
        if size >= min_bytes:
            runs, buffer, size = Runs.together(buffer), [], 0
            yield runs
    if size:
        yield Runs.together(buffer)


def _deduplicate_runs(runs: Runs, windows: Windows) -> tuple[Runs, np.ndarray]:
    """Drop runs that also occur in this batch under a smaller id. Return the remaining runs and the dropped spans."""
    text_codes = runs.texts.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(text_codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, runs.places["doc_id"])
    is_duplicate = runs.places["doc_id"] > min_doc_ids[text_codes]
    duplicate_indices = np.flatnonzero(is_duplicate)
    lengths = np.diff(windows.symbols(runs.texts.take(duplicate_indices)).text_offsets)
    return runs.take(np.flatnonzero(~is_duplicate)), _merge_document_spans(
        runs.spans(duplicate_indices, 0, lengths)
    )


def _merge_document_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    spans = spans.take(np.lexsort([spans["text_key"], spans["doc_id"]]))
    is_first = arrays.run_start_mask(spans["doc_id"], spans["text_key"])
    doc_indices, starts, ends = arrays.merge_spans(
        np.cumsum(is_first) - 1, spans["start"], spans["end"]
    )
    merged = spans[is_first].take(doc_indices)
    merged["start"], merged["end"] = starts, ends
    return merged


def _pack_shuffle_blocks(
    runs: Runs,
    resolved_spans: np.ndarray,
    base: int,
    fan_out: int,
    stride: int,
    lane: int,
) -> pa.RecordBatch:
    """Pack runs and resolved spans into compressed shuffle blocks. Routes are relative to the address ``base``.

    This hop sends each run to one of ``fan_out`` groups of ``stride`` addresses, at offset ``lane`` within the group.
    On the last hop the stride is 1, and the address is the bucket.
    """
    groups, runs.places["route"] = np.divmod(
        runs.places["route"], stride * CELLS_PER_BUCKET
    )
    order = np.argsort(groups, kind="stable")
    groups, (locations, texts) = groups[order], runs.take(order)
    data, offsets = arrays.flatten_strings(texts)
    compress = zstandard.ZstdCompressor().compress
    blocks = []
    for start, end in pairwise(
        [*np.flatnonzero(arrays.run_start_mask(groups)), len(groups)]
    ):
        blocks.append(
            {
                "address": base + int(groups[start]) * stride + lane,
                "places": compress(_transpose_bytes(locations[start:end])),
                "texts": compress(data[offsets[start] : offsets[end]]),
            }
        )
    if len(resolved_spans):
        # Resolved spans can go to any bucket. Hash their ids so that duplicates of one text do not cause skew.
        group = (
            int(
                arrays.scrambled(resolved_spans["doc_id"].astype(np.uint64)).sum() >> 16
            )
            % fan_out
        )
        blocks.append(
            {
                "address": base + group * stride + lane,
                "settled": compress(_transpose_bytes(resolved_spans)),
            }
        )
    return pa.RecordBatch.from_pylist(blocks, SHUFFLE_BLOCK_ARROW_SCHEMA)


def _transpose_bytes(records: np.ndarray) -> bytes:
    """Serialise records grouped by byte position (byte stream split), which compresses much better."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()


def _opened(blocks: pa.Table) -> tuple[Runs, np.ndarray]:
    """Unpack shuffle blocks into runs and resolved spans."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_column(column: str, dtype: np.dtype) -> np.ndarray:
        buffers = [
            b"",
            *(
                decompress(payload.as_buffer())
                for payload in blocks[column].drop_null()
            ),
        ]
        rows = [
            np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1).T
            for buffer in buffers
        ]
        return np.concatenate(rows).ravel().view(dtype)

    locations = decode_column("places", LOCATION_DTYPE)
    texts = arrays.build_string_array(
        decode_column("texts", np.dtype(np.uint8)),
        arrays.lengths_to_offsets(locations["bytes"]),
    )
    return Runs(locations, texts), decode_column("settled", SPAN_DTYPE)


def _forward_shuffle_blocks(
    grouped_blocks: GroupedData, windows: Windows, stride: int, fan_out: int
) -> DataFrame:
    """Run one hop: deduplicate each address's runs and redistribute them across ``fan_out`` addresses in its group."""

    def forward(blocks: pa.Table) -> pa.Table:
        address = blocks["address"][0].as_py()
        runs, resolved_spans = _opened(blocks)
        runs, duplicate_spans = _deduplicate_runs(runs, windows)
        base = address - address % (stride * fan_out)
        return pa.table(
            _pack_shuffle_blocks(
                runs,
                np.concatenate([resolved_spans, duplicate_spans]),
                base,
                fan_out,
                stride,
                address % stride,
            )
        )

    return grouped_blocks.applyInArrow(forward, SHUFFLE_BLOCK_SCHEMA)


def _find_bucket_repeats(bucket: pa.Table, windows: Windows) -> pa.Table:
    """Find the repeated spans in a bucket, processing a few cells at a time."""
    runs, resolved_spans = _opened(bucket)
    runs = runs.take(np.argsort(runs.places["route"]))
    cell_starts = np.flatnonzero(arrays.run_start_mask(runs.places["route"]))
    cell_starts = cell_starts[
        arrays.run_start_mask(
            arrays.lengths_to_offsets(runs.places["bytes"])[cell_starts] // CELL_BYTES
        )
    ]
    span_chunks = [resolved_spans]
    for start, end in pairwise([*cell_starts, len(runs.places)]):
        span_chunks.append(
            _find_run_repeats(
                Runs(runs.places[start:end], runs.texts[start:end]), windows
            )
        )
    spans = _merge_document_spans(np.concatenate(span_chunks))
    return pa.table({name: spans[name].copy() for name in SPAN_DTYPE.names})


def _find_run_repeats(runs: Runs, windows: Windows) -> np.ndarray:
    """Find the repeated spans in runs. A run that recurs within a document is checked once for all its occurrences."""
    doc_ids = runs.places["doc_id"]
    text_codes = runs.texts.dictionary_encode().indices.to_numpy()
    order = np.lexsort([doc_ids, text_codes])
    is_first = arrays.run_start_mask(text_codes[order], doc_ids[order])
    unique_indices = order[is_first]
    group_ids = np.cumsum(is_first) - 1
    span_groups, starts, ends = arrays.merge_spans(
        *windows.repeats(runs.texts.take(unique_indices), doc_ids[unique_indices])
    )
    span_offsets = np.searchsorted(span_groups, group_ids)
    counts = np.bincount(span_groups, minlength=len(unique_indices))[group_ids]
    span_indices = arrays.expand_ranges(span_offsets, counts)
    return runs.spans(
        np.repeat(order, counts), starts[span_indices], ends[span_indices]
    )
