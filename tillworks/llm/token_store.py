"""Store token ids as Parquet shards that support selective reads during training.

A store is a directory with two tables:

* ``tokens`` has one file per shard and one row per document, in ascending order of
  ``doc_id``. Token ids are a dictionary-encoded list column, and document ids, offsets and counts are
  delta-encoded. Row groups and pages are small and indexed, so reading the metadata decodes no
  tokens, and a filter on ``doc_id`` or on offsets decodes only the pages that it needs.
* ``shards`` has one row per shard, with its global token offset. It is written last, so
  its presence marks the store as complete.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillworks.llm import arrays
from tillworks.llm.documents import text_bytes
from tillworks.llm.runtime import SHUFFLE_CLEANUP_CONF, prepare
from tillworks.llm.vocabularies import PieceCache, read_tokenizer
from tillworks.operators.rows import create_literal_df
from tillworks.session import setting

ENCODED_SCHEMA = (
    "shard int, shard_start long, shard_end long, n_tokens long, token_ids array<int>"
)
SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, ids_before long"
# The tokenizers library uses on the order of a hundred bytes per token, so keep each call's input small.
BYTES_PER_CALL = 2048
WHITESPACE_PROBE = "One two,\tthree's  4.\r\n Five"


@dataclass(frozen=True)
class Layout:
    """Parquet row group, page and encoding settings. If ``dictionary`` is false, token ids are delta-encoded too."""

    row_group_bytes: int = 16 * 1024**2
    page_bytes: int = 256 * 1024
    page_rows: int = 256
    dictionary: bool = True

    def options(self) -> dict[str, str | int | bool]:
        delta_encoded_columns = ("doc_id", "shard_start", "shard_end", "n_tokens")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much for the writer to estimate when a page will be full.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            "parquet.enable.dictionary#token_ids.list.element": self.dictionary,
            **{
                f"parquet.enable.dictionary#{column}": False
                for column in delta_encoded_columns
            },
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    metadata: Sequence[str] = (),
    by_word: bool = False,
    layout: Layout = Layout(),
) -> None:
    """Encode each text, append ``eos_token_id``, and write a new store with the ``metadata`` columns in a struct.

    ``by_word`` encodes each distinct word only once, which is several times faster. It requires a
    tokenizer that splits on whitespace and discards it, and raises ``ValueError`` if a probe shows otherwise.

    Every row is stored. A null or empty text yields only the EOS token, and no text is truncated. Rows
    with the same id are ordered by text hash, and null ids sort last.
    Empty input produces an empty store. Extra columns not in ``metadata`` are ignored, regardless of name.
    """
    spark = prepare(docs.sparkSession)
    definition = read_tokenizer(tokenizer_file)
    if by_word and not _ignores_whitespace(definition):
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot be applied by word"
        )
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(broadcast_definition.value, by_word)
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            token_columns = {
                "shard": np.full(len(batch), shard, np.int32),
                "shard_start": shard_offset + offsets[:-1],
                "shard_end": shard_offset + offsets[1:],
                "n_tokens": np.diff(offsets),
                "token_ids": arrays.build_list_array(ids, offsets),
            }
            shard_offset += len(ids)
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names if name != "text"}
                | token_columns
            )

    metadata_columns = [F.struct(*metadata).alias("metadata")] if metadata else []
    input_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *metadata_columns,
        text_bytes().alias("text"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    # Salt with the input partition id so that even identical rows can be spread across shards.
    partitioned = (
        input_df.withColumn("split", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "split")
        .drop("split")
    )
    output_schema = StructType(
        [*input_df.drop("text").schema, *StructType.fromDDL(ENCODED_SCHEMA)]
    )
    tokens = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_partition, output_schema
    )
    with setting(spark, *SHUFFLE_CLEANUP_CONF):
        tokens.write.options(**layout.options()).parquet(f"{path}/tokens")
    _list_shards(spark.read.parquet(f"{path}/tokens")).write.parquet(f"{path}/shards")


def _list_shards(tokens: DataFrame) -> DataFrame:
    shard_stats = tokens.groupBy("shard").agg(
        F.min("doc_id"), F.max("doc_id"), F.count("*"), F.sum("n_tokens")
    )
    shards = sorted(shard_stats.collect())
    global_offsets = accumulate((shard[-1] for shard in shards), initial=0)
    rows = [
        (*shard, offset) for shard, offset in zip(shards, global_offsets, strict=False)
    ]
    return create_literal_df(tokens.sparkSession, rows, SHARD_SCHEMA)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, any ``metadata``, ``n_tokens``, ``token_ids`` and global token offset ``start``."""
    return _with_global_offsets(
        spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/shards")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the documents that overlap the global token range ``[start, end)``, with the schema of ``read_token_store``."""
    tokens = spark.read.parquet(f"{path}/tokens")
    shards = spark.read.parquet(f"{path}/shards")
    overlapping_shards = shards.filter(
        (F.col("ids_before") < end) & (F.col("ids_before") + F.col("n_tokens") > start)
    )
    first, last = overlapping_shards.agg(
        F.min(F.struct("shard", "ids_before")), F.max(F.struct("shard", "ids_before"))
    ).first()
    if first is None or start >= end:
        return _with_global_offsets(tokens.filter(F.lit(False)), shards)
    # Only comparisons with literals are pushed down to the row group statistics and the page index.
    shard = F.col("shard")
    start_predicate = (shard > first.shard) | (
        (shard == first.shard) & (F.col("shard_end") > start - first.ids_before)
    )
    end_predicate = (shard < last.shard) | (
        (shard == last.shard) & (F.col("shard_start") < end - last.ids_before)
    )
    return _with_global_offsets(tokens.filter(start_predicate & end_predicate), shards)


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    # The broadcast is bounded: one 12-byte row per shard, and Spark allows at most 2**24 shuffle partitions.
    joined = tokens.join(F.broadcast(shards.select("shard", "ids_before")), "shard")
    with_offsets = joined.withColumn(
        "start", F.col("ids_before") + F.col("shard_start")
    )
    return with_offsets.drop("shard", "shard_start", "shard_end", "ids_before")


class TextEncoder:
    """Encodes whole texts with the tokenizers library."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids_of(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        return arrays.flatten_lists(
            pa.array(map(self.ids_of, texts.to_pylist()), pa.list_(pa.int32()))
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once with the tokenizers library and caches the result."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        # Words never contain a newline, so it can serve as a special token that delimits concatenated words.
        self.tokenizer.add_special_tokens(["\n"])
        self._separator = self.tokenizer.token_to_id("\n")
        self._cache = PieceCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._cache.encode(*arrays.split_words(texts))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_strings(words)
        joined = np.insert(data, offsets[1:], ord("\n")).tobytes()
        offsets = offsets + np.arange(len(offsets))
        chunk_bounds = pairwise(
            [
                *offsets[arrays.run_start_mask(offsets // BYTES_PER_CALL)].tolist(),
                len(joined),
            ]
        )
        ids = np.fromiter(
            chain.from_iterable(
                self.ids_of(joined[start:end]) for start, end in chunk_bounds
            ),
            np.int32,
        )
        word_ends = np.flatnonzero(ids == self._separator)
        return arrays.build_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return one encoder per worker process, so that its cache is reused across tasks."""
    return WordEncoder(definition) if by_word else TextEncoder(definition)


def _ignores_whitespace(definition: str) -> bool:
    encode = TextEncoder(definition).ids_of
    probe = WHITESPACE_PROBE.encode()
    return encode(probe) == [token for word in probe.split() for token in encode(word)]
