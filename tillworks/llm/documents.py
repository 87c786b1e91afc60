"""Helpers for document tables, which have an integer ``doc_id``, a ``text`` and optional extra columns.

Every operator passes extra columns through unchanged, unless one has the same name as an output
column, in which case it is overwritten.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.runtime import hint_shuffle_join
from tillworks.session import configure_session

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{source}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    tmp_col = unique_column_name(df, "record")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: F.col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists. Null texts stay null."""
    docs = docs.withColumn("text", F.when(F.isnotnull("text"), text.cast("string")))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@dataclass(frozen=True)
class Corpus:
    """A document table whose per-document results are computed separately and then joined back.

    The join key is ``doc_id`` plus ``text_key``, a hash of the text that is only needed to distinguish
    rows with duplicate ids. When ids are unique it is the constant 0, which costs nothing to shuffle.
    """

    docs: DataFrame
    ids_repeat: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        n_ids, n_distinct_ids = docs.agg(
            F.count("doc_id"), F.count_distinct("doc_id")
        ).first()
        return cls(docs, n_ids > n_distinct_ids)

    @property
    def text_key(self) -> Column:
        return F.xxhash64(text_bytes()) if self.ids_repeat else F.lit(0).cast("long")

    def texts(self) -> DataFrame:
        """Return deduplicated ``doc_id``, ``text_key`` and binary ``text`` for rows with a non-null id."""
        texts_df = self.docs.filter(F.isnotnull("doc_id")).select(
            F.col("doc_id").cast("long").alias("doc_id"),
            self.text_key.alias("text_key"),
            text_bytes().alias("text"),
        )
        return texts_df.distinct() if self.ids_repeat else texts_df

    def joined(self, results_df: DataFrame, column: str) -> tuple[DataFrame, str]:
        """Left join a result column onto the documents (null if unmatched) and return the DataFrame and column alias."""
        result_col = unique_column_name(self.docs, f"{column}_found")
        join_condition = (self.docs["doc_id"] == results_df["doc_id"]) & (
            self.text_key == results_df["text_key"]
        )
        joined_df = self.docs.join(
            hint_shuffle_join(results_df), join_condition, "left"
        )
        return (
            joined_df.select(self.docs["*"], results_df[column].alias(result_col)),
            result_col,
        )
