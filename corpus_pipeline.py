"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

    spark-submit corpus_pipeline.py SOURCE OUTPUT

The source directory contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the
full output of the previous stage and is checkpointed as Parquet in the shared checkpoint directory,
so losing an executor never recomputes an earlier stage. Every stage supports empty input and texts
of any length, and all but the last return exactly their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.decontamination import without_contaminated_documents
from tillworks.llm.documents import read_table
from tillworks.llm.line_dedup import without_common_lines
from tillworks.llm.quality_rules import without_low_quality
from tillworks.llm.reports import with_round_trip
from tillworks.llm.runtime import stored
from tillworks.llm.simhash import without_near_duplicates
from tillworks.session import start_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outliers for their language and source."""
    return without_low_quality(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents. Emptied rows are kept; rows with a null id are unchanged."""
    return without_common_lines(docs, min_documents=10)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Blank texts form a single cluster. Rows with a null id are always kept.
    """
    return without_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Rows with null text are kept."""
    return without_contaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark"), window=13, percent=5
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (empty if null), a token count, and digests of the ids and decoded text."""
    return with_round_trip(docs).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a source directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(start_session(), arguments.source).write.parquet(arguments.output)
