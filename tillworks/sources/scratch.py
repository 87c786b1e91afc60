"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on one machine may go without the setting; it is given a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="tillworks-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage, for results that are reused or feed an iterative algorithm."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpointed_with(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with the computed aggregates, keyed by argument name."""
    rows = checkpoint_eagerly(rows)
    return (
        rows,
        rows.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .first()
        .asDict(),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
