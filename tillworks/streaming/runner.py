"""Helpers for running a streaming query until all available input is processed.

A streaming job processes the files added since its last run and then stops; rerun it with the
same ``target`` to resume. Late data is never dropped. That rules out a watermark, and without
one Spark's state store would grow unbounded, so the jobs keep their state in Parquet tables
instead, where it uses no executor memory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillworks.models.shop import period_labels
from tillworks.models.staging import STAGING_MODELS
from tillworks.operators.joins import prefilter_by_keys
from tillworks.operators.rows import since
from tillworks.period import Period
from tillworks.sources.tables import stream_source
from tillworks.sources.warehouse import Warehouse


def read_staged_stream(
    spark: SparkSession, source: str, table: str, period: Period
) -> DataFrame:
    """Stream a fact table through its staging model. The cutoff applies to order lines only via their order."""
    stream_df = stream_source(spark, source, table)
    if table != "order_items":
        stream_df = since(stream_df, "created_at", period.cutoff)
    return STAGING_MODELS[table].apply(stream_df, period.as_of)


def prefilter_for_batch(
    batch: DataFrame, run: int, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Prefilter a large table by a batch's join keys. Skipped for the initial backfill, which needs most rows."""
    return prefilter_by_keys(lookup_df, batch, join_key) if run else lookup_df


class StreamRunner:
    """Runs the streaming query that populates table ``name``, checkpointing in the same warehouse.

    The period is fixed by the first run, because rows that were filtered out are never reprocessed.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, period: Period | None = None
    ) -> None:
        self._folder = warehouse.root / "_streams" / name
        requested_period = period_labels(period) if period else {}
        stored_period = self._folder.read_note("period.json")
        if stored_period is None:
            if warehouse.root.count(name):
                raise ValueError(
                    f"{warehouse.path(name)} exists without the checkpoint that says what it holds"
                )
            self._folder.write_note("period.json", requested_period)
        elif stored_period != requested_period:
            raise ValueError(
                f"stream {name} was started for {stored_period}; another period needs a new target"
            )

    def catch_up(self, writer: DataStreamWriter) -> None:
        """Process all data available since the last checkpoint, then stop."""
        checkpoint_path = f"{self._folder.path}/checkpoint"
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each available micro-batch and its ID. A restart may replay a batch."""
        self.catch_up(stream_df.writeStream.foreachBatch(process_batch))
