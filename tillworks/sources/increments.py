"""Incremental warehouse tables, updated in numbered runs with exactly-once semantics.

A run is an incremental refresh or a streaming micro-batch. It is committed once its metadata file
exists in the table's ``_runs`` directory; until then it can be safely retried. Each table supports
only one writer at a time.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.joins import lookup_join, prefilter_by_keys
from tillworks.sources.folders import Metadata
from tillworks.sources.scratch import cached
from tillworks.sources.warehouse import (
    NO_CHECKSUM_FILES,
    Warehouse,
    preserve_write_parallelism,
)

log = logging.getLogger(__name__)

IDS_PER_BUCKET_BITS = 20


def id_bucket(key: str, num_buckets: int = 4096) -> Column:
    """Bucket an integer ID into ranges of about a million consecutive IDs, so recent IDs span few partitions."""
    return F.zeroifnull(
        F.pmod(F.shiftright(key, IDS_PER_BUCKET_BITS), F.lit(num_buckets))
    ).cast("int")


class IncrementalTable:
    """Base class that maintains the commit log for appended and merged tables.

    ``partition`` names a non-null column with bounded cardinality, such as a day or an ``id_bucket``.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, partition: str | None = None
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.partition = partition
        self.path = warehouse.path(name)
        self._runs = warehouse.root / name / "_runs"

    @property
    def next_run(self) -> int:
        """The next run number. Runs are numbered consecutively from 0."""
        return self._runs.count("*.json")

    def labels(self, run: int | None = None) -> Metadata:
        """Return the labels of a run (the latest by default), or an empty dict if it has not been committed."""
        metadata = self._runs.read_note(
            f"{self.next_run - 1 if run is None else run}.json"
        )
        return metadata["labels"] if metadata else {}

    def _is_due(self, run: int) -> bool:
        expected = self.next_run
        if run > expected:
            raise ValueError(
                f"{self.path} expects run {expected}, so run {run} would leave a gap"
            )
        if expected == 0 and self.warehouse.holds(self.name):
            raise ValueError(
                f"{self.path} was built whole and cannot be changed in runs"
            )
        return run == expected

    def _record(self, run: int, rows: DataFrame, labels: Metadata) -> None:
        self._runs.write_note(
            f"{run}.json", {"schema": rows.schema.jsonValue(), "labels": labels}
        )
        log.info("finished run %d of %s", run, self.path)

    def _latest_note(self) -> Metadata:
        metadata = self._runs.read_note(f"{self.next_run - 1}.json")
        if metadata is None:
            raise FileNotFoundError(f"no run has finished in {self.path}")
        return metadata

    def _schema(self) -> StructType:
        return StructType.fromJson(self._latest_note()["schema"])

    def _scan(
        self, schema: StructType, partitions: Collection[str] | None
    ) -> DataFrame:
        """Read the table's files. If ``partitions`` is given, only those partition directories are listed."""
        reader = self.warehouse.spark.read.schema(schema).option("basePath", self.path)
        if partitions is None:
            return reader.parquet(self.path)
        table_dir = self.warehouse.root / self.name
        partition_dirs = filter(
            table_dir.has, (f"{self.partition}={value}" for value in partitions)
        )
        return reader.parquet(
            *(f"{self.path}/{name}" for name in partition_dirs)
        ).select(schema.names)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``, formatted as in the directory names."""
        return [
            row[0]
            for row in rows.select(F.col(self.partition).cast("string"))
            .distinct()
            .collect()
        ]

    def _write_partitions(
        self,
        rows: DataFrame,
        overwrite_mode: str,
        *subpartition_cols: str,
        arranged: bool = False,
    ) -> None:
        partitioned = rows if arranged else rows.hint("rebalance", self.partition)
        writer = partitioned.write.partitionBy(self.partition, *subpartition_cols).mode(
            "overwrite"
        )
        with preserve_write_parallelism(rows.sparkSession):
            writer.options(
                partitionOverwriteMode=overwrite_mode, **NO_CHECKSUM_FILES
            ).parquet(self.path)


class AppendedTable(IncrementalTable):
    """An append-only table. Each run writes its own directory, or one per affected partition if partitioned."""

    def append(
        self, run: int, rows: DataFrame, *, arranged: bool = False, **labels: Any
    ) -> None:
        """Append a run's rows, overwriting partial output from a failed attempt. Committed runs are skipped.

        For partitioned tables, a retry must supply the same rows, as a replayed micro-batch does.
        Set ``arranged`` to skip the shuffle when each partition's rows are already clustered in a few tasks.
        """
        if not self._is_due(run):
            return
        if self.partition:
            rows_with_run = rows.withColumn("run", F.lit(run))
            self._write_partitions(
                rows_with_run, "dynamic" if run else "static", "run", arranged=arranged
            )
        else:
            rows.write.mode("overwrite").parquet(f"{self.path}/run={run}")
        self._record(run, rows, labels)

    def read(
        self, runs: range | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a range of runs (all committed runs by default), optionally limited to the given partitions."""
        runs = range(self.next_run) if runs is None else runs
        df = self._scan(self._schema().add("run", "long"), partitions)
        return df.filter(F.col("run").between(runs.start, runs.stop - 1)).drop("run")


class MergedTable(IncrementalTable):
    """A table in which each run rewrites only the affected partitions.

    The new contents of those partitions are written to a staging table before being copied in. A
    run that fails during the copy resumes from the staged rows, so it never merges against its
    own partial output.
    """

    def __init__(self, warehouse: Warehouse, name: str, partition: str) -> None:
        super().__init__(warehouse, name, partition)
        self._saved = f"_merging_{name}"

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._scan(self._schema(), partitions)

    def create(self, rows: DataFrame, **labels: Any) -> None:
        """Write the initial load as run 0, unless it is already committed."""
        if self._is_due(0):
            self._write_partitions(rows, "static")
            self._record(0, rows, labels)

    def replace_keys(
        self, run: int, keys: DataFrame, rows: DataFrame, **labels: Any
    ) -> None:
        """Replace all existing rows for ``keys`` with ``rows``. ``keys`` has the key column, then the partition column."""

        def merge() -> tuple[DataFrame, list[str]]:
            partitions = self.partitions_of(keys)
            return (
                rows.unionByName(
                    lookup_join(
                        self.read(partitions), keys, keys.columns[0], "left_anti"
                    )
                ),
                partitions,
            )

        self.rewrite(run, rows, merge, **labels)

    def upsert(
        self,
        run: int,
        changes: DataFrame,
        key: Sequence[str],
        merge_exprs: dict[str, Column],
        **labels: Any,
    ) -> None:
        """Insert rows from ``changes`` with new keys and merge the rest into the matching existing rows.

        ``changes`` must have one row per key. ``merge_exprs`` maps each non-key column to the aggregate
        that combines its existing and incoming values. If ``key`` excludes the partition column, it
        must start with an integer column, which is used to look up the partitions of the existing rows.
        """

        def merge() -> tuple[DataFrame, list[str]]:
            affected = changes.select(self.partition)
            if self.partition not in key:
                matches = prefilter_by_keys(self.read(), changes, key[0]).join(
                    changes, list(key), "left_semi"
                )
                affected = affected.union(matches.select(self.partition))
            partitions = self.partitions_of(affected)
            combined = self.read(partitions).unionByName(changes)
            merged = combined.groupBy(*key).agg(
                *(expr.alias(name) for name, expr in merge_exprs.items())
            )
            return merged.select(changes.columns), partitions

        self.rewrite(run, changes, merge, **labels)

    def rewrite(
        self,
        run: int,
        changes: DataFrame,
        merge: Callable[[], tuple[DataFrame, list[str]]],
        **labels: Any,
    ) -> None:
        """Apply a run, skipping it if already committed. Run 0 writes ``changes`` as is.

        For later runs, ``merge`` returns the new contents of the affected partitions and their partition values.
        """
        self.finish_saved_run()
        if not self._is_due(run):
            return
        if run == 0:
            self.create(changes, **labels)
            return
        with cached(changes):
            rows, replaced_partitions = merge()
            self.warehouse.replace(
                self._saved,
                rows,
                run=run,
                replaced=replaced_partitions,
                run_labels=labels,
            )
        self.finish_saved_run()

    def finish_saved_run(self) -> None:
        """If the next run has been staged, copy its partitions into the table and commit it."""
        staged_labels = self.warehouse.labels(self._saved)
        if staged_labels is None or staged_labels["run"] != self.next_run:
            return
        rows = self.warehouse.read(self._saved)
        self._write_partitions(rows, "dynamic")
        for empty_partition in set(staged_labels["replaced"]) - set(
            self.partitions_of(rows)
        ):
            empty_df = rows.drop(self.partition).limit(0)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self.partition}={empty_partition}"
            )
        self._record(staged_labels["run"], rows, staged_labels["run_labels"])
