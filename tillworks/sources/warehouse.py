"""A directory of named Parquet tables, each updated by full replacement.

A new version is written to a staging directory and swapped in by rename, so readers see the old
data until the write completes. The table path never changes, so SQL views need no update.
"""

import logging
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.dates import month_start, utc_date
from tillworks.session import configure_session, setting
from tillworks.sources.folders import Folder, Metadata
from tillworks.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

WAREHOUSE_MARKER_FILE = "_warehouse.json"
# Written to a table's directory after all of its data files.
FINISHED_MARKER_FILE = "_finished.json"
INCOMING = "_incoming"
RETIRED = "_retired"
REWRITES = "_rewrites"
DAY_COLUMN = "partition_day"
MONTH_COLUMN = "partition_month"
# Measured in source file bytes. After a shuffle, a typical bucket stays below Spark's 64 MB split threshold.
BYTES_PER_BUCKET = 16 * 1024**2
# Assumed partition count when sizing a table partitioned by day. Spark splits any oversized partitions.
TYPICAL_DAY_COUNT = 365
# On a mounted disk Hadoop would write a checksum file for every data file, although Parquet pages
# have their own checksums. Other file systems ignore these options.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Table versions written by this process. These are the only versions it deletes.
_own_versions: set[str] = set()


@dataclass(frozen=True)
class TableLayout:
    """The partitioning and clustering of a table.

    Rows are partitioned by the UTC day of the timestamp column ``dated_by``, or by the month of the
    date column ``monthly_by``. Within a partition, they are clustered on ``clustered_by``.
    """

    dated_by: str | None = None
    clustered_by: str | None = None
    monthly_by: str | None = None

    @property
    def folder_column(self) -> str | None:
        return (self.dated_by and DAY_COLUMN) or (self.monthly_by and MONTH_COLUMN)

    def with_folder(self, rows: DataFrame) -> DataFrame:
        if self.dated_by:
            return rows.select("*", utc_date(self.dated_by).alias(DAY_COLUMN))
        return (
            rows.select("*", month_start(self.monthly_by).alias(MONTH_COLUMN))
            if self.monthly_by
            else rows
        )

    def arrange(self, rows: DataFrame, expected_bytes: int) -> DataFrame:
        """Rebalance rows by partition column and a hash bucket of the clustering key, in a single scan.

        Small daily partitions share a write task and produce one file each. Spark splits oversized
        buckets, so even a single key within one day can be spread across tasks.
        """
        partition_cols = [self.folder_column] if self.folder_column else []
        rows = self.with_folder(rows)
        if not self.clustered_by:
            return rows.hint("rebalance", *partition_cols) if partition_cols else rows
        num_buckets = (
            expected_bytes
            // (BYTES_PER_BUCKET * (TYPICAL_DAY_COUNT if self.dated_by else 1))
            + 1
        )
        bucketed = rows.withColumn(
            "_bucket", F.pmod(F.xxhash64(self.clustered_by), F.lit(num_buckets))
        )
        rebalanced = bucketed.hint("rebalance", *partition_cols, "_bucket").drop(
            "_bucket"
        )
        return rebalanced.sortWithinPartitions(*partition_cols, self.clustered_by)


UNSORTED_LAYOUT = TableLayout()


def preserve_write_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit AQE coalescing so small writes stay parallel. With daily partitions, cost scales with files, not rows."""
    return setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    )


class Warehouse:
    """Manages the tables under a root directory, which defaults to a new one in the shared scratch space.

    A warehouse can only be initialized in a new or empty directory, where it writes a marker file.
    This ensures that replacing a table never overwrites unrelated files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = configure_session(spark)
        self.root = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        if not self.exists(spark, self.root.path):
            if self.root.count("[^_]*"):
                raise FileExistsError(
                    f"{self.root.path} holds other files; a warehouse needs a folder of its own"
                )
            self.root.write_note(WAREHOUSE_MARKER_FILE, {})

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return Folder(spark, root).count(WAREHOUSE_MARKER_FILE) > 0

    def path(self, name: str) -> str:
        return f"{self.root.path}/{name}"

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout = UNSORTED_LAYOUT,
        expected_bytes: int = 0,
        compute_labels: Callable[[DataFrame], Metadata] | None = None,
        **labels: Any,
    ) -> None:
        """Create or fully replace a table. If the write fails, the existing version is unaffected.

        ``expected_bytes`` sizes the files of a clustered layout. ``labels`` record the table's
        inputs, so that a later run can decide whether to reuse it. ``compute_labels`` receives the
        written data and returns additional labels.
        """
        version = uuid.uuid4().hex
        staging_dir = self.root / INCOMING / name / version
        output_df = layout.arrange(rows, expected_bytes)
        try:
            output_df.write.options(**NO_CHECKSUM_FILES).parquet(
                staging_dir.path, partitionBy=layout.folder_column
            )
            if layout.folder_column and not staging_dir.count(
                f"{layout.folder_column}=*"
            ):
                # An empty partitioned write produces no data files, but SQL readers need one to infer the schema.
                rows.limit(0).write.parquet(
                    f"{staging_dir.path}/{layout.folder_column}=__HIVE_DEFAULT_PARTITION__"
                )
            if compute_labels:
                labels |= compute_labels(
                    self.spark.read.schema(output_df.schema).parquet(staging_dir.path)
                )
            metadata = {
                "schema": output_df.schema.jsonValue(),
                "labels": labels,
                "files": staging_dir.file_count(),
            }
            staging_dir.write_note(
                FINISHED_MARKER_FILE, metadata | {"version": version}
            )
        except Exception:
            staging_dir.remove()
            raise
        _own_versions.add(version)
        self._switch(name, version)
        log.info("replaced %s", self.path(name))

    def _switch(self, name: str, version: str) -> None:
        """Move the current table to a retired directory named after ``version``, then swap that version in."""
        table_dir = self.root / name
        retired_dir = self.root / RETIRED / name / version
        previous_metadata = table_dir.read_note(FINISHED_MARKER_FILE) or {}
        if table_dir.exists():
            table_dir.move_to(retired_dir)
        (self.root / INCOMING / name / version).move_to(table_dir)
        if previous_metadata.get("version") in _own_versions:
            retired_dir.remove()

    def _current(self, name: str) -> tuple[Folder, Metadata | None]:
        """Return a table's directory and metadata, using the staging directory between a swap's two renames."""
        table_dir = self.root / name
        if metadata := table_dir.read_note(FINISHED_MARKER_FILE):
            return table_dir, metadata
        for version in (self.root / INCOMING / name).names():
            if (self.root / RETIRED / name / version).exists():
                table_dir = self.root / INCOMING / name / version
        return table_dir, table_dir.read_note(FINISHED_MARKER_FILE)

    def folder(self, name: str) -> Folder:
        """Return the directory containing a table's current data."""
        return self._current(name)[0]

    def leftovers(self, name: str = "*") -> list[Folder]:
        """List retired and incomplete versions from earlier runs, which the warehouse owner may delete."""
        stale_dirs = []
        for base_dir in (self.root / RETIRED, self.root / INCOMING):
            for table in base_dir.names(name):
                versions = (
                    base_dir / table / version for version in (base_dir / table).names()
                )
                stale_dirs += [
                    version
                    for version in versions
                    if version.path != self._current(table)[0].path
                ]
        return stale_dirs

    def publish(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout = UNSORTED_LAYOUT,
        **labels: Any,
    ) -> DataFrame:
        """Replace a table and read it back."""
        self.replace(name, rows, layout, **labels)
        return self.read(name)

    def read(
        self, name: str, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read a committed table, pruning partitions outside the requested date range."""
        table_dir, metadata = self._current(name)
        if metadata is None:
            raise FileNotFoundError(f"{self.root.path} has no finished table {name!r}")
        df = self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            table_dir.path
        )
        is_monthly = MONTH_COLUMN in df.columns
        partition_col = MONTH_COLUMN if is_monthly else DAY_COLUMN
        if first_day:
            df = df.filter(
                F.col(partition_col)
                >= (first_day.replace(day=1) if is_monthly else first_day)
            )
        if last_day:
            df = df.filter(F.col(partition_col) <= last_day)
        return df.drop(partition_col)

    def schema(self, name: str) -> StructType:
        """Return a committed table's schema from its metadata, without listing its files."""
        fields = StructType.fromJson(self._current(name)[1]["schema"])
        return StructType(
            [field for field in fields if field.name not in (DAY_COLUMN, MONTH_COLUMN)]
        ).toNullable()

    def sql_relation(self, name: str) -> str:
        """Return a path-based table reference for use in a SQL FROM clause."""
        return "parquet.`{}`".format(self.path(name).replace("`", "``"))

    def labels(self, name: str) -> Metadata | None:
        """Return a table's labels, or None if it has no committed version."""
        _, metadata = self._current(name)
        return None if metadata is None else metadata["labels"]

    def holds(self, name: str, **labels: Any) -> bool:
        """Check whether a committed table exists with the given labels."""
        stored_labels = self.labels(name)
        return stored_labels is not None and all(
            stored_labels.get(label) == value for label, value in labels.items()
        )

    def note_rewrite(self, name: str) -> None:
        """Record that a table is about to be rewritten in place, which invalidates data derived from it."""
        (self.root / REWRITES / name).write_note(f"{uuid.uuid4().hex}.json", {})

    def rewrites(self, name: str) -> int:
        return (self.root / REWRITES / name).count("*.json")

    def intact(self, name: str) -> bool:
        """Check whether a committed table is at its final path and has the expected file count."""
        table_dir = self.root / name
        metadata = table_dir.read_note(FINISHED_MARKER_FILE)
        return metadata is not None and table_dir.file_count() == metadata["files"] + 1
