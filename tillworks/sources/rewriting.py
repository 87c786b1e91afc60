"""Copy-on-write table updates that rewrite only the files containing changed rows."""

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.sources.folders import Folder
from tillworks.sources.warehouse import (
    DAY_COLUMN,
    FINISHED_MARKER_FILE,
    INCOMING,
    MONTH_COLUMN,
    NO_CHECKSUM_FILES,
    Warehouse,
)

CHANGED, FILE = "_changed", "_file"


def read_table_version(folder: Folder) -> DataFrame:
    """Read a committed table version from the given directory."""
    schema = StructType.fromJson(folder.read_note(FINISHED_MARKER_FILE)["schema"])
    return (
        folder.spark.read.schema(schema)
        .parquet(folder.path)
        .drop(DAY_COLUMN, MONTH_COLUMN)
    )


def with_file_path(df: DataFrame) -> DataFrame:
    """Add a ``FILE`` column containing each row's source file path."""
    return df.withColumn(FILE, F.col("_metadata.file_path"))


def rewrite_changed_files(
    warehouse: Warehouse,
    table_name: str,
    table_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    changed: DataFrame | None = None,
) -> None:
    """Apply ``transform`` to a table version. It must preserve all rows and flag modified ones as ``CHANGED``.

    Each affected file is replaced, in a single rename, by a file with the same name, rows and row
    order. This preserves the file layout and ensures that a crash cannot lose or duplicate rows.
    ``table_df`` is scanned for affected files unless the caller lists them in the ``FILE`` column of ``changed``.
    """
    if changed is None:
        changed = transform(with_file_path(table_df)).filter(CHANGED)
    # Safe to collect: Spark has just listed all of the table's files on the driver, so a subset fits in memory.
    files = {
        key: unquote(uri)
        for key, uri in changed.select(F.md5(FILE), FILE).distinct().collect()
    }
    if not files:
        return
    warehouse.note_rewrite(table_name)
    rows = warehouse.spark.read.schema(table_df.schema).parquet(*files.values())
    file_path = F.col("_metadata.file_path")
    indexed = rows.select(
        *table_df.columns,
        F.md5(file_path).alias("file_key"),
        F.col("_metadata.row_index").alias("_row"),
    )
    updated = (
        transform(indexed)
        .repartition("file_key")
        .sortWithinPartitions("file_key", "_row")
        .drop("_row", CHANGED)
    )
    staging_dir = warehouse.root / INCOMING / table_name / uuid.uuid4().hex
    try:
        updated.write.options(maxRecordsPerFile=0, **NO_CHECKSUM_FILES).parquet(
            staging_dir.path, partitionBy="file_key"
        )
        for key, path in files.items():
            partition_dir = staging_dir / f"file_key={key}"
            (staged_file,) = partition_dir.names("*.parquet")
            partition_dir.move_over(staged_file, path)
    finally:
        staging_dir.remove()
