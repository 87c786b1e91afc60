"""Directory operations and JSON metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import uuid
from typing import Any

from pyspark.sql import SparkSession

Metadata = dict[str, Any]


class Folder:
    """A directory on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Fully qualify the path so that it resolves identically for every reader when stored in a view.
        self.path: str = self._files.makeQualified(raw_path).toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob pattern."""
        matches = self._files.globStatus(self._hadoop_path(self.path, pattern))
        return 0 if matches is None else len(matches)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the directory entries that match a glob pattern."""
        matches = self._files.globStatus(self._hadoop_path(self.path, pattern))
        return [match.getPath().getName() for match in matches or ()]

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path, name))

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path(self.path))

    def move_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        destination = self._hadoop_path(target.path)
        self._files.mkdirs(destination.getParent())
        if target.exists() or not self._files.rename(
            self._hadoop_path(self.path), destination
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_over(self, name: str, path: str) -> None:
        """Move the file ``name`` from this directory to ``path``, overwriting the existing file."""
        source = self._hadoop_path(self.path, name)
        destination = self._hadoop_path(path)
        if source.toUri().getScheme() == "file":
            # Hadoop's overwriting rename is not atomic on a mounted disk, so a crash midway would lose the file.
            os.replace(source.toUri().getPath(), destination.toUri().getPath())
            return
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        overwrite = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(source.toUri(), self._files.getConf()).rename(
            source, destination, overwrite
        )

    def remove(self) -> None:
        """Recursively delete the directory. Use only for directories created by the current process."""
        self._files.delete(self._hadoop_path(self.path), True)

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def file_count(self) -> int:
        """Count the files in the directory, recursively."""
        return self._files.getContentSummary(
            self._hadoop_path(self.path)
        ).getFileCount()

    def read_note(self, name: str) -> Metadata | None:
        path = self._hadoop_path(self.path, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, metadata: Metadata) -> None:
        self.write_bytes(name, json.dumps(metadata).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file via a temporary file and a rename, so readers never see a partial write."""
        temp_path = self._hadoop_path(self.path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._hadoop_path(self.path, name)):
            raise OSError(f"could not write {self.path}/{name}")
