"""Directory utilities for any file system that Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


@dataclass(frozen=True)
class Folder:
    """A Hadoop path wrapper providing metadata operations that Spark's readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java_class(self, name: str):
        """Look up a JVM class by its fully qualified name, using one Py4J call instead of one per package."""
        return getattr(self.spark._jvm, name)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to fetch them in one Py4J call. NUL is a safe delimiter, as no path contains it.
        listing = (
            self._java_class("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def extent(self) -> str:
        """Return a string summarizing the file, directory and byte counts under this path."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return f"{summary.getFileCount()} files, {summary.getDirectoryCount()} folders, {summary.getLength()} bytes"

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, overwriting any existing file."""
        with closing(self._file_system.create(self._hadoop_path, True)) as stream:
            stream.write(text.encode())

    def move_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not exist and must be on the same file system."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def unique_child(self, prefix: str) -> Folder:
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def child_until_exit(self, prefix: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        child = self.unique_child(prefix).create()
        child._file_system.deleteOnExit(child._hadoop_path)
        return child

    @contextmanager
    def child_until_done(self, prefix: str) -> Iterator[Folder]:
        """Create a temporary subdirectory that is deleted if the block succeeds and kept for recovery if it fails."""
        child = self.unique_child(prefix).create()
        yield child
        child._file_system.delete(child._hadoop_path, True)


def configure_file_stream(
    reader: DataStreamReader, files_per_batch: int | None = None
) -> DataStreamReader:
    """Configure a file stream to read all unseen files. By default it skips those a week older than the newest."""
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
