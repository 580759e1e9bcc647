"""Utilities for the file system that Spark is configured to use (HDFS, an object store or local disk)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper for listing paths and reading and writing small files. Not used for table data."""

    def __init__(self, spark: SparkSession, location: str):
        jvm = spark.sparkContext._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(jvm, "org.apache.commons.io.IOUtils")
        self._system = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            status.getPath().getName() for status in self._matches(directory, pattern)
        ]

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, without fetching the rest from the JVM."""
        matches = self._matches(directory, pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. The path must not already exist."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".pending-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path.toString(), path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{target} was created by another writer")

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a uniquely named temporary directory under `parent_dir` and delete it on exit."""
        temp_dir = self._path(f"{parent_dir}/job-{uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)

    def _matches(self, directory: str, pattern: str):
        return (
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
