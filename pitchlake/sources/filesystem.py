"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Path:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Atomically create the file with the given text. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists() and self._system.rename(temp_path, self._path):
            return True
        self._system.delete(temp_path, False)
        return False


class ManagedDirectory:
    """A directory with a unique random name. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        directory = Path(self._spark, self.path)
        directory._system.delete(directory._path, True)

    def until_exit(self) -> str:
        """Create the directory, register it for deletion on application exit, and return its path."""
        directory = Path(self._spark, self.path)
        directory._system.mkdirs(directory._path)
        directory._system.deleteOnExit(directory._path)
        return self.path

    def __enter__(self) -> ManagedDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
