"""File operations not provided by Spark's readers and writers.

These use the Hadoop FileSystem API, so they work on any file system the cluster is configured for.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(root).toString()

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def _relative(self, status: JavaObject) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        return [
            self._relative(status)
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path that `matching` would return, or None if nothing matches."""
        statuses = self._files.globStatus(self._at(pattern))
        return self._relative(statuses[len(statuses) - 1]) if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file with the same guarantees as `create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise FileExistsError if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(self._at(name)) or not self._files.rename(
            temp_path, self._at(name)
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A uniquely named folder owned by the current run, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, f"{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._files.mkdirs(self._at(""))
        self._files.deleteOnExit(self._at(""))
