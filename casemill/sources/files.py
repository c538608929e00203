"""Helpers for small files and directories on any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system, such as HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def without_scheme(self) -> str:
        """Return the path component of the URI, such as ``/data`` for ``file:///data``."""
        return self._path.toUri().getPath()

    def contains(self, other: HadoopPath) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        self_uri, other_uri = (
            path._system.makeQualified(path._path).toString().rstrip("/")
            for path in (self, other)
        )
        return f"{other_uri}/".startswith(f"{self_uri}/")

    def count_matches(self) -> int:
        """Count the files that match this path as a glob pattern."""
        return len(self._system.globStatus(self._path) or ())

    def matching_names(self) -> list[str]:
        """Return the sorted base names of the paths that match this glob pattern."""
        matches = self._system.globStatus(self._path) or ()
        return sorted(match.getPath().getName() for match in matches)

    def move_to(self, target: HadoopPath, mtime_ms: int) -> None:
        """Set this file's modification time, where supported, and rename it to ``target``."""
        self._system.setTimes(self._path, mtime_ms, -1)
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically. Fails if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class UniqueDirectory(HadoopPath):
    """A randomly named directory under ``parent``, used exclusively by this run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = f"{parent}/{self.name}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._path, True)


class TemporaryDirectory(UniqueDirectory):
    """A new directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._path)
