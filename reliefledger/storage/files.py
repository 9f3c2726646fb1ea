"""File operations that Spark's writers do not provide, for any file system Spark can access."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

_RENAME_LOCK = threading.Lock()


class ClusterPath:
    """A path resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matches sorted by name."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the last path in ``matches()`` without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def rename(self, location: str) -> None:
        """Rename this file, failing if the target already exists."""
        target = ClusterPath(self._spark, location)
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self} could not be renamed to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False.

        Safety across processes requires a rename that does not overwrite an existing file, as on HDFS.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.exists() and self._fs.rename(temp_path, self._path):
                return True
        self._fs.delete(temp_path, False)
        if not self.exists():
            raise OSError(f"{self} could not be created")
        return False


class OwnedFile(ClusterPath):
    """A file that can only be deleted through the instance that created it."""

    _is_made = False

    def create_text(self, text: str) -> bool:
        self._is_made = super().create_text(text)
        return self._is_made

    def remove(self) -> None:
        if self._is_made:
            self._fs.delete(self._path, False)


class OwnedFolder(ClusterPath):
    """A directory with a unique random name. Only these directories are ever deleted, and only by their owner."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the Spark application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
