"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from `root`. All path arguments are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern, sorted by name."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names(pattern)`, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise FileExistsError if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

    def create_folder(self, name: str) -> None:
        self._fs.mkdirs(self._path(name))

    def move(self, source: str, destination: str) -> None:
        target = self._path(destination)
        if self._fs.exists(target):
            raise FileExistsError(self.path(destination))
        if not self._fs.rename(self._path(source), target):
            raise OSError(
                f"Could not move {self.path(source)} to {self.path(destination)}"
            )

    def remove(self, name: str) -> None:
        self._fs.delete(self._path(name), True)

    def _path(self, name: str):
        return self._path_class(self.path(name))
