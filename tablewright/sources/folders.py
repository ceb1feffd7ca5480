"""Lightweight metadata operations on any file system accessible to Spark."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths that the caller has just created."""
        self._files.delete(self._path, True)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file; raise ``FileExistsError`` if the path already exists."""
        temp_file = (
            Location(self.spark, self._path.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            self._files.delete(temp_file._path, False)
            raise (
                FileExistsError(self.path)
                if self.exists()
                else OSError(f"Could not publish {self.path}.")
            )
