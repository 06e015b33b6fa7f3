"""Path operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class ClusterPath:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> ClusterPath:
        return ClusterPath(self._spark, f"{self}/{name}")

    def uri_path(self) -> str:
        """Return the percent-encoded path, as it appears in the file URIs that Spark reports."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def entries(self) -> Iterator[str]:
        """Yield the folder's entry names that Spark doesn't hide, or nothing if it is missing."""
        if not self.exists():
            return
        statuses = self._files.listStatus(self._path)
        for index in range(len(statuses)):
            name = statuses[index].getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def has_data(self) -> bool:
        """Return whether this path has any non-hidden entries for Spark to read."""
        return any(self.entries())

    def touch(self) -> None:
        """Create an empty file."""
        self._files.create(self._path).close()

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this path. Use only on uniquely named paths created by this run."""
        self._files.delete(self._path, True)
