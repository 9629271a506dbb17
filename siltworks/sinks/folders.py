"""Directory operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system that the session can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified URI, with special characters percent-encoded."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks pass to PyArrow, which expects `s3` in place of Hadoop's `s3a` and `s3n` schemes."""
        return re.sub(r"\As3[an]:", "s3:", self.uri)

    def exists(self) -> bool:
        """Return True if a directory or file exists at this path."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return True if the directory contains an entry with this name."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def has_files(self, count: int) -> bool:
        """Return True if at least `count` data files exist at or below this path. Listing stops once enough are found."""
        files = self._files.listFiles(self._path, True)
        while count > 0 and files.hasNext():
            count -= not files.next().getPath().getName().startswith(("_", "."))
        return count <= 0

    def create_marker(self, name: str) -> None:
        """Create an empty marker file. Fails if it already exists, so two writers cannot claim the same name."""
        self._files.create(self._hadoop_path(self._path, name), False).close()
