"""Small-file I/O and directory listings on any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def holds_data(self, path: str) -> bool:
        """Return whether the path is a file, or a directory with an entry that Spark does not treat as hidden."""
        return self._system.isFile(self._path(path)) or bool(
            self._system.globStatus(self._path(f"{path}/[^_.]*"))
        )

    def uri_of(self, path: str) -> str:
        """Return the fully qualified URI of a path, including scheme and host, for use outside Spark."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths that match a glob pattern."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def make_new_folder(self, path: str) -> None:
        """Create a directory, failing if the path already exists to avoid overwriting data."""
        if self.exists(path) or not self._system.mkdirs(self._path(path)):
            raise FileExistsError(f"{path} exists already")

    def delete(self, path: str) -> None:
        """Recursively delete a directory created by this run."""
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Encode text as UTF-8 and write it with ``publish``."""
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists.

        Concurrent writes to the same path are detected only on file systems where rename does not overwrite
        an existing file, such as HDFS.
        """
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another run")
