"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """Lists directories and reads and writes small text files through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the files and directories matching a path or glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._system.globStatus(self._path(pattern)) or []
        ]

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not publish {path}")
