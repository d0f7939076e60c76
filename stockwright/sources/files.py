"""Small-file I/O and directory listings on any file system Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.path = os.fspath(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.getFileStatus(self._at(name)).isFile()

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically by renaming a temporary file. Raises FileExistsError if it already exists."""
        target_path = self._at(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or folder. The destination must not already exist."""
        self._fs.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder. Use only on paths the caller created during this run."""
        self._fs.delete(self._at(name), True)

    def new_session_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when Spark shuts down, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return self._fs.makeQualified(self._at(name)).toString()
