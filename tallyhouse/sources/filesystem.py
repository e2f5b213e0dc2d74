"""Filesystem helpers for any storage that Spark supports: local disk, HDFS or object storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        if self.has(name):
            raise FileExistsError(f"{self._path.toString()}/{name}")
        staging_path = self._new_path(self._path, f".draft-{uuid4().hex}")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(staging_path, self._new_path(self._path, name)):
            raise FileExistsError(f"{self._path.toString()}/{name}")

    def create_folder(self, name: str, write: Callable[[str], None]) -> None:
        """Create a folder atomically. An existing folder is never overwritten.

        ``write`` receives a staging path and must create the folder there.
        """
        with self.create_briefly(".draft") as staging_root:
            write(f"{staging_root}/{name}")
            staging_path = self._new_path(staging_root, name)
            target_path = self._new_path(self._path, name)
            if self.has(name) or not self._files.rename(staging_path, target_path):
                raise FileExistsError(target_path.toString())

    def create_until_exit(self, prefix: str) -> str:
        """Create a unique temporary subfolder that is deleted when the application exits."""
        temp_path = self._create_unique(prefix)
        self._files.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def create_briefly(self, prefix: str) -> Iterator[str]:
        """Create a unique temporary subfolder that is deleted when the ``with`` block exits."""
        temp_path = self._create_unique(prefix)
        try:
            yield temp_path.toString()
        finally:
            self._files.delete(temp_path, True)

    def _create_unique(self, prefix: str) -> JavaObject:
        temp_path = self._new_path(self._path, f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(temp_path)
        return temp_path
