"""Helpers for directories and small marker files on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's default, Snappy, has no entropy coding, so it uses a full byte for each digit of an id or a hash.
PARQUET_CODEC = "zstd"


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    def exists(self) -> bool:
        return self._fs.exists(self._locate())

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def modified_millis(self, name: str) -> int:
        return self._fs.getFileStatus(self._locate(name)).getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._locate()).getLength()
            if self.exists()
            else 0
        )

    def create(self) -> None:
        self._fs.mkdirs(self._locate())

    def create_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        temp_dir = self._locate(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return self._fs.makeQualified(temp_dir).toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new, uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self._locate(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield self._fs.makeQualified(temp_dir).toString()
        finally:
            self._fs.delete(temp_dir, True)

    def read(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: str | bytes) -> None:
        """Create or overwrite a small file."""
        stream = self._fs.create(self._locate(name), True)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        self.write(temp_name, content)
        if self.holds(name) or not self._fs.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._locate()).toString()

    @cached_property
    def _fs(self) -> JavaObject:
        return self._locate().getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _locate(self, name: str = "") -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
