"""File utilities for any file system that Spark is configured to use.

File creation relies on a rename that fails if the target exists, as on HDFS or a store with a
hierarchical namespace. On a flat object store, files still appear atomically, but concurrent
writes to the same path are not detected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def literal(path: str) -> str:
    """Escape glob characters such as [ and * so that Spark readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec. Defaults to Zstandard, which unlike Snappy compresses UUIDs and hashes."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader. Overrides ``maxFileAge``, whose default skips files a week older than the latest."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


class HadoopPath:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._name = path
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def find_last(self, pattern: str) -> str | None:
        """Return the lexicographically last path in the directory that matches a glob, if any."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def find(self, pattern: str) -> list[str]:
        """Return the paths in the directory that match a glob."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_class(self._path.getParent(), f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it on exit."""
        temp_dir = self._path_class(self._path, f"scratch-{uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def _matches(self, pattern: str) -> Sequence:
        """Return the file statuses that match a glob. Hadoop sorts them by name."""
        return (
            self._files.globStatus(self._path_class(f"{literal(self._name)}/{pattern}"))
            or ()
        )
