"""Utilities for paths and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_TEXT_BYTES = 64 * 1024 * 1024

# Point values rarely repeat, so Parquet dictionary encoding only slows down writes.
WRITE_OPTIONS = {"parquet.enable.dictionary#points.list.element": "false"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def file_key() -> Column:
    """Return a 64-bit hash of each row's source file path. Filtering on it lets Spark prune the other files."""
    return F.expr("xxhash64(replace(_metadata.file_path, ':///', ':/')) AS file_key")


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the normalized, fully qualified URI of a path."""
        return (
            self._system.makeQualified(self._path(path))
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def glob(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        )

    def read_text(self, path: str) -> str:
        if self._system.getFileStatus(self._path(path)).getLen() > MAX_TEXT_BYTES:
            raise ValueError(f"{path} is too large for a control file")
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"{source} could not be moved to {target}")

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another run")
