"""Hadoop FileSystem helpers for small metadata files on any file system Spark is configured for."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, for readers without access to Spark's configuration."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_file_metadata(spark: SparkSession, path: str) -> dict[str, int]:
    """Return a file's size and modification time, used to detect whether it has been replaced."""
    fs, hadoop_path = _open(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return {"bytes": status.getLen(), "modified": status.getModificationTime()}


def count_entries(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _open(spark, folder)
    return len(fs.listStatus(hadoop_path))


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_smaller_than(spark: SparkSession, path: str, limit_bytes: int) -> bool:
    """Check whether a file or folder is smaller than ``limit_bytes``. Listing stops once the limit is reached."""
    fs, hadoop_path = _open(spark, path)
    entries = fs.listFiles(hadoop_path, True)
    total_bytes = 0
    while total_bytes < limit_bytes and entries.hasNext():
        total_bytes += entries.next().getLen()
    return total_bytes < limit_bytes


class Journal:
    """A versioned JSON document with atomic writes.

    Each version is written to a temporary file and then renamed to a numbered file, so a reader,
    or a job restarting after a crash, sees either the old document or the new one. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def version(self) -> int:
        """Return the latest version number, or 0 if none exists. Versions are contiguous, allowing binary search."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._has(version),
        )

    def read(self) -> Any | None:
        """Return the latest document, or None if nothing has been written."""
        version = self.version()
        if version == 0:
            return None
        fs, hadoop_path = _open(self._spark, self._path(version))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, document: Any) -> None:
        """Atomically commit the document as the next version."""
        fs, target_path = _open(self._spark, self._path(self.version() + 1))
        _, temp_path = _open(self._spark, f"{self._folder}/_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise OSError(
                f"could not commit {target_path.toString()}; is another job writing here?"
            )

    def _has(self, version: int) -> bool:
        return exists(self._spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"
