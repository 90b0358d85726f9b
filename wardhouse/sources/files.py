"""File and directory utilities for any file system that Spark can read."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardhouse.functions.times import to_utc_timestamp_ntz


class HadoopDirectory:
    """A directory accessed through the session's Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, which resolves the same way in every application."""
        return self._files.makeQualified(self._hadoop_path(self.child(name))).toString()

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._hadoop_path(self.child(name)))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this directory or a subdirectory, or `[]` if it doesn't exist."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self.child(name)))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def text(self, name: str) -> str:
        with closing(self._files.open(self._hadoop_path(self.child(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        path, temp_path = (
            self._hadoop_path(self.child(name + suffix))
            for suffix in ("", f".{uuid.uuid4().hex}")
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(name) or not self._files.rename(temp_path, path):
            raise FileExistsError(f"Another writer has just added {self.child(name)}")


def require(spark: SparkSession, path: str, description: str) -> None:
    """Raise `FileNotFoundError` unless `path` exists."""
    if not HadoopDirectory(spark, path).exists():
        raise FileNotFoundError(f"{description} not found: {path}")


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the `length` and `modificationTime` of files at `path` without reading them.

    Marker and checksum files are excluded.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("length", "modificationTime")


def get_storage_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with the `file_count`, `total_bytes` and `last_modified` of a stored table."""
    require(spark, path, "Table")
    return list_data_files(spark, path).agg(
        expr("count(*) AS file_count"),
        expr("coalesce(sum(length), 0) AS total_bytes"),
        to_utc_timestamp_ntz(F.max("modificationTime")).alias("last_modified"),
    )
