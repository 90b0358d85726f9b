"""Reader for build manifests stored as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    regexp_replace,
    xxhash64,
)

from wardhouse.functions.times import to_utc_timestamp_ntz


def read_manifest_files(
    spark: SparkSession, directory: str, pattern: str = "manifest*.json"
) -> DataFrame:
    """Recursively read the manifest files under `directory` into the manifest table schema.

    `built_at` is the file's modification time. If a file has no project name (e.g. malformed JSON),
    its parent directory path is used instead, so that it is still listed and reported.
    """
    files_df = spark.read.text(
        directory, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    project_name = get_json_object("value", "$.metadata.project_name")
    return files_df.select(
        xxhash64("_metadata.file_path").alias("manifest_id"),
        coalesce(
            project_name, regexp_replace("_metadata.file_path", "/[^/]*$", "")
        ).alias("project_name"),
        to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias("built_at"),
        col("value").alias("manifest_json"),
    )
