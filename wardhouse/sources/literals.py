"""Small DataFrames built from literals. Unlike `createDataFrame`, evaluating them starts no Python worker."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from literal config or metadata rows. Columns missing from a row are null."""
    parsed_rows = from_json(
        lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed_rows))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_literal_df(spark, [], schema).limit(0)
