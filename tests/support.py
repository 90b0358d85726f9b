"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.sources.tables import StoredTable


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL `schema` and `rows`, given as tuples or dicts that may omit columns."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, frame.select(*columns or "*").collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan. After an action on `frame`, this is the final adaptive (AQE) plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stop_after_write(label: str, count: int = 1) -> Iterator[None]:
    """Make a job fail right after it commits `count` table writes with the given `label`."""
    original_commit = StoredTable._commit
    committed_versions = []

    def commit_then_fail(self, version):
        original_commit(self, version)
        if version.newest.label == label:
            committed_versions.append(version)
            if len(committed_versions) == count:
                raise RuntimeError("stopped")

    with patch.object(StoredTable, "_commit", commit_then_fail):
        yield


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written within the context, whether to a table or to scratch space."""
    frames = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, frame):
        frames.append(frame)
        original_init(writer, frame)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield frames


def connect_duckdb(input_dir: str):
    """Open a DuckDB connection with a view for each Parquet file or directory in `input_dir`."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(result: pa.Table, connection, sql: str) -> list[str]:
    """Assert that `result` matches the rows of `sql` in any order. Return the result columns that `sql` omits."""
    expected = connection.sql(sql)
    actual = zip(*[result[name].to_pylist() for name in expected.columns])
    assert_same_rows(list(actual), expected.fetchall())
    return [name for name in result.column_names if name not in expected.columns]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
        return ["float" if isinstance(v, float) else repr(v) for v in row], floats

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                or math.isnan(a)
                and math.isnan(b)
            )
        return type(a) is type(b) and a == b

    pairs = zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    for actual_row, expected_row in pairs:
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
