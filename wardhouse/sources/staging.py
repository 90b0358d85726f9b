"""Staging area that stores extracts as Parquet before they are merged."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.text import quoted
from wardhouse.sources.files import HadoopDirectory, require
from wardhouse.sources.literals import empty_table
from wardhouse.sources.tables import StoredTable


class StagingArea:
    """Staged tables, partitioned by extract date. Restaging an extract replaces its partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)

    def create(self) -> None:
        """Create the staging directory. Loads never create it, so a mistyped path fails fast."""
        self.folder.create()

    def require(self) -> None:
        require(self.spark, self.folder.path, "Staging folder")

    def table(self, table_name: str) -> StoredTable:
        return StoredTable(
            self.spark, self.folder.child(table_name), partition_by="extract_date"
        )

    def stage(self, table_name: str, df: DataFrame) -> list[date]:
        """Stage every extract in `df` in a single pass and return the staged `extract_date` values."""
        self.require()
        table = self.table(table_name)
        table.append(df)
        return list(map(date.fromisoformat, table.version().newest.partitions))

    def extracts(self, table_name: str) -> set[date]:
        return set(map(date.fromisoformat, self.table(table_name).partitions()))

    def read(self, table_name: str, extract_dates: Collection[date]) -> DataFrame:
        """Read the extracts for `extract_dates` with their source types. They must already be staged."""
        return self.table(table_name).read_partitions(extract_dates)

    def read_as_text(self, table_name: str, columns: Collection[str]) -> DataFrame:
        """Return the landing table: `columns` of all staged extracts, matched by name and cast to string."""
        quoted_columns = [quoted(column) for column in columns]
        extract_dates = self.extracts(table_name)
        if not extract_dates:
            return empty_table(
                self.spark, ", ".join(f"{name} string" for name in quoted_columns)
            )
        return self.read(table_name, extract_dates).selectExpr(
            [f"string({c}) AS {c}" for c in quoted_columns]
        )
