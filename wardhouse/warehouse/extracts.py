"""Read extracts from CSV files or the source database and conform them to the raw schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from wardhouse.functions.times import start_of_day
from wardhouse.operators.layout import NewColumn, cast_columns
from wardhouse.operators.upsert import deduplicate_by_key
from wardhouse.sources.csv_files import csv_columns, read_csv
from wardhouse.sources.database import Database
from wardhouse.warehouse.tables import (
    EXTRACT_COLUMNS_SCHEMA,
    EXTRACT_SORT_COLUMNS,
    SOURCE_TABLES,
    SourceTable,
)

SOURCE_SYSTEM = "postgres"

# First load time and source system of a raw row. Updates preserve both.
AUDIT_COLUMNS = (
    NewColumn("_LOADED_AT", "timestamp_ntz"),
    NewColumn("_SOURCE", "string"),
)
AUDIT_COLUMN_NAMES = [column.name for column in AUDIT_COLUMNS]


def read_csv_tables(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """Read the five `<table>.csv` files or directories, assigning types by column name. All must exist."""
    tables = {}
    for table in SOURCE_TABLES:
        path = f"{directory}/{table.name}.csv"
        fields_by_name = {
            field.name: field for field in StructType.fromDDL(table.extract_schema)
        }
        fields = [
            fields_by_name.get(c.lower(), StructField(c, StringType()))
            for c in csv_columns(spark, path)
        ]
        tables[table.name] = read_csv(spark, path, StructType(fields))
    return tables


def read_database_tables(
    spark: SparkSession, database: Database
) -> dict[str, DataFrame]:
    """Read the five source database tables, each in parallel range partitions.

    The partition column is `row_id` where a table has one, since a business key may be skewed.
    """

    def read_partitioned(table: SourceTable) -> DataFrame:
        columns = {
            name.lower(): name
            for name in database.read_table(spark, table.name).columns
        }
        return database.read_table(
            spark, table.name, columns.get("row_id") or columns[table.key[0]]
        )

    return {table.name: read_partitioned(table) for table in SOURCE_TABLES}


def get_extract_dates(df: DataFrame) -> list[date]:
    """Return the distinct extract dates in `df`, sorted. There is at most one extract per calendar day."""
    return sorted(
        extract_date
        for (extract_date,) in df.select("extract_date").distinct().collect()
    )


def add_extract_columns(df: DataFrame, extract_date: date | None) -> DataFrame:
    """Add `extract_date` and `row_id` to a copy of a source table if they are missing."""
    if "extract_date" not in df.columns:
        if extract_date is None:
            raise ValueError(
                "The rows have no extract_date column, so a date must be given"
            )
        df = df.withColumn("extract_date", lit(extract_date))
    if "row_id" not in df.columns:
        df = df.withColumn("row_id", monotonically_increasing_id())
    return df


def rename_to_raw_columns(df: DataFrame, table: SourceTable) -> DataFrame:
    """Rename the business columns that are present to their raw names; other columns pass through."""
    column_mapping = {field.source_name: field.raw_name for field in table.fields}
    return df.toDF(*[column_mapping.get(column, column) for column in df.columns])


def add_audit_columns(
    extracts_df: DataFrame, source_system: str = SOURCE_SYSTEM
) -> DataFrame:
    """Add `_LOADED_AT` (00:00 on the extract date) and `_SOURCE` (the source system) to each row."""
    return extracts_df.withColumns(
        {"_LOADED_AT": start_of_day(col("extract_date")), "_SOURCE": lit(source_system)}
    )


def cast_to_raw_types(
    df: DataFrame, table: SourceTable, strict: bool = False
) -> DataFrame:
    """Cast renamed columns to the raw table's types. Invalid values become null, or fail if `strict`."""
    return cast_columns(
        df, {field.raw_name: field.data_type for field in table.fields}, strict
    )


def conform_to_raw_schema(extracts_df: DataFrame, table: SourceTable) -> DataFrame:
    """Apply the raw table's column names, types and audit columns to extracted rows."""
    return add_audit_columns(
        cast_to_raw_types(rename_to_raw_columns(extracts_df, table), table)
    )


def build_raw_rows(extracts_df: DataFrame, table: SourceTable) -> DataFrame:
    """Return the deduplicated business rows that the raw table holds after loading all of `extracts_df`."""
    typed_df = cast_to_raw_types(rename_to_raw_columns(extracts_df, table), table)
    return deduplicate_by_key(
        typed_df, table.raw_key, EXTRACT_SORT_COLUMNS, row_id=EXTRACT_SORT_COLUMNS
    )


def build_raw_null_patterns(extracts_df: DataFrame, table: SourceTable) -> DataFrame:
    """Return the rows of `build_raw_rows` with every non-key value replaced by true; nulls stay null.

    This is all that null profiling needs. The pattern is shuffled as a single bitmask, so the
    rows are small, and all models that read the table share one scan and one shuffle.
    """
    keys = [
        f.raw_name
        for f in table.fields
        if f.source_name in table.key or f.model_name.endswith("_key")
    ]
    column_bits = {
        f.raw_name: 1 << i for i, f in enumerate(table.fields) if f.raw_name not in keys
    }
    bitmask_sql = " + ".join(
        f"nvl2({name}, {bit}L, 0)" for name, bit in column_bits.items()
    )
    packed_df = conform_to_raw_schema(extracts_df, table).selectExpr(
        *keys, *EXTRACT_SORT_COLUMNS, f"{bitmask_sql} AS pattern"
    )
    return deduplicate_by_key(
        packed_df, table.raw_key, EXTRACT_SORT_COLUMNS, row_id=EXTRACT_SORT_COLUMNS
    ).selectExpr(
        *keys,
        *[
            f"if(pattern & {bit} = 0, NULL, true) AS {name}"
            for name, bit in column_bits.items()
        ],
    )


def get_raw_schema(table: SourceTable) -> str:
    """Return the raw table's DDL: business columns, audit columns, then columns identifying the latest source row."""
    business_columns = (f"{field.raw_name} {field.data_type}" for field in table.fields)
    audit_columns = (f"{column.name} {column.data_type}" for column in AUDIT_COLUMNS)
    return ", ".join([*business_columns, *audit_columns, EXTRACT_COLUMNS_SCHEMA])
