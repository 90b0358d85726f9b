"""Build model catalog entries from live Spark tables, using the warehouse's type names."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    CharType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

from wardhouse.sources.literals import create_literal_df
from wardhouse.sources.schemas import MODEL_CATALOG_SCHEMA

# Maps Spark types to catalog type names. Unlisted types use their uppercased Spark type name.
TYPE_NAMES = {
    (IntegralType, DecimalType): "NUMBER",
    (FloatType, DoubleType): "FLOAT",
    (StringType, VarcharType, CharType): "TEXT",
    (TimestampType,): "TIMESTAMP_LTZ",
    (StructType, MapType): "OBJECT",
}

# Number of decimal digits in each integer type's maximum value.
INTEGER_PRECISION = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


def describe_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one model catalog row per table, with uppercased names and the first column as the key."""
    entries = [
        {
            "model_name": name.upper(),
            "key_column": df.columns[0].upper() if df.columns else None,
            "column_list": [_describe_column(field) for field in df.schema],
        }
        for name, df in tables.items()
    ]
    return create_literal_df(spark, entries, MODEL_CATALOG_SCHEMA)


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table or view exists in the session catalog."""
    return spark.catalog.tableExists(table)


def column_exists(spark: SparkSession, table: str, column: str) -> bool:
    """Return whether the table or view exists and has the given column (case-insensitive)."""
    if not table_exists(spark, table):
        return False
    return column.upper() in map(str.upper, spark.table(table).columns)


def _describe_column(field: StructField) -> dict[str, Any]:
    data_type = field.dataType
    matching_type_names = (
        name
        for spark_types, name in TYPE_NAMES.items()
        if isinstance(data_type, spark_types)
    )
    integer_precision = INTEGER_PRECISION.get(type(data_type))
    return {
        "column_name": field.name.upper(),
        "data_type": next(matching_type_names, data_type.typeName().upper()),
        "max_length": getattr(data_type, "length", None),
        "numeric_precision": getattr(data_type, "precision", integer_precision),
        "numeric_scale": getattr(data_type, "scale", 0 if integer_precision else None),
        "is_nullable": field.nullable,
    }
