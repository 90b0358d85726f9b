"""Conform DataFrames to a table schema by casting types and adding missing columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from wardhouse.functions.text import quoted
from wardhouse.functions.times import strict_date


@dataclass(frozen=True)
class NewColumn:
    """A column that older tables may lack. `default` is the SQL expression used for existing rows."""

    name: str
    data_type: str
    default: str = "NULL"


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*map(str.lower, df.columns))


def add_column_without_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate its expression only once per row.

    Predicate pushdown inlines a column's expression into every filter on that column, but Spark
    does not push those filters through a generator.
    """
    return df.withColumn(name, explode(array(value)))


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast the given columns. Values that cannot be cast become null, or fail the job if `strict`.

    A string casts to a date only if it is a valid calendar date in exactly yyyy-MM-dd format.
    """
    casts = _build_cast_exprs(df, types)
    if strict:
        casts = {
            name: _raise_on_cast_failure(name, types[name], cast)
            for name, cast in casts.items()
        }
    return df.withColumns(casts)


def find_cast_failures(
    df: DataFrame, types: Mapping[str, str], id_columns: Sequence[str]
) -> DataFrame:
    """Return `id_columns`, `column_name` and `bad_value` for each value that `cast_columns` cannot cast."""
    failure_exprs = [
        when(isnull(cast), col(quoted(name)).cast("string")).alias(name)
        for name, cast in _build_cast_exprs(df, types).items()
    ]
    failures = df.select(
        *id_columns, *(failure_exprs or [expr("string(NULL) AS no_cast_needed")])
    )
    return failures.unpivot(list(id_columns), None, "column_name", "bad_value").filter(
        "bad_value IS NOT NULL"
    )


def add_missing_columns(df: DataFrame, columns: Sequence[NewColumn]) -> DataFrame:
    """Add any of `columns` missing from `df`, filled with their defaults."""
    return df.withColumns(
        {
            c.name: expr(c.default).cast(c.data_type)
            for c in _find_missing_columns(df, columns)
        }
    )


def migrate_table(
    spark: SparkSession, table: str, columns: Sequence[NewColumn]
) -> list[str]:
    """Add missing columns to a catalog table and return their names.

    No files are rewritten. Spark supplies the defaults when it reads older files and when an
    insert omits a column.
    """
    missing = _find_missing_columns(spark.table(table), columns)
    if missing:
        columns_ddl = ", ".join(
            f"{quoted(c.name)} {c.data_type} DEFAULT {c.default}" for c in missing
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({columns_ddl})",
            {"table": table},
        )
    return [column.name for column in missing]


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append to a catalog table. Columns missing from `df` take the table's defaults."""
    statement = "INSERT INTO IDENTIFIER(:table) BY NAME SELECT * FROM {rows}"
    df.sparkSession.sql(statement, {"table": table}, rows=df)


def _find_missing_columns(
    df: DataFrame, columns: Sequence[NewColumn]
) -> list[NewColumn]:
    existing_names = {name.upper() for name in df.columns}
    return [column for column in columns if column.name.upper() not in existing_names]


def _build_cast_exprs(df: DataFrame, types: Mapping[str, str]) -> dict[str, Column]:
    current_types = dict(df.dtypes)
    casts = {}
    for name, target_type in types.items():
        if (current_types[name], target_type) == ("string", "date"):
            casts[name] = strict_date(col(quoted(name)))
        elif current_types[name] != target_type:
            casts[name] = col(quoted(name)).try_cast(target_type)
    return casts


def _raise_on_cast_failure(name: str, target_type: str, cast: Column) -> Column:
    value = col(quoted(name))
    message = concat(lit(f"{name} does not fit {target_type}: "), value.cast("string"))
    return coalesce(cast, when(isnotnull(value), raise_error(message)))
