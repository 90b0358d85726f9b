"""Skew-tolerant joins and per-key row selection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from wardhouse.functions.text import quoted, sql_string

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_source_name(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name as the first column."""
    return union_all(
        df.selectExpr(f"{sql_string(name)} AS {name_column}", "*")
        for name, df in dfs.items()
    )


def get_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def any_null_sql(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true if any of the columns is null."""
    return "(" + " OR ".join(f"{quoted(column)} IS NULL" for column in columns) + ")"


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.filter(f"NOT {any_null_sql(columns)}")


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_column`.

    For limits up to `WINDOW_GROUP_LIMIT_THRESHOLD`, Spark plans a partial WindowGroupLimit before the
    shuffle. Each map task then emits at most `limit` rows per key, so a hot key cannot overload a task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {limit}")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` for each key, treating nulls as lowest.

    Like `max_by`, this reduces on the map side, but it also allows unused columns to be pruned.
    """
    newest_first = [desc_nulls_last(column) for column in order]
    return get_top_n_per_key(df, keys, newest_first, 1, "_newest").drop("_newest")


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. A side that was just aggregated by the join key breaks the
    first condition, and a subsequent `groupBy` breaks the second. Adding a hash of the key to the
    join keys gives the join its own partitioning. A side that is small at runtime is still
    broadcast. Except for inner joins, the skewed side must be `left`.

    Keys of different types match as in a regular join. The column order of `left` is preserved.
    """
    key_hash = F.hash(*[_cast_to_common_type(left, right, key) for key in on])
    hash_column = get_unique_column_name("key_hash", left, right)
    joined = left.withColumn(hash_column, key_hash).join(
        right.withColumn(hash_column, key_hash), [*on, hash_column], how
    )
    right_columns = [
        name for name in joined.columns if name not in {*left.columns, hash_column}
    ]
    return joined.selectExpr([quoted(name) for name in left.columns + right_columns])


def _cast_to_common_type(left: DataFrame, right: DataFrame, key: str) -> Column:
    """Cast the join key to both sides' common type, since equal numbers of different types hash differently."""
    column = col(quoted(key))
    if (
        key in left.columns
        and key in right.columns
        and left.schema[key].dataType == right.schema[key].dataType
    ):
        return column
    return column.cast(
        left.select(column).union(right.select(column)).schema[0].dataType
    )


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`. Either side may be skewed."""
    return skew_join(left, right.select(*on).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key is null or missing from `right`. Either side may be skewed."""
    return skew_join(left, right.select(*on).distinct(), on, "left_anti")
