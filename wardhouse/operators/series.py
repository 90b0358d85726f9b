"""Skew-tolerant window functions over ordered series.

A regular window sorts each series in a single task, which fails when one model, project or
incident type holds a large share of the rows. These functions count the rows per series first.
Short series use a regular window. Long series are numbered by a distributed range sort and split
into fixed-size slices, which overlap by the few adjacent rows their window frames need. The result
is identical to that of a regular window.

`order` must uniquely identify each row within a series. The input is read several times, so
materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, last, struct

from wardhouse.session import materialize

SLICE_ROWS_CONF_KEY = "spark.wardhouse.sliceRows"
DEFAULT_SLICE_ROWS = 5000

# Maximum number of series to slice per shuffle task, longest first. Any series beyond this limit
# holds at most an eighth of an average task's rows, so it cannot skew the stage.
LONG_SERIES_PER_TASK = 8

SortOrder = Sequence[Column | str]


def apply_series_window(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    before: int = 0,
    after: int = 0,
    position: str = "_position",
) -> DataFrame:
    """Apply `window_fn(df, window)`, which adds columns using each series' ordered window.

    A row's new values may depend on at most `before` preceding and `after` following rows. Pass a
    column name as `position` to also get the row number within each series.
    """
    short_df, long_df = _split_by_series_length(df, keys, order, position)
    window = Window.partitionBy(*keys).orderBy(*order)
    result = window_fn(short_df, window)
    if long_df is not None:
        slice_size = _get_slice_size(df)
        first_slice = f"greatest({position} - 1 - {after}, 0) div {slice_size}"
        last_slice = f"({position} - 1 + {before}) div {slice_size}"
        with_overlap = long_df.selectExpr(
            "*", f"explode(sequence({first_slice}, {last_slice})) AS _slice"
        )
        computed = window_fn(
            _repartition_slices(with_overlap, keys),
            Window.partitionBy(*keys, "_slice").orderBy(position),
        )
        without_overlap = computed.filter(f"_slice = ({position} - 1) div {slice_size}")
        result = result.unionByName(without_overlap.drop("_slice"))
    return result.drop("_position")


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: SortOrder, position: str
) -> DataFrame:
    """Number the rows of each series from 1, as a bigint column named `position`."""
    short_df, long_df = _split_by_series_length(df, keys, order, position)
    return short_df if long_df is None else short_df.unionByName(long_df)


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: SortOrder, column: str
) -> DataFrame:
    """Replace each null in `column` with the series' previous non-null value, with no lookback limit."""
    short_df, long_df = _split_by_series_length(df, keys, order, "_position")
    last_value = last(column, ignorenulls=True)
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    result = short_df.withColumn(
        column, last_value.over(running_window.partitionBy(*keys).orderBy(*order))
    )
    if long_df is not None:
        sliced = long_df.withColumn(
            "_slice", expr(f"(_position - 1) div {_get_slice_size(df)}")
        )
        last_per_slice = sliced.groupBy(*keys, "_slice").agg(
            expr(
                f"max_by({column}, _position) FILTER (WHERE {column} IS NOT NULL) AS {column}"
            )
        )
        cross_slice_window = running_window.partitionBy(*keys).orderBy("_slice")
        carryover = last_per_slice.withColumn(
            column, last_value.over(cross_slice_window)
        ).withColumn("_slice", expr("_slice + 1"))
        # A carryover row has a null position, so it sorts first in the slice it seeds.
        slice_window = running_window.partitionBy(*keys, "_slice").orderBy("_position")
        with_carryover = _repartition_slices(
            sliced.unionByName(carryover, allowMissingColumns=True), keys
        )
        filled = with_carryover.withColumn(column, last_value.over(slice_window))
        result = result.unionByName(
            filled.filter("_position IS NOT NULL").drop("_slice")
        )
    return result.drop("_position")


def _get_slice_size(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SLICE_ROWS_CONF_KEY, str(DEFAULT_SLICE_ROWS)))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_slices(slices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distribute the slices across a fixed number of partitions.

    Sorted rows compress so well that adaptive query execution would otherwise coalesce the slices.
    """
    return slices.repartition(_get_shuffle_partitions(slices), *keys, "_slice")


def _split_by_series_length(
    df: DataFrame, keys: Sequence[str], order: SortOrder, position: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the numbered rows of the short series and of the long series (None if there are none)."""
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    )
    # Slicing is correct for a series of any length, so hash collisions with a long series are harmless.
    series_hash = f"xxhash64({', '.join(keys)})"
    series_sizes = (
        df.groupBy(expr(series_hash)).count().filter(f"count > {_get_slice_size(df)}")
    )
    longest_series = series_sizes.orderBy(desc("count")).take(
        LONG_SERIES_PER_TASK * _get_shuffle_partitions(df)
    )
    if not longest_series:
        return df.withColumn(position, row_number), None
    is_long = expr(
        f"{series_hash} IN ({', '.join(str(row[0]) for row in longest_series)})"
    )
    short_df = df.filter(~is_long).withColumn(position, row_number)
    return short_df, _number_rows_by_range_partition(
        df.filter(is_long), keys, order, position
    )


def _number_rows_by_range_partition(
    df: DataFrame, keys: Sequence[str], order: SortOrder, position: str
) -> DataFrame:
    """Number each row by its offset in its range partition plus its series' row count in earlier partitions."""
    # Range boundaries are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    # Null struct fields compare as equal, so joining on a struct of the keys is null-safe.
    partitioned = partitioned.withColumn("_series", struct(*keys))
    offsets = (
        partitioned.groupBy("_series", "_range")
        .agg(expr("count(*) AS size"), expr("max(_row) AS last_row"))
        .selectExpr(
            "_series",
            "_range",
            "sum(size) OVER (PARTITION BY _series ORDER BY _range) - last_row AS _offset",
        )
    )
    numbered = partitioned.join(materialize(offsets), ["_series", "_range"])
    return numbered.select(*df.columns, expr("_row + _offset").alias(position))
