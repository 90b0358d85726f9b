"""Mix sources to target weights by upsampling or downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardhouse.llm.text import row_key, word_count
from wardhouse.operators.keyed import get_unique_column_name, skew_join
from wardhouse.operators.series import add_row_numbers
from wardhouse.session import materialize, materialize_with_metric

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample `documents`, repeating or dropping each unchanged row according to its source's sampling rate.

    Sizes are measured in words; see `compute_sampling_rates` and `with_copy_counts` for the rates. Null or
    empty texts have size 0 and are sampled like any other. Duplicate rows each count towards the size and
    get the same number of copies. Null is treated as a separate source. Empty input returns no rows.
    """
    sizes_df = documents.select("source", word_count().alias("size"))
    rates_df = compute_sampling_rates(
        sizes_df, weights, budget=budget, max_repeats=max_repeats
    )
    rows_df = documents.select(
        "source", draw(seed).alias("draw"), struct("*").alias("row")
    )
    resampled_df = with_copy_counts(rows_df, rates_df).select(
        "row", explode(array_repeat(lit(0), col("copies")))
    )
    return resampled_df.select("row.*")


def compute_sampling_rates(
    sizes_df: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: float = 3,
) -> DataFrame:
    """Compute `source_size`, `target` and `rate` for each source from rows of `source` and `size`.

    `budget` times the total size is allocated to the sources by weight. `weights` is either a mapping, in
    which unlisted sources get 0, or a sequence that is cycled over the sources in code-point order. Each
    target is capped at `max_repeats` times its source's size, and the excess is redistributed by weight.

    Null is treated as a regular source and sorts last. A source without words has target and rate 0.
    """
    totals_df = materialize(
        sizes_df.groupBy("source").agg(
            coalesce(F.sum("size"), lit(0)).alias("source_size")
        )
    )
    sources_df, total_size = materialize_with_metric(
        _with_weight(totals_df, weights), F.sum("source_size")
    )
    max_size = col("source_size") * float(max_repeats)
    target = least(
        max_size,
        col("weight")
        * _solve_size_per_weight(sources_df, max_size, budget * (total_size or 0)),
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources_df.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def draw(seed: int = 0) -> Column:
    """Return a uniform value in [0, 1) hashed from the seed, id and text, so reruns and duplicate rows agree."""
    return shiftrightunsigned(xxhash64(row_key(), lit(seed)), 11) / float(2**53)


def with_copy_counts(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Join `rates_df` to rows that have `source` and `draw` columns, and add a `copies` column.

    `copies` is the integer part of the rate, plus one if the row's draw is below the fractional part.
    """
    join_key = get_unique_column_name("source", df)
    # Null struct fields compare as equal, so wrapping the key in a struct makes the join null-safe.
    keyed_rates_df = rates_df.withColumn(join_key, struct("source")).drop("source")
    keyed_df = df.drop(*keyed_rates_df.columns).withColumn(join_key, struct("source"))
    copies = floor("rate").cast("int") + (
        col("draw") < col("rate") - floor("rate")
    ).cast("int")
    return (
        skew_join(keyed_df, keyed_rates_df, [join_key])
        .drop(join_key)
        .withColumn("copies", copies)
    )


def _with_weight(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not any(values) or min(values) < 0:
        raise ValueError("Weights can't be negative, and one must be positive.")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked_df = add_row_numbers(
        sources_df.withColumn("corpus", lit(0)),
        ["corpus"],
        [asc_nulls_last("source")],
        "rank",
    )
    weight_array = lit([float(weight) for weight in values])
    return ranked_df.select(
        *sources_df.columns,
        weight_array[(col("rank") - 1) % len(values)].alias("weight"),
    )


def _solve_size_per_weight(
    sources_df: DataFrame, max_size: Column, budget: float
) -> float:
    """Solve for the size per unit of weight by water-filling, redistributing the excess of capped sources."""
    level = 0.0
    while True:
        is_capped = max_size <= col("weight") * level
        capped_size, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, max_size)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level
