"""Upserts on a single or composite key.

A key containing a null never matches, so such rows are always inserted. No rows are deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    expr,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from wardhouse.operators.checks import find_duplicate_values
from wardhouse.operators.keyed import (
    any_null_sql,
    get_latest_per_key,
    skew_join,
    semi_join,
    anti_join,
    filter_not_null,
)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], row_id: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the greatest `order` per key, plus every row with a null in its key.

    This is equivalent to upserting the rows one at a time. If some columns uniquely identify each
    row, pass them as `row_id` to avoid a second scan for the rows with null keys.
    """
    if row_id:
        null_key_group = when(expr(any_null_sql(keys)), concat_ws("/", *row_id))
        return get_latest_per_key(df, [*keys, null_key_group], order)
    return get_latest_per_key(filter_not_null(df, keys), keys, order).unionByName(
        df.filter(any_null_sql(keys))
    )


def deduplicate_with_audit(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    audit: Sequence[str],
    batch_column: str | None = None,
) -> DataFrame:
    """Deduplicate like `deduplicate_by_key`, but keep the `audit` values from each key's first load.

    The first audit column is the load time. If `batch_column` is given, a `batches` column lists its
    distinct values for each key.
    """
    if not audit and not batch_column:
        return deduplicate_by_key(df, keys, order)
    update_columns = [name for name in df.columns if name not in {*keys, *audit}]
    aggregates = [max_by(struct(*update_columns), struct(*order)).alias("_newest")]
    aggregates += [min_by(name, audit[0]).alias(name) for name in audit]
    null_key_df = df.filter(any_null_sql(keys))
    if batch_column:
        aggregates.append(collect_set(batch_column).alias("batches"))
        null_key_df = null_key_df.withColumn("batches", array(batch_column))
    deduplicated = filter_not_null(df, keys).groupBy(*keys).agg(*aggregates)
    return deduplicated.select(
        [f"_newest.{c}" if c in update_columns else c for c in null_key_df.columns]
    ).unionByName(null_key_df)


def compute_upsert_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    audit: Sequence[str] = (),
    batch_column: str | None = None,
) -> DataFrame:
    """Return the rows that merging `source` into `target` would write, each with its `merge_action`.

    Matched rows are `updated`: they take the source's values, including nulls, but keep their `audit`
    columns. Unmatched rows are `inserted`. Duplicate source keys resolve to the greatest `order`, or
    raise ValueError if no `order` is given. See `deduplicate_with_audit` for `batch_column`.

    The target is scanned once, and only for its key and audit columns. If the source's keys are
    few enough to broadcast, only the target's matching keys are shuffled.
    """
    if not order and not find_duplicate_values(source, keys).isEmpty():
        raise ValueError(
            f"The source repeats a value of {list(keys)}; give an order to pick one"
        )
    deduplicated = (
        deduplicate_with_audit(source, keys, order or keys, audit, batch_column)
        if order or batch_column
        else source
    )
    existing = semi_join(
        target.select(*keys, struct(*audit).alias("_stored")), source, keys
    )
    is_new = isnull("_stored")
    audit_exprs = {
        name: when(is_new, col(name)).otherwise(col("_stored")[name]) for name in audit
    }
    action = when(is_new, "inserted").otherwise("updated")
    return (
        skew_join(deduplicated, existing, keys, "left")
        .withColumns({**audit_exprs, "merge_action": action})
        .drop("_stored")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    audit: Sequence[str] = (),
) -> DataFrame:
    """Return `target` after the merge: the rows from `compute_upsert_changes`, plus the rest as `untouched`."""
    changes = compute_upsert_changes(target, source, keys, order, audit).select(
        *target.columns, "merge_action"
    )
    return (
        anti_join(target, source, keys)
        .selectExpr("*", "'untouched' AS merge_action")
        .unionByName(changes)
    )


def count_upsert_actions(
    changes: DataFrame, source: DataFrame, batch_column: str
) -> DataFrame:
    """Count the actions per batch in `compute_upsert_changes` output, as if batches were merged sequentially.

    Returns one row per value of `batch_column` in `source`, with `extracted_rows`, `inserted_rows`,
    `updated_rows` and `superseded_rows`. Every match counts as an update, even if no value changed.
    """
    batch_actions = changes.selectExpr(
        "explode(batches) AS batch",
        "if(merge_action = 'inserted', array_min(batches), NULL) AS inserted_by",
    ).selectExpr("batch", "batch <=> inserted_by AS is_insert")
    return (
        batch_actions.unionByName(
            source.select(col(batch_column).alias("batch")), allowMissingColumns=True
        )
        .groupBy(col("batch").alias(batch_column))
        .agg(
            expr("count_if(is_insert IS NULL) AS extracted_rows"),
            expr("count_if(is_insert) AS inserted_rows"),
            expr("count_if(NOT is_insert) AS updated_rows"),
        )
        .filter("extracted_rows > 0")
        .selectExpr(
            "*", "extracted_rows - inserted_rows - updated_rows AS superseded_rows"
        )
    )
