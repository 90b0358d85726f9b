"""Schema registry snapshots and schema drift detection.

Column names and types are compared exactly, so a rename is reported as a drop plus an add. Changes
to column order or nullability never count as drift.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import expr, inline, lag, upper

from wardhouse.functions.times import timestamp_literal
from wardhouse.operators.keyed import get_latest_per_key, skew_join
from wardhouse.operators.series import forward_fill, apply_series_window
from wardhouse.session import materialize

SNAPSHOT_KEY = ["model_name", "snapshot_at"]


def explode_catalog_columns(catalog: DataFrame) -> DataFrame:
    """Return one row per column of each catalog model, with its ordinal position and full data type."""
    return catalog.selectExpr(
        "model_name", "key_column", "posexplode(column_list)"
    ).selectExpr(
        "model_name",
        "pos + 1 AS ordinal_position",
        "col.column_name",
        """coalesce(
            CASE
                WHEN upper(col.data_type) = 'NUMBER'
                    THEN concat('NUMBER(', col.numeric_precision, ',', col.numeric_scale, ')')
                WHEN upper(col.data_type) IN ('TEXT', 'VARCHAR')
                    THEN concat('VARCHAR(', col.max_length, ')')
            END,
            upper(col.data_type)) AS full_type""",
        "col.is_nullable",
        "col.column_name <=> key_column AS is_key",
    )


def exists_in_catalog(
    catalog: DataFrame, model_name: str, column_name: str | None = None
) -> bool:
    """Return whether the catalog lists the model with any column, or with `column_name` if given. Ignores case."""
    columns = explode_catalog_columns(
        catalog.filter(upper("model_name") == model_name.upper())
    )
    if column_name is not None:
        columns = columns.filter(upper("column_name") == column_name.upper())
    return not columns.isEmpty()


def new_snapshots(
    catalog: DataFrame, registry: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Build registry rows that snapshot the current catalog, with lower-cased model names.

    A snapshot becomes the baseline only if its model has none yet. Models without columns are skipped.
    """
    snapshots = catalog.filter("size(column_list) > 0").select(
        expr("lower(model_name) AS model_name"),
        timestamp_literal(snapshot_at).alias("snapshot_at"),
        expr("""transform(column_list, c -> struct(
            c.column_name AS column_name, c.data_type AS data_type, c.is_nullable AS is_nullable
        )) AS schema_snapshot"""),
    )
    models_with_baseline = registry.filter("is_baseline").selectExpr(
        "model_name", "true AS has_baseline"
    )
    return snapshots.join(
        models_with_baseline.distinct(), "model_name", "left"
    ).selectExpr(*snapshots.columns, "has_baseline IS NULL AS is_baseline")


def get_baseline_and_latest(registry: DataFrame) -> DataFrame:
    """Return each model's latest baseline and latest non-baseline snapshot, with their timestamps."""
    snapshot_filters = (("baseline", "is_baseline"), ("latest", "NOT is_baseline"))
    return registry.groupBy("model_name").agg(
        *[
            expr(agg_sql)
            for alias, condition in snapshot_filters
            for agg_sql in (
                f"max(snapshot_at) FILTER (WHERE {condition}) AS {alias}_at",
                f"max_by(schema_snapshot, snapshot_at) FILTER (WHERE {condition}) AS {alias}",
            )
        ]
    )


def schema_changes(before: str, after: str) -> Column:
    """Return an array of the differences between two snapshot columns, or null if either is null.

    Each element is a struct of `column_name`, `change_type`, `from_type`, `to_type` and `severity`.
    """
    old_types, new_types = (
        f"map_from_arrays({s}.column_name, {s}.data_type)" for s in (before, after)
    )
    return expr(
        f"""array_compact(map_values(map_zip_with({old_types}, {new_types}, (name, old, new) ->
        if(old <=> new, NULL, struct(
            name AS column_name,
            CASE
                WHEN new IS NULL THEN 'column_dropped'
                WHEN old IS NULL THEN 'column_added'
                ELSE 'type_changed'
            END AS change_type,
            nvl2(new, old, NULL) AS from_type,
            nvl2(old, new, NULL) AS to_type,
            nvl2(old, 'HIGH', 'LOW') AS severity)))))"""
    )


def schema_drift(registry: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per model and column that differs between the baseline and the latest snapshot.

    `keep` lists additional columns of `get_baseline_and_latest` to include.
    """
    return _explode_schema_changes(
        get_baseline_and_latest(registry), ["model_name", *keep], "baseline", "latest"
    )


def detect_likely_renames(registry: DataFrame) -> DataFrame:
    """Find dropped columns that were replaced by an added column of the same type and position.

    A column's position is anchored to the nearest preceding column present in both schemas, so other
    drops and adds don't shift it. When several columns share an anchor, a pair must be a mutual best
    match, ranked by name similarity and then by order. Schema drift reports a rename as a drop and an
    add, but a downstream alias is enough to fix it. `ordinal_position` refers to the new column.
    """
    pairs = get_baseline_and_latest(registry).filter("baseline != latest")
    dropped = _find_unmatched_columns(pairs, "baseline", "latest").toDF(
        "model_name", "after", "data_type", "old"
    )
    added = _find_unmatched_columns(pairs, "latest", "baseline").toDF(
        "model_name", "after", "data_type", "new"
    )
    name_distance = (
        "levenshtein(old.name, new.name) / greatest(length(old.name), length(new.name))"
    )
    order_by = f"ORDER BY least({name_distance}, 0.5), abs(old.offset - new.offset), old.offset, new.offset"
    ranks = [
        f"row_number() OVER (PARTITION BY model_name, {s}.name {order_by}) {s}_rank"
        for s in ("old", "new")
    ]
    return (
        dropped.join(added, ["model_name", "after", "data_type"])
        .selectExpr("*", *ranks)
        .filter("old_rank = 1 AND new_rank = 1")
        .selectExpr(
            "model_name",
            "new.ordinal_position",
            "old.name AS old_name",
            "new.name AS new_name",
            "data_type",
        )
    )


def _find_unmatched_columns(pairs: DataFrame, source: str, other: str) -> DataFrame:
    """Return the columns of the `source` snapshot that are missing from the `other` snapshot.

    Each has its anchor `after` (the nearest preceding shared column, as an array of zero or one
    names) and its `offset` from that anchor.
    """
    names = pairs.selectExpr(
        "model_name",
        source,
        f"{source}.column_name AS names",
        f"{other}.column_name AS others",
    )
    unmatched = names.selectExpr("*", f"posexplode({source})").filter(
        "NOT array_contains(others, col.column_name)"
    )
    anchored = unmatched.selectExpr(
        "*",
        "slice(reverse(array_intersect(slice(names, 1, pos), others)), 1, 1) AS after",
    )
    offset = "pos - coalesce(array_position(names, get(after, 0)), 0)"
    column_struct = (
        f"(col.column_name AS name, pos + 1 AS ordinal_position, {offset} AS offset)"
    )
    return anchored.selectExpr("model_name", "after", "col.data_type", column_struct)


def deduplicate_snapshots(registry: DataFrame) -> DataFrame:
    """Deduplicate the registry by model and snapshot time, preferring baseline rows."""
    return get_latest_per_key(registry, SNAPSHOT_KEY, ["is_baseline"])


def build_change_timeline(registry: DataFrame) -> DataFrame:
    """Return one row per snapshot and column that differs from the model's previous snapshot."""

    def with_previous_snapshot(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "previous_snapshot_at": lag("snapshot_at").over(window_spec),
                "previous": lag("schema_snapshot").over(window_spec),
            }
        )

    snapshots = materialize(deduplicate_snapshots(registry))
    pairs = apply_series_window(
        snapshots, ["model_name"], ["snapshot_at"], with_previous_snapshot, before=1
    )
    keep = [*SNAPSHOT_KEY, "previous_snapshot_at"]
    return _explode_schema_changes(pairs, keep, "previous", "schema_snapshot")


def build_drift_alerts(snapshots: DataFrame) -> DataFrame:
    """Build one alert per snapshot that differs from its model's most recent preceding baseline.

    `snapshots` must already be deduplicated.
    """
    with_baseline_at = snapshots.selectExpr(
        "*", "if(is_baseline, snapshot_at, NULL) AS baseline_at"
    )
    filled = forward_fill(
        with_baseline_at, ["model_name"], ["snapshot_at"], "baseline_at"
    )
    baselines = snapshots.filter("is_baseline").selectExpr(
        "model_name", "snapshot_at AS baseline_at", "schema_snapshot AS baseline"
    )
    change_types = {
        "dropped": "column_dropped",
        "retyped": "type_changed",
        "added": "column_added",
    }
    return (
        skew_join(
            filled.filter("NOT is_baseline"), baselines, ["model_name", "baseline_at"]
        )
        .filter("baseline != schema_snapshot")
        .withColumn("changes", schema_changes("baseline", "schema_snapshot"))
        .filter("size(changes) > 0")
        .selectExpr(
            *SNAPSHOT_KEY,
            "baseline_at",
            *[
                f"size(filter(changes, c -> c.change_type = '{change_type}')) AS {prefix}_columns"
                for prefix, change_type in change_types.items()
            ],
            "if(array_contains(changes.severity, 'HIGH'), 'HIGH', 'LOW') AS severity",
        )
    )


def summarize_daily_activity(registry: DataFrame) -> DataFrame:
    """Count snapshots, baselines and distinct models per day. Duplicate rows are counted once."""
    snapshots = registry.select(*SNAPSHOT_KEY, "is_baseline").distinct()
    return snapshots.groupBy(expr("date(snapshot_at) AS snapshot_date")).agg(
        expr("count(*) AS snapshot_count"),
        expr("count_if(is_baseline) AS baseline_count"),
        expr("count(DISTINCT model_name) AS model_count"),
    )


def _explode_schema_changes(
    pairs: DataFrame, keep: Sequence[str], before: str, after: str
) -> DataFrame:
    # Build the array in a separate projection: Spark 4.1 prunes the wrong column when a generator
    # reads several fields of one nested column.
    changed = pairs.filter(f"{before} != {after}").select(
        *keep, schema_changes(before, after).alias("changes")
    )
    return changed.select(*keep, inline("changes"))
