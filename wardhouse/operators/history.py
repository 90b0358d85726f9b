"""SCD Type 2 history: one row per version of a key, valid from `valid_from` until `valid_to`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, expr, lag, last, lead, struct

from wardhouse.operators.keyed import get_latest_per_key, skew_join, filter_not_null


def compute_scd2_changes(
    snapshots: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    order: Sequence[str] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the new versions found in `snapshots`, and the versions in `history` that they close.

    Each input row is a source record as of its `valid_from`; a batch may hold any number of
    snapshots. Among rows with the same key and timestamp, the one with the highest `order` is
    kept, and the `order` columns are dropped. A version opens when a key first appears and
    whenever any of `tracked_columns` changes, using null-safe equality. Null keys are dropped.
    A key missing from later snapshots stays open. Rows no newer than the open version are
    ignored, so replays are idempotent. All other snapshots must be newer than every snapshot
    already applied to `history`; `update_scd2_history` ensures this.

    Rows are deduplicated by key and timestamp on the map side, so each key's window partition
    holds at most one row per snapshot.
    """
    non_null_rows = filter_not_null(snapshots, [key])
    deduplicated = get_latest_per_key(
        non_null_rows, [key, "valid_from"], order or tracked_columns
    ).drop(*order)
    columns = [name for name in deduplicated.columns if name != "valid_from"] + [
        "valid_from"
    ]
    key_window = Window.partitionBy(key).orderBy("valid_from")
    candidates = deduplicated.select(*columns, expr("false AS _stored"))
    if history is not None:
        open_versions = history.filter("valid_to IS NULL").select(
            *columns, expr("true AS _stored")
        )
        open_since = expr("max(if(_stored, valid_from, NULL))").over(
            Window.partitionBy(key)
        )
        candidates = candidates.unionByName(open_versions).withColumn(
            "_open_since", open_since
        )
        candidates = candidates.filter(
            "_stored OR _open_since IS NULL OR valid_from > _open_since"
        )
    tracked_values = struct(*tracked_columns)
    return (
        candidates.withColumn(
            "_same", equal_null(tracked_values, lag(tracked_values).over(key_window))
        )
        .filter("NOT _same")
        .withColumn("valid_to", lead("valid_from").over(key_window))
        .filter("NOT _stored OR valid_to IS NOT NULL")
        .select(*columns, "valid_to")
    )


def join_version_as_of(
    df: DataFrame, history: DataFrame, key: str, as_of: Column
) -> DataFrame:
    """Join each row to the version of its key that was valid at `as_of` (a point-in-time join).

    The added columns are null if no version was valid. The distinct keys and timestamps are
    unioned with the versions and windowed by key, which avoids comparing each row with every
    version of its key. `as_of` should have the granularity of the snapshots, such as a day, so
    that the size of each window partition is bounded by the date range.
    """
    timestamped = df.withColumn("_at", as_of)
    lookup_keys = filter_not_null(timestamped, [key]).select(key, "_at").distinct()
    version = struct(*history.drop(key).columns).alias("_opened")
    version_starts = history.select(key, expr("valid_from AS _at"), version)
    key_window = Window.partitionBy(key).orderBy("_at")
    valid_versions = (
        version_starts.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_version", last("_opened", ignorenulls=True).over(key_window))
        .filter("_opened IS NULL AND (_version.valid_to <= _at) IS NOT TRUE")
        .select(key, "_at", "_version.*")
    )
    return skew_join(timestamped, valid_versions, [key, "_at"], "left").drop("_at")


def find_deleted_keys(snapshots: DataFrame, key: str, version_column: str) -> DataFrame:
    """Return the keys present in earlier full snapshots of a table but missing from the latest.

    Upserts and SCD2 histories never delete rows, so these keys still appear current downstream.
    """
    seen_ranges = snapshots.groupBy(key).agg(
        expr(f"min({version_column}) AS first_seen"),
        expr(f"max({version_column}) AS last_seen"),
    )
    latest_version = snapshots.agg(F.max(version_column)).scalar()
    return filter_not_null(seen_ranges, [key]).filter(col("last_seen") < latest_version)
