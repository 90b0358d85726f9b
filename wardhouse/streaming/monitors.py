"""Streaming monitors for measurements, schema snapshots and incident requests.

Micro-batches must arrive in event-time order. Batch boundaries and the row order within a
batch do not affect the results. Each stream applies the same operator as its batch job to the new
rows plus a small amount of per-model state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct
from pyspark.sql.streaming import StreamingQuery

from wardhouse.jobs.incidents import apply_requests
from wardhouse.jobs.store import Store
from wardhouse.operators.anomalies import (
    MODEL_KEY,
    RUN_ORDER,
    normalize_model_names,
    get_recent_runs,
    score_volumes,
)
from wardhouse.operators.baseline import VOLUME_RULE, AnomalyRule
from wardhouse.operators.drift import deduplicate_snapshots, build_drift_alerts
from wardhouse.operators.freshness import find_activity_gaps
from wardhouse.operators.keyed import get_latest_per_key, skew_join, semi_join
from wardhouse.session import materialize
from wardhouse.sources.schemas import SCHEMA_REGISTRY_SCHEMA
from wardhouse.sources.tables import StoredTable
from wardhouse.streaming.batches import start

INACTIVITY_THRESHOLD_HOURS = 48

VOLUME_ALERTS_SCHEMA = """
    metric_id string, model_name string, collected_at timestamp_ntz, row_count bigint,
    rolling_mean double, z_score double"""
RECENT_RUNS_SCHEMA = """
    model_name string,
    runs array<struct<collected_at timestamp_ntz, metric_id string, row_count bigint>>"""
DRIFT_ALERTS_SCHEMA = """
    model_name string, snapshot_at timestamp_ntz, baseline_at timestamp_ntz,
    dropped_columns int, retyped_columns int, added_columns int, severity string"""
LAST_SEEN_SCHEMA = "model_name string, last_seen_at timestamp_ntz"
INACTIVITY_GAPS_SCHEMA = (
    f"{LAST_SEEN_SCHEMA}, resumed_at timestamp_ntz, silent_hours double"
)


def volume_alerts_table(store: Store) -> StoredTable:
    return store.table("streams/volume_alerts/alerts", VOLUME_ALERTS_SCHEMA)


def start_volume_alerts(
    store: Store,
    measurements: DataFrame,
    every: str | None = None,
    rule: AnomalyRule = VOLUME_RULE,
) -> StreamingQuery:
    """Append an alert for each anomalous row count. The state is each model's most recent runs."""
    alerts_table = volume_alerts_table(store)
    baselines_table = store.table(
        "streams/volume_alerts/baselines", RECENT_RUNS_SCHEMA, keys=MODEL_KEY
    )
    run_columns = [*RUN_ORDER, "row_count"]

    def detect_volume_anomalies(batch_df: DataFrame, label: str) -> None:
        new_df = normalize_model_names(batch_df).selectExpr(
            *MODEL_KEY, *run_columns, "true AS is_new"
        )
        state_df = semi_join(baselines_table.read(), new_df, MODEL_KEY)
        runs_df = state_df.selectExpr(
            *MODEL_KEY, "inline(runs)", "false AS is_new"
        ).unionByName(new_df)
        anomalies_df = score_volumes(runs_df, rule, keep=["is_new"]).filter(
            "is_new AND is_volume_anomaly"
        )
        alerts_table.append(
            anomalies_df.select(*MODEL_KEY, *run_columns, "rolling_mean", "z_score"),
            label,
        )
        recent_runs_by_model = get_recent_runs(runs_df, rule.window_runs).groupBy(
            MODEL_KEY
        )
        baselines_table.update(
            recent_runs_by_model.agg(collect_list(struct(run_columns)).alias("runs")),
            label,
        )

    return start(store, "volume_alerts", measurements, detect_volume_anomalies, every)


def drift_alerts_table(store: Store) -> StoredTable:
    return store.table("streams/schema_drift/alerts", DRIFT_ALERTS_SCHEMA)


def get_late_snapshots_table(store: Store) -> StoredTable:
    """Return the table of snapshots that were skipped because a newer one for the same model arrived first."""
    return store.table(
        "streams/schema_drift/late",
        f"{SCHEMA_REGISTRY_SCHEMA}, checked_through timestamp_ntz",
    )


def start_drift_alerts(
    store: Store, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each snapshot that differs from its model's baseline.

    The state is each model's latest baseline and latest non-baseline snapshot. A duplicate of the newer
    of the two is dropped. Older rows, whether late or duplicated, go to `get_late_snapshots_table` instead.
    """
    alerts_table = drift_alerts_table(store)
    late_table = get_late_snapshots_table(store)
    state_keys = [*MODEL_KEY, "is_baseline"]
    state_table = store.table(
        "streams/schema_drift/newest", SCHEMA_REGISTRY_SCHEMA, keys=state_keys
    )

    def detect_schema_drift(batch_df: DataFrame, label: str) -> None:
        state_df = semi_join(state_table.read(), batch_df, MODEL_KEY)
        high_watermarks_df = state_df.groupBy(MODEL_KEY).agg(
            expr("max(snapshot_at) AS checked_through")
        )
        incoming_df = skew_join(batch_df, high_watermarks_df, MODEL_KEY, "left")
        late_table.append(incoming_df.filter("snapshot_at < checked_through"), label)
        new_df = incoming_df.filter("(snapshot_at <= checked_through) IS NOT TRUE")
        current_df = materialize(
            state_df.filter("is_baseline").unionByName(
                deduplicate_snapshots(new_df.select(state_df.columns))
            )
        )
        alerts_table.append(build_drift_alerts(current_df), label)
        state_table.update(
            get_latest_per_key(current_df, state_keys, ["snapshot_at"]), label
        )

    return start(store, "schema_drift", snapshots, detect_schema_drift, every)


def silences_table(store: Store) -> StoredTable:
    return store.table(
        "streams/silent_models/silences",
        INACTIVITY_GAPS_SCHEMA,
        keys=[*MODEL_KEY, "last_seen_at"],
    )


def start_silence_alerts(
    store: Store,
    measurements: DataFrame,
    every: str | None = None,
    hours: float = INACTIVITY_THRESHOLD_HOURS,
) -> StreamingQuery:
    """Record each inactivity gap as soon as it exceeds `hours`, and close it when activity resumes.

    Event time advances with the latest measurement of any model. The state is each model's last-seen time.
    """
    gaps_table = silences_table(store)
    last_seen_table = store.table(
        "streams/silent_models/last_seen", LAST_SEEN_SCHEMA, keys=MODEL_KEY
    )

    def detect_inactivity(batch_df: DataFrame, label: str) -> None:
        new_df = normalize_model_names(batch_df).selectExpr(
            *MODEL_KEY, "collected_at AS last_seen_at"
        )
        gaps_table.update(
            find_activity_gaps(last_seen_table.read().unionByName(new_df), hours), label
        )
        last_seen_table.update(
            new_df.groupBy(MODEL_KEY).agg(expr("max(last_seen_at) AS last_seen_at")),
            label,
        )

    return start(store, "silent_models", measurements, detect_inactivity, every)


def start_incident_requests(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply requests to `store.incidents`, and record each request and its outcome in `store.requests`."""

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        apply_requests(store, batch_df, label)

    return start(store, "incident_requests", requests, apply_batch, every)
