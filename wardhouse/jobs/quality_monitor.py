"""Profile the models, score their metrics against history, and raise incidents for anomalies."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, upper

from wardhouse.functions.text import deterministic_id
from wardhouse.functions.times import timestamp_literal
from wardhouse.jobs.incidents import raise_incidents
from wardhouse.jobs.store import Store, make_run_label
from wardhouse.operators.anomalies import column_metrics, score_latest_runs
from wardhouse.operators.baseline import NULL_RULE, VOLUME_RULE, AnomalyRule
from wardhouse.operators.checks import Tables
from wardhouse.operators.detections import build_quality_detections
from wardhouse.operators.profile import measure_tables
from wardhouse.session import materialize


def monitor_quality(
    store: Store,
    models: Tables,
    run_at: datetime,
    key_columns: Mapping[str, str] | None = None,
    volume_rule: AnomalyRule = VOLUME_RULE,
    null_rule: AnomalyRule = NULL_RULE,
) -> DataFrame:
    """Store and return one scored metric row per model, and store its per-column null rates.

    A model's key defaults to its first column unless overridden in `key_columns`. Model and column
    names are stored in upper case. A retry with the same `run_at` adds no rows and no incidents.
    """
    label = make_run_label("quality", run_at)
    if not store.quality_metrics.has(label):
        scored = materialize(
            score_models(store, models, run_at, key_columns, volume_rule, null_rule)
        )
        links = raise_incidents(
            store, build_quality_detections(scored, volume_rule, null_rule), label
        )
        incident_ids = links.groupBy("model_name").agg(
            expr(
                "max(if(incident_type = 'volume_anomaly', incident_id, NULL)) AS volume_incident_id"
            ),
            expr(
                "max(if(incident_type = 'null_surge', incident_id, NULL)) AS null_incident_id"
            ),
        )
        store.quality_metrics.append(
            scored.join(incident_ids, "model_name", "left"), label
        )
    metrics = store.quality_metrics.batch(label)
    append_column_metrics(store, metrics, label)
    return metrics


def score_models(
    store: Store,
    models: Tables,
    run_at: datetime,
    key_columns: Mapping[str, str] | None = None,
    volume_rule: AnomalyRule = VOLUME_RULE,
    null_rule: AnomalyRule = NULL_RULE,
) -> DataFrame:
    """Return the metric rows that `monitor_quality` would store, without writing them or raising incidents."""
    return score_latest_runs(
        _history_with_new_run(store, models, run_at, key_columns or {}),
        volume_rule,
        null_rule,
    )


def append_column_metrics(store: Store, metrics: DataFrame, label: str) -> None:
    """Append a null count and rate per run and column, unless this batch is already stored."""
    store.column_metrics.append(column_metrics(metrics), label)


def _history_with_new_run(
    store: Store, models: Tables, run_at: datetime, key_columns: Mapping[str, str]
) -> DataFrame:
    tables = {
        name.upper(): df.toDF(*map(str.upper, df.columns))
        for name, df in models.items()
    }
    keys = {name.upper(): column for name, column in key_columns.items()}
    run_ts = timestamp_literal(run_at)
    current_metrics = measure_tables(tables, keys).withColumns(
        {
            "collected_at": run_ts,
            "metric_id": deterministic_id("", 32, "model_name", run_ts),
        }
    )
    history = store.quality_metrics.read().filter(
        (col("collected_at") < run_ts) & upper("model_name").isin(*tables)
    )
    baseline = history.select(
        "metric_id", "model_name", "collected_at", "row_count", "max_null_rate"
    )
    return current_metrics.unionByName(baseline, allowMissingColumns=True)
