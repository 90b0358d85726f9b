"""Backtesting of anomaly rules on the metrics history, using logged incidents as ground truth."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import lag

from wardhouse.operators.anomalies import MODEL_KEY, RUN_ORDER, normalize_model_names
from wardhouse.operators.baseline import VOLUME_RULE
from wardhouse.operators.series import apply_series_window
from wardhouse.session import materialize


def faulty_runs(
    history: DataFrame, incidents: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Return the `metric_id` of each model's first run after an incident began, if within `within_hours`.

    Incidents and runs are unioned into one timeline instead of being joined. A run is faulty
    if and only if the preceding event is an incident whose deadline has not passed.
    """

    def with_deadline(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return df.withColumn("deadline", lag("deadline").over(window_spec))

    incident_events = incidents.selectExpr(
        "upper(affected_model) AS model_name",
        "injected_at AS collected_at",
        "incident_id AS metric_id",
        "false AS is_run",
        f"injected_at + INTERVAL {within_hours} HOURS AS deadline",
    )
    run_events = normalize_model_names(history).selectExpr(
        *MODEL_KEY, *RUN_ORDER, "true AS is_run"
    )
    events = run_events.unionByName(incident_events, allowMissingColumns=True)
    timeline = apply_series_window(
        events,
        MODEL_KEY,
        ["collected_at", "is_run", "metric_id"],
        with_deadline,
        before=1,
    )
    return timeline.filter("is_run AND collected_at <= deadline").select("metric_id")


def add_fault_label(runs: DataFrame, faulty_run_ids: DataFrame) -> DataFrame:
    """Add `is_faulty`, which is true for runs in `faulty_run_ids` (the output of `faulty_runs`)."""
    labels = materialize(faulty_run_ids).selectExpr("metric_id", "true AS is_faulty")
    return runs.join(labels, "metric_id", "left").fillna({"is_faulty": False})


def backtest_volume_rule(
    history: DataFrame,
    incidents: DataFrame,
    window_sizes: Sequence[int],
    thresholds: Sequence[float],
) -> DataFrame:
    """Compute the volume rule's alarm count, precision and recall for each window size and threshold.

    Logged volume incidents are the ground truth. All combinations are evaluated in one pass over the history.
    """

    def with_baselines(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        for size in window_sizes:
            df = replace(VOLUME_RULE, window_runs=size).with_baseline(
                df, window_spec, "row_count", f"last_{size}"
            )
        return df

    runs = normalize_model_names(history).select(*MODEL_KEY, *RUN_ORDER, "row_count")
    scored = apply_series_window(
        runs, MODEL_KEY, RUN_ORDER, with_baselines, before=max(window_sizes)
    )
    faulty_run_ids = faulty_runs(
        history, incidents.filter("incident_type = 'volume_anomaly'")
    )
    rules = [
        replace(VOLUME_RULE, window_runs=w, threshold=t)
        for w in window_sizes
        for t in thresholds
    ]
    alarms = {
        f"alarm_{i}": rule.is_anomaly(f"last_{rule.window_runs}")
        for i, rule in enumerate(rules)
    }
    metrics_sql = ", ".join(
        f"""struct(
            {rule.window_runs} AS window_runs, {rule.threshold} AS z_threshold,
            count_if({alarm}) AS alarms, count_if(is_faulty) AS faulty_runs,
            count_if({alarm} AND is_faulty) AS true_alarms)"""
        for alarm, rule in zip(alarms, rules)
    )
    return (
        add_fault_label(scored.withColumns(alarms), faulty_run_ids)
        .selectExpr(f"inline(array({metrics_sql}))")
        .selectExpr(
            "*",
            "try_divide(true_alarms, alarms) AS alarm_precision",
            "try_divide(true_alarms, faulty_runs) AS fault_recall",
        )
    )
