"""Train a classifier on logged incidents to detect faulty runs from their metrics.

The rule-based checks evaluate volume and null rate separately, using only z-scores. This model combines
both with the magnitude of the change, which distinguishes a real drop from noise in a low-variance series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col, exp, lag

from wardhouse.functions.times import hours_between
from wardhouse.learning.linear import LinearModel, fit_logistic
from wardhouse.operators.anomalies import (
    MODEL_KEY,
    RUN_ORDER,
    normalize_model_names,
    add_anomaly_scores,
)
from wardhouse.operators.backtest import faulty_runs, add_fault_label
from wardhouse.operators.baseline import NULL_RULE, VOLUME_RULE
from wardhouse.operators.series import apply_series_window


def _log_bucket_sql(value: str, max_bucket: int) -> str:
    """Return SQL that bins a non-negative value into log-scale buckets. Null maps to 0."""
    return f"least(rint(log2(1 + greatest({value}, 0))), {max_bucket})"


FEATURES = {
    "volume_flag": "is_volume_anomaly",
    "null_flag": "is_null_anomaly",
    "volume_z": _log_bucket_sql("abs(z_score)", 5),
    "null_z": _log_bucket_sql("null_z_score", 5),
    "volume_change": _log_bucket_sql(
        "20 * abs(row_count - rolling_mean) / greatest(rolling_mean, 1)", 4
    ),
    "null_rise": _log_bucket_sql("100 * (max_null_rate - max_null_baseline_mean)", 5),
    "short_history": f"baseline_sample_count < {VOLUME_RULE.min_runs}",
    "frequent_runs": "(hours_since_last_run < 12) IS TRUE",
}


def build_labelled_runs(history_df: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return every run with its `is_faulty` label and anomaly scores, computed without look-ahead."""

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        gap_hours = hours_between(lag("collected_at").over(window), col("collected_at"))
        return add_anomaly_scores(
            df.withColumn("hours_since_last_run", gap_hours), window
        )

    runs_df = normalize_model_names(history_df).select(
        *MODEL_KEY, *RUN_ORDER, "row_count", "max_null_rate"
    )
    lookback_runs = max(VOLUME_RULE.window_runs, NULL_RULE.window_runs)
    scored_df = apply_series_window(
        runs_df, MODEL_KEY, RUN_ORDER, add_features, before=lookback_runs
    )
    faults_df = incidents.filter("incident_type IN ('volume_anomaly', 'null_surge')")
    return add_fault_label(scored_df, faulty_runs(history_df, faults_df))


def train_fault_model(runs_df: DataFrame) -> LinearModel:
    """Fit a logistic regression on the output of `build_labelled_runs`."""
    return fit_logistic(runs_df, FEATURES, "is_faulty")


def with_fault_score(runs_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add `fault_score`, the predicted fault probability, to the output of `build_labelled_runs`."""
    return runs_df.withColumn("fault_score", 1 / (1 + exp(-model.margin())))
