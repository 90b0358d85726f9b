"""Anomaly episodes: group consecutive anomalous runs into one event instead of one alert per run.

Only the first and last run of each episode are retained and then paired, so an episode of any
length needs at most two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col, expr, lag, lead, struct, when

from wardhouse.operators.anomalies import (
    MODEL_KEY,
    RUN_ORDER,
    normalize_model_names,
    add_anomaly_scores,
)
from wardhouse.operators.baseline import NULL_RULE, VOLUME_RULE, AnomalyRule
from wardhouse.operators.series import apply_series_window
from wardhouse.session import materialize


def find_anomaly_episodes(
    history: DataFrame,
    volume_rule: AnomalyRule = VOLUME_RULE,
    null_rule: AnomalyRule = NULL_RULE,
) -> DataFrame:
    """Return one row per sequence of a model's consecutive runs flagged with the same anomaly type."""

    def add_last_run(df: DataFrame, window: WindowSpec) -> DataFrame:
        run = struct("run_number", "collected_at", "next_run_at")
        return df.withColumn(
            "last_run", when(col("is_last"), run).otherwise(lead(run).over(window))
        )

    boundaries = materialize(_find_episode_boundaries(history, volume_rule, null_rule))
    paired = apply_series_window(
        boundaries, [*MODEL_KEY, "anomaly_type"], ["run_number"], add_last_run, after=1
    )
    return paired.filter("is_first").selectExpr(
        "anomaly_type",
        "metric_id AS first_metric_id",
        "model_name",
        "collected_at AS started_at",
        "last_run.collected_at AS last_seen_at",
        "last_run.run_number - run_number + 1 AS run_count",
        "last_run.next_run_at AS cleared_at",
    )


def _find_episode_boundaries(
    history: DataFrame, volume_rule: AnomalyRule, null_rule: AnomalyRule
) -> DataFrame:
    def add_adjacent_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        flags = expr(
            "map('volume_anomaly', is_volume_anomaly, 'null_surge', is_null_anomaly)"
        )
        flagged = add_anomaly_scores(df, window, volume_rule, null_rule).withColumn(
            "flags", flags
        )
        return flagged.withColumns(
            {
                "flags_before": lag("flags").over(window),
                "flags_after": lead("flags").over(window),
                "next_run_at": lead("collected_at").over(window),
            }
        )

    runs = normalize_model_names(history).select(
        *MODEL_KEY, *RUN_ORDER, "row_count", "max_null_rate"
    )
    # Look back one extra run, since the previous run's flag needs its own full baseline window.
    lookback = max(volume_rule.window_runs, null_rule.window_runs) + 1
    return (
        apply_series_window(
            runs,
            MODEL_KEY,
            RUN_ORDER,
            add_adjacent_flags,
            before=lookback,
            after=1,
            position="run_number",
        )
        .selectExpr("*", "explode(flags) AS (anomaly_type, is_flagged)")
        .filter("is_flagged")
        .selectExpr(
            *MODEL_KEY,
            *RUN_ORDER,
            "anomaly_type",
            "run_number",
            "next_run_at",
            "flags_before[anomaly_type] IS NOT TRUE AS is_first",
            "flags_after[anomaly_type] IS NOT TRUE AS is_last",
        )
        .filter("is_first OR is_last")
    )
