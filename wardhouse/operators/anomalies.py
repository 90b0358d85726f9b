"""Volume and null-rate anomaly detection over the metrics history.

Each history row represents one run. Model names are upper-cased, and a model's runs are ordered by
`collected_at` and then `metric_id`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, collect_set, desc, expr, upper

from wardhouse.functions.times import hour_start
from wardhouse.operators.baseline import NULL_RULE, VOLUME_RULE, AnomalyRule
from wardhouse.operators.keyed import (
    get_latest_per_key,
    get_top_n_per_key,
    filter_not_null,
)
from wardhouse.operators.profile import per_column_nulls
from wardhouse.operators.series import apply_series_window
from wardhouse.session import materialize

MODEL_KEY = ["model_name"]
RUN_ORDER = ["collected_at", "metric_id"]


def normalize_model_names(history: DataFrame) -> DataFrame:
    """Upper-case model names so that each model maps to a single time series."""
    return history.withColumn("model_name", upper("model_name"))


def latest_runs(history: DataFrame) -> DataFrame:
    """Return the latest run of each model."""
    return get_latest_per_key(normalize_model_names(history), MODEL_KEY, RUN_ORDER)


def column_metrics(history: DataFrame) -> DataFrame:
    """Return one row per run and column, with its null count and null rate."""
    return per_column_nulls(normalize_model_names(history)).select(
        "metric_id",
        "column_name",
        "model_name",
        "collected_at",
        "null_count",
        "null_rate",
    )


def with_volume_scores(
    runs: DataFrame, series: WindowSpec, rule: AnomalyRule = VOLUME_RULE
) -> DataFrame:
    """Add the baseline, expected range, z-score and anomaly flag for `row_count`."""
    lower_bound, upper_bound = rule.expected_range("_volume")
    scores = {
        "baseline_sample_count": expr("_volume.size"),
        "rolling_mean": expr("_volume.mean"),
        "rolling_stddev": expr("_volume.stddev"),
        "expected_range_low": lower_bound,
        "expected_range_high": upper_bound,
        "z_score": rule.z_score("_volume"),
        "is_volume_anomaly": rule.is_anomaly("_volume"),
    }
    return (
        rule.with_baseline(runs, series, "row_count", "_volume")
        .withColumns(scores)
        .drop("_volume")
    )


def with_null_scores(
    runs: DataFrame, series: WindowSpec, rule: AnomalyRule = NULL_RULE
) -> DataFrame:
    """Add the baseline, z-score and anomaly flag for `max_null_rate`."""
    scores = {
        "baseline_sample_count": expr("_nulls.size"),
        "max_null_baseline_mean": expr("_nulls.mean"),
        "max_null_baseline_stddev": expr("_nulls.stddev"),
        "null_z_score": rule.z_score("_nulls"),
        "is_null_anomaly": rule.is_anomaly("_nulls"),
    }
    return (
        rule.with_baseline(runs, series, "max_null_rate", "_nulls")
        .withColumns(scores)
        .drop("_nulls")
    )


def add_anomaly_scores(
    runs: DataFrame,
    series: WindowSpec,
    volume_rule: AnomalyRule = VOLUME_RULE,
    null_rule: AnomalyRule = NULL_RULE,
) -> DataFrame:
    """Add the null-rate and volume scores. `baseline_sample_count` refers to the volume baseline."""
    return with_volume_scores(
        with_null_scores(runs, series, null_rule), series, volume_rule
    )


def score_volumes(
    history: DataFrame, rule: AnomalyRule = VOLUME_RULE, keep: Sequence[str] = ()
) -> DataFrame:
    """Score each run's row count against the model's previous runs, retaining the `keep` columns."""
    score_fn = partial(with_volume_scores, rule=rule)
    runs = normalize_model_names(history).select(
        *MODEL_KEY, *RUN_ORDER, "row_count", *keep
    )
    return apply_series_window(
        runs, MODEL_KEY, RUN_ORDER, score_fn, before=rule.window_runs
    )


def score_null_rates(history: DataFrame, rule: AnomalyRule = NULL_RULE) -> DataFrame:
    """Score each run's maximum null rate against the model's previous runs."""
    score_fn = partial(with_null_scores, rule=rule)
    runs = normalize_model_names(history).select(
        *MODEL_KEY, *RUN_ORDER, "max_null_column", "max_null_rate"
    )
    return apply_series_window(
        runs, MODEL_KEY, RUN_ORDER, score_fn, before=rule.window_runs
    )


def get_recent_runs(history: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` runs of each model, ranked by `age` (1 is the latest)."""
    return get_top_n_per_key(
        normalize_model_names(history),
        MODEL_KEY,
        [desc(c) for c in RUN_ORDER],
        limit,
        "age",
    )


def score_latest_runs(
    history: DataFrame,
    volume_rule: AnomalyRule = VOLUME_RULE,
    null_rule: AnomalyRule = NULL_RULE,
) -> DataFrame:
    """Return the latest run of each model with its volume and null-rate scores.

    Only the runs needed for the baseline windows are shuffled, regardless of the history's length.
    """
    recent_runs = get_recent_runs(
        history, max(volume_rule.window_runs, null_rule.window_runs) + 1
    )
    window_spec = Window.partitionBy(*MODEL_KEY).orderBy(*RUN_ORDER)
    return (
        add_anomaly_scores(recent_runs, window_spec, volume_rule, null_rule)
        .filter("age = 1")
        .drop("age")
    )


def detect_column_null_surges(
    history: DataFrame, rule: AnomalyRule = NULL_RULE
) -> DataFrame:
    """Return one row per run and column whose null rate surged relative to that column's baseline.

    A run's maximum null rate misses surges in the key column and surges masked by a column that is
    usually mostly null. `is_hidden` flags surges in columns other than `max_null_column`.
    """
    score_fn = partial(rule.with_baseline, value="null_rate", name="baseline")
    rates = per_column_nulls(normalize_model_names(history)).selectExpr(
        "metric_id",
        "column_name",
        "model_name",
        "collected_at",
        "null_rate",
        "NOT column_name <=> max_null_column AS is_hidden",
    )
    scored = apply_series_window(
        materialize(rates),
        [*MODEL_KEY, "column_name"],
        RUN_ORDER,
        score_fn,
        before=rule.window_runs,
    )
    # Most columns have no nulls and cannot surge, so filter them out first to skip computing their baselines.
    surges = scored.filter("null_rate > 0").filter(rule.is_anomaly("baseline"))
    return surges.select(
        *rates.drop("is_hidden").columns,
        expr("baseline.mean AS baseline_mean"),
        rule.z_score("baseline").alias("z_score"),
        "is_hidden",
    )


def score_hourly_volumes(
    events: DataFrame, group_col: str, time_col: str, rule: AnomalyRule = VOLUME_RULE
) -> DataFrame:
    """Count events per group and clock hour, and score each count against the group's previous hours.

    A group is zero-filled for hours in which only other groups have events. Events are aggregated
    first, so later steps scale with the number of hours rather than the number of events.
    """
    hourly_counts = materialize(
        filter_not_null(events, [group_col, time_col])
        .groupBy(group_col, hour_start(col(time_col)).alias("hour_start"))
        .agg(expr("count(*) AS row_count"))
    )
    zero_counts = (
        hourly_counts.select(group_col)
        .distinct()
        .withColumn("hours", hourly_counts.agg(collect_set("hour_start")).scalar())
        .selectExpr(group_col, "explode(hours) AS hour_start", "0L AS row_count")
    )
    zero_filled = hourly_counts.unionByName(zero_counts).groupBy(
        group_col, "hour_start"
    )
    window_spec = Window.partitionBy(group_col).orderBy("hour_start")
    return with_volume_scores(
        zero_filled.agg(expr("sum(row_count) AS row_count")), window_spec, rule
    )
