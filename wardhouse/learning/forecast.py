"""Forecast row counts from each model's level, trend and weekly seasonality.

The forecast is log(1 + rows) = level + growth * day + weekday offset. Each component is a median, so
it is robust to drops and spikes. The level uses only the most recent days, so it adapts to a lasting
level shift. Runs are first aggregated to one value per day, so window partition sizes are bounded by
the number of days, regardless of how often metrics are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardhouse.operators.anomalies import (
    MODEL_KEY,
    normalize_model_names,
    get_recent_runs,
)
from wardhouse.operators.baseline import VOLUME_RULE
from wardhouse.operators.keyed import skew_join

MIN_TRAINING_RUNS = 14
LEVEL_WINDOW_DAYS = 11

DAY = "unix_date(date(collected_at))"


def fit_trends(history_df: DataFrame, min_runs: int = MIN_TRAINING_RUNS) -> DataFrame:
    """Return `level`, `growth`, weekday `offsets` and `baseline_rows` for each model with enough runs.

    `baseline_rows` is the rolling mean that the volume rule would use, included for comparison.
    """
    daily_df = (
        normalize_model_names(history_df)
        .groupBy(*MODEL_KEY, expr(f"{DAY} AS day"))
        .agg(
            expr("count(*) AS runs"),
            expr("log1p(avg(CAST(row_count AS decimal(20)))) AS y"),
        )
        .selectExpr("*", "sum(runs) OVER (PARTITION BY model_name) AS all_runs")
        .filter(f"all_runs >= {min_runs}")
    )
    by_model = "PARTITION BY model_name"
    by_weekday = f"{by_model}, weekday"
    trends_df = (
        daily_df.selectExpr(
            "*", f"row_number() OVER ({by_model} ORDER BY day DESC) AS age"
        )
        .selectExpr(
            "*", "pmod(day, 7) AS weekday", f"max(day) OVER ({by_model}) AS last_day"
        )
        # Difference against the previous same weekday to remove weekly seasonality from the slope.
        .selectExpr("*", f"lag((day, y)) OVER ({by_weekday} ORDER BY day) AS earlier")
        .selectExpr("*", "(y - earlier.y) / (day - earlier.day) AS slope")
        .selectExpr("*", f"coalesce(median(slope) OVER ({by_model}), 0) AS growth")
        .selectExpr("*", "y - growth * (day - last_day) AS flat")
        .selectExpr(
            "*", f"flat - median(flat) OVER ({by_model}, (age - 1) div 7) AS off_week"
        )
        .selectExpr("*", f"median(off_week) OVER ({by_weekday}) AS offset")
        .groupBy(*MODEL_KEY, "last_day", "growth")
        .agg(
            expr(
                f"median(flat - offset) FILTER (WHERE age <= {LEVEL_WINDOW_DAYS}) AS level"
            ),
            expr("map_from_entries(collect_set((weekday, offset))) AS offsets"),
        )
    )
    recent_runs_by_model = get_recent_runs(history_df, VOLUME_RULE.window_runs).groupBy(
        MODEL_KEY
    )
    return trends_df.join(
        recent_runs_by_model.agg(expr("avg(row_count) AS baseline_rows")), MODEL_KEY
    )


def with_forecast(
    runs_df: DataFrame, trends_df: DataFrame, growth_days: int | None = None
) -> DataFrame:
    """Return the runs of the models in `trends_df`, with `baseline_rows` and `predicted_rows` added.

    Growth is extrapolated indefinitely, or for at most `growth_days` past the last training day if set.
    """
    days_ahead = (
        f"({DAY} - last_day)"
        if growth_days is None
        else f"least({DAY} - last_day, {growth_days})"
    )
    log_rows = f"level + growth * {days_ahead} + coalesce(offsets[pmod({DAY}, 7)], 0)"
    # Cap the exponent: a row count is a bigint, so it can't exceed e^44.
    prediction_expr = f"greatest(expm1(least({log_rows}, 44)), 0) AS predicted_rows"
    return skew_join(normalize_model_names(runs_df), trends_df, MODEL_KEY).selectExpr(
        *runs_df.columns, "baseline_rows", prediction_expr
    )
