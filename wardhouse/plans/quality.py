"""Queries for data quality metrics and freshness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.times import start_of_day
from wardhouse.jobs.freshness_monitor import monitor_freshness
from wardhouse.jobs.quality_monitor import monitor_quality
from wardhouse.operators import anomalies, backtest, episodes, health
from wardhouse.operators.freshness import check_freshness
from wardhouse.plans.inputs import RUN_AT, Inputs
from wardhouse.sources.literals import empty_table
from wardhouse.sources.schemas import FRESHNESS_OVERRIDES_SCHEMA
from wardhouse.warehouse.models import (
    MODEL_NAMES,
    build_freshness_catalog,
    get_source_table,
)

BACKTEST_WINDOWS = (14, 30, 60)
BACKTEST_THRESHOLDS = (2.0, 2.5, 3.0, 4.0)
RUN_COLUMNS = ("metric_id", "model_name", "collected_at")


def quality_monitor(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Collect quality metrics for the ten models, score them against history, and open incidents."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("quality_history", "incidents")
    return monitor_quality(store, inputs.model_null_patterns(), run_at).select(
        "model_name",
        "row_count",
        "null_pk_count",
        "null_pk_rate",
        "max_null_column",
        "max_null_rate",
        "baseline_sample_count",
        "z_score",
        "is_volume_anomaly",
        "null_z_score",
        "is_null_anomaly",
    )


def freshness_monitor(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Check each catalog model against its freshness SLA and open incidents for breaches."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("incidents")
    result = monitor_freshness(
        store, inputs["model_catalog"], inputs["freshness_overrides"], run_at
    )
    return result.checks.select(
        "model_name",
        "last_updated_at",
        "sla_hours",
        "age_hours",
        "is_breached",
        "freshness_source",
        "linked_incident_id",
        "opens_incident",
    )


def data_freshness(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Check each model's freshness by its latest extract date, so a rebuild cannot mask stale data."""
    latest_extract_dates = {
        name: extract_df.agg(start_of_day(F.max("extract_date")))
        for name, extract_df in Inputs(spark, data_dir).extracts().items()
    }
    catalog_df = build_freshness_catalog(
        {
            name: latest_extract_dates[get_source_table(name).name]
            for name in MODEL_NAMES
        }
    )
    checks_df = check_freshness(
        catalog_df, empty_table(spark, FRESHNESS_OVERRIDES_SCHEMA), run_at
    )
    return checks_df.select(
        "model_name", "last_updated_at", "sla_hours", "age_hours", "is_breached"
    )


def volume_anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's row count with its rolling baseline, expected range and anomaly flag."""
    scored_df = anomalies.score_volumes(Inputs(spark, data_dir)["quality_history"])
    return scored_df.select(*RUN_COLUMNS, *scored_df.drop(*RUN_COLUMNS).columns)


def null_surge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's maximum null rate with its rolling baseline and anomaly flag."""
    return anomalies.score_null_rates(
        Inputs(spark, data_dir)["quality_history"]
    ).selectExpr(
        *RUN_COLUMNS,
        "max_null_column",
        "max_null_rate",
        "baseline_sample_count",
        "max_null_baseline_mean AS baseline_mean",
        "null_z_score",
        "is_null_anomaly",
    )


def column_null_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect null surges per column, including those masked by the model's maximum null rate."""
    return anomalies.detect_column_null_surges(
        Inputs(spark, data_dir)["quality_history"]
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous runs into episodes."""
    return episodes.find_anomaly_episodes(Inputs(spark, data_dir)["quality_history"])


def event_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume anomalies in the hourly counts of each event type."""
    events_df = Inputs(spark, data_dir).discover("events")
    return anomalies.score_hourly_volumes(events_df, "event_type", "ts").select(
        "event_type",
        "hour_start",
        "row_count",
        "baseline_sample_count",
        "z_score",
        "is_volume_anomaly",
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the volume rule against logged incidents for each window size and z-score threshold."""
    inputs = Inputs(spark, data_dir)
    return backtest.backtest_volume_rule(
        inputs["quality_history"],
        inputs["incidents"],
        BACKTEST_WINDOWS,
        BACKTEST_THRESHOLDS,
    )


def latest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row count and primary key null rate for each model."""
    latest_df = anomalies.latest_runs(Inputs(spark, data_dir)["quality_history"])
    return latest_df.select(
        "model_name", "metric_id", "collected_at", "row_count", "null_pk_rate"
    )


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's last row count and primary key null rate per day, for the trend charts."""
    return health.compute_daily_trend(Inputs(spark, data_dir)["quality_history"])
