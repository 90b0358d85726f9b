"""Queries that update and report on the incident table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.jobs.incidents import (
    apply_requests,
    raise_current_anomalies,
    raise_current_drift,
)
from wardhouse.operators import incident_reports as reports
from wardhouse.operators.incident_requests import (
    STATUSES,
    validate_requests,
    get_detail_provenance,
)
from wardhouse.plans.inputs import RUN_AT, Inputs

METADATA_COLUMNS = ("incident_details", "created_at")
RAISED_INCIDENT_COLUMNS = (
    "model_name",
    "incident_type",
    "matched_incident_id",
    "incident_id",
    "injected_at",
    "detected_at",
    "status",
    "severity",
    "z_score",
)


def incident_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all requests to the incident table and return each incident's final state."""
    inputs = Inputs(spark, data_dir)
    result = apply_requests(
        inputs.new_store("incidents"), inputs["incident_requests"], "requests"
    )
    return result.incidents.drop(*METADATA_COLUMNS)


def incident_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected requests with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    validated_df = validate_requests(inputs["incidents"], inputs["incident_requests"])
    rejected_df = validated_df.filter("reason IS NOT NULL")
    return rejected_df.select("request_id", "request_type", "incident_id", "reason")


def incident_details_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accepted requests into each incident's details and return each key with the request that set it."""
    inputs = Inputs(spark, data_dir)
    incidents_df = inputs["incidents"]
    return get_detail_provenance(
        incidents_df, validate_requests(incidents_df, inputs["incident_requests"])
    )


def anomaly_incident_linking(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Record each model's current anomalies as detected incidents, reusing undetected ones."""
    store = Inputs(spark, data_dir).new_store("quality_history", "incidents")
    return raise_current_anomalies(store, run_at).select(*RAISED_INCIDENT_COLUMNS)


def drift_incident_linking(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Record each model's breaking schema drift as a detected incident, reusing an undetected one."""
    store = Inputs(spark, data_dir).new_store("schema_registry", "incidents")
    return (
        raise_current_drift(store, run_at)
        .select(*RAISED_INCIDENT_COLUMNS)
        .drop("z_score")
    )


def incident_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's time to detect and time to resolve."""
    return reports.add_durations(Inputs(spark, data_dir)["incidents"]).select(
        "incident_id",
        "incident_type",
        "affected_model",
        "status",
        "severity",
        "mttd_seconds",
        "mttr_seconds",
    )


def recent_incidents(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the most recent incidents, overall and per status."""
    incidents_df = Inputs(spark, data_dir)["incidents"].drop(*METADATA_COLUMNS)
    return reports.list_incidents(
        incidents_df, reports.ALL_STATUSES, *STATUSES, limit=limit
    )


def incident_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize detection and resolution times by incident type and severity."""
    return reports.summarize_response_times(Inputs(spark, data_dir)["incidents"])


def incident_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the undetected and in-progress incidents of each type at the end of each day."""
    return reports.compute_daily_backlog(Inputs(spark, data_dir)["incidents"])


def rank_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of predicted blast-radius ranks against manually verified ranks."""
    return reports.compute_rank_accuracy(Inputs(spark, data_dir)["incidents"])
