"""Queries on the model catalog and the schema registry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.jobs.schema_registration import register_schemas
from wardhouse.operators import drift
from wardhouse.plans.inputs import RUN_AT, Inputs


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per column of each monitored table, with its ordinal position and full data type."""
    return drift.explode_catalog_columns(Inputs(spark, data_dir)["model_catalog"])


def schema_registration(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Snapshot the catalog into the schema registry, and return the appended snapshots."""
    inputs = Inputs(spark, data_dir)
    result = register_schemas(
        inputs.new_store("schema_registry"), inputs["model_catalog"], run_at
    )
    return result.snapshots.selectExpr(
        "model_name",
        "snapshot_at",
        "is_baseline",
        "size(schema_snapshot) AS column_count",
        f"{_format_snapshot_sql('schema_snapshot')} AS schema_text",
    )


def schema_baseline_and_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's baseline and latest schema snapshots, as compared by drift detection."""
    return drift.get_baseline_and_latest(
        Inputs(spark, data_dir)["schema_registry"]
    ).selectExpr(
        "model_name",
        "baseline_at",
        f"{_format_snapshot_sql('baseline')} AS baseline_schema",
        "latest_at",
        f"{_format_snapshot_sql('latest')} AS latest_schema",
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropped columns, added columns and type changes in each model's latest schema."""
    return Inputs(spark, data_dir).drift()


def likely_column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of dropped and added columns that are likely renames."""
    return drift.detect_likely_renames(Inputs(spark, data_dir)["schema_registry"])


def schema_change_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of column drops, additions and type changes, including reverted changes."""
    changes_df = drift.build_change_timeline(Inputs(spark, data_dir)["schema_registry"])
    leading_columns = ["model_name", "snapshot_at", "column_name"]
    return changes_df.select(
        *leading_columns, *changes_df.drop(*leading_columns).columns
    )


def schema_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema snapshots per day, for the schema history chart."""
    return drift.summarize_daily_activity(Inputs(spark, data_dir)["schema_registry"])


def _format_snapshot_sql(snapshot_column: str) -> str:
    column_expr = "concat_ws(':', c.column_name, c.data_type, c.is_nullable)"
    return f"array_join(transform({snapshot_column}, c -> {column_expr}), ',')"
