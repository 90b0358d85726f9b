"""Queries that trace schema drift, staleness and anomalies through the lineage graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.jobs.triage import assess_drift, write_briefings, write_triage_reports
from wardhouse.operators import impact, root_causes
from wardhouse.operators.anomalies import score_volumes
from wardhouse.operators.narrative import load_narrator_from_config
from wardhouse.operators.triage import build_triage_summaries
from wardhouse.plans.inputs import RUN_AT, Inputs


def blast_radius_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each drifted model's downstream assets by change type, depth, null key rate and row count."""
    inputs = Inputs(spark, data_dir)
    return impact.rank_blast_radius(
        inputs.graph(), inputs.drift(), inputs["quality_history"]
    )


def blast_radius_report(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Write a triage report per drifted model and return each with its summary metrics."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("schema_registry", "quality_history")
    return build_triage_summaries(
        write_triage_reports(store, assess_drift(store, inputs.graph()), run_at)
    )


def blast_radius_narrative(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Rank and explain each drifted model's downstream assets, using the session's LLM if configured."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("schema_registry", "quality_history")
    return write_briefings(
        store,
        assess_drift(store, inputs.graph()),
        run_at,
        load_narrator_from_config(spark),
    )


def rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets affected by breaking schema changes, with their topological rebuild level (`wave`)."""
    inputs = Inputs(spark, data_dir)
    return impact.compute_rebuild_order(inputs.graph(), inputs.drift())


def dropped_column_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downstream tables that inherit a column that was dropped or changed type."""
    inputs = Inputs(spark, data_dir)
    return impact.compute_column_exposure(
        inputs.graph(), inputs.drift(), inputs["model_catalog"]
    )


def stale_root_causes(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Trace each stale table to the upstream tables where the delay originates."""
    inputs = Inputs(spark, data_dir)
    return root_causes.find_stale_roots(inputs.graph(), inputs.freshness(run_at))


def anomaly_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's volume anomalies with their suspected upstream origin."""
    inputs = Inputs(spark, data_dir)
    anomalies_df = score_volumes(inputs["quality_history"]).filter("is_volume_anomaly")
    return root_causes.find_anomaly_origins(inputs.graph(), anomalies_df)
