"""Queries that span all the monitors."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.functions.times import timestamp_literal
from wardhouse.jobs.daily_run import run_daily
from wardhouse.jobs.fault_drill import run_fault_drill
from wardhouse.jobs.lineage_refresh import LINEAGE_COLUMNS, refresh_lineage
from wardhouse.jobs.publication import publish_monitoring, count_published_rows
from wardhouse.jobs.store import Store
from wardhouse.jobs.warehouse_build import (
    publish_models,
    update_scd2_history_from_extracts,
    write_marts,
)
from wardhouse.operators import health
from wardhouse.operators.anomalies import score_latest_runs
from wardhouse.operators.graph import compute_reach
from wardhouse.operators.impact import map_models_to_nodes
from wardhouse.operators.manifests import get_current_manifests, parse_manifests
from wardhouse.plans.inputs import RUN_AT, Inputs
from wardhouse.session import run_concurrently
from wardhouse.sources.literals import create_literal_df
from wardhouse.warehouse.extracts import build_raw_rows
from wardhouse.warehouse.models import MODEL_NAMES, SNAPSHOTS, SnapshotSpec
from wardhouse.warehouse.tables import SOURCE_TABLES

PUBLISHED_NAMES = [
    *MODEL_NAMES,
    *[snapshot.name for snapshot in SNAPSHOTS],
    *LINEAGE_COLUMNS,
    "quality_metrics",
    "schema_registry",
    "incidents",
]

# Maps each input table to the column that records when its rows arrived.
ARRIVAL_TIME_COLUMNS = {
    **{f"src_{table.name}": "extract_date" for table in SOURCE_TABLES},
    "manifests": "built_at",
    "quality_history": "collected_at",
    "schema_registry": "snapshot_at",
    "incidents": "created_at",
}


def daily_observability_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Build the warehouse, run the monitors and triage schema drift; return one summary row per built model."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("schema_registry", "quality_history", "incidents")
    return run_daily(store, inputs["manifests"], run_at, inputs.raw).summary


def catalog_publication(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    database: str | None = None,
) -> DataFrame:
    """Publish the warehouse as of one day before `run_at`, then publish its current state to the same database.

    Returns the row counts after each run, read from a separate session that looks up each object by name.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, inputs.new_store().root, database=database)
    previous_run_at = run_at - timedelta(days=1)
    previous_inputs = {
        name: inputs[name].filter(col(time_column) < timestamp_literal(previous_run_at))
        for name, time_column in ARRIVAL_TIME_COLUMNS.items()
    }
    row_counts = []
    for run_number, (tables, published_at) in enumerate(
        [(previous_inputs, previous_run_at), (inputs, run_at)], start=1
    ):
        _publish(store, tables, published_at)
        published_counts = count_published_rows(
            spark.newSession(), store.database, PUBLISHED_NAMES
        ).collect()
        row_counts += [
            {"run_number": run_number, **row.asDict()} for row in published_counts
        ]
    return create_literal_df(
        spark, row_counts, "run_number int, object_name string, row_count bigint"
    )


def fault_drill(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Inject five faults into newly built marts and report which ones the monitors detect."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store("quality_history")
    return run_fault_drill(store, write_marts(store, inputs.models()), run_at)


def model_health_scorecard(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return each monitored table's freshness, anomalies, schema drift, open incidents and descendant count."""
    inputs = Inputs(spark, data_dir)
    graph = inputs.graph()
    monitored_nodes_df = map_models_to_nodes(
        graph, inputs["model_catalog"].select("model_name")
    )
    return health.build_scorecard(
        inputs.freshness(run_at),
        score_latest_runs(inputs["quality_history"]),
        inputs.drift(),
        inputs["incidents"],
        compute_reach(graph, monitored_nodes_df),
    )


def monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models covered by each monitor, per project."""
    inputs = Inputs(spark, data_dir)
    return health.compute_monitoring_coverage(
        get_current_manifests(parse_manifests(inputs["manifests"])),
        inputs["model_catalog"],
        inputs["schema_registry"],
        inputs["quality_history"],
    )


def _publish(
    store: Store, tables: Mapping[str, DataFrame] | Inputs, run_at: datetime
) -> None:
    def publish_scd2_history(snapshot: SnapshotSpec) -> None:
        update_scd2_history_from_extracts(
            store, snapshot, tables[f"src_{snapshot.table.name}"]
        )
        store.publisher.view(snapshot.name, store.history(snapshot))

    def publish_monitoring_tables() -> None:
        store.quality_metrics.replace(tables["quality_history"])
        store.schema_registry.replace(tables["schema_registry"])
        store.incidents.replace(tables["incidents"])
        publish_monitoring(store)

    models_task = partial(
        publish_models,
        store,
        lambda table: build_raw_rows(tables[f"src_{table.name}"], table),
    )
    lineage_task = partial(refresh_lineage, store, tables["manifests"], run_at)
    run_concurrently(
        store.spark,
        [
            models_task,
            lineage_task,
            publish_monitoring_tables,
            *[partial(publish_scd2_history, s) for s in SNAPSHOTS],
        ],
    )
