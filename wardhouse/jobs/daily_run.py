"""Daily pipeline: build the warehouse, run the monitors, then triage schema drift."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit, lower

from wardhouse.jobs.lineage_refresh import (
    publish_lineage,
    refresh_lineage,
    read_lineage_graph,
)
from wardhouse.jobs.publication import publish_monitoring
from wardhouse.jobs.quality_monitor import monitor_quality
from wardhouse.jobs.schema_registration import register_schemas
from wardhouse.jobs.store import Store, make_run_label
from wardhouse.jobs.triage import (
    TriageResult,
    assess_drift,
    write_briefings,
    write_triage_reports,
)
from wardhouse.jobs.warehouse_build import (
    RawReader,
    WarehouseBuildResult,
    build_warehouse,
)
from wardhouse.operators.narrative import Narrator
from wardhouse.session import run_concurrently
from wardhouse.sources.catalog import describe_tables


@dataclass(frozen=True)
class DailyRunResult:
    """Build, test and triage results, plus a `summary` with one row per built model."""

    build: WarehouseBuildResult
    triage: TriageResult
    summary: DataFrame


def run_daily(
    store: Store,
    manifests: DataFrame,
    run_at: datetime,
    read_raw: RawReader | None = None,
    project: str = "core",
    narrator: Narrator | None = None,
) -> DailyRunResult:
    """Build the warehouse; refresh lineage, schemas and metrics; then rank the impact of schema drift.

    `project` is the project whose manifest lists the built models. If `narrator` is given, an LLM
    also generates briefings. Failed mart tests don't stop the run, but an error in one stage aborts
    later stages. Retries are idempotent: the same `run_at` skips completed stages and creates no
    duplicate history rows or incidents. All tables are published to the store's database.
    """
    spark = store.spark
    build = build_warehouse(store, run_at, read_raw)

    def update_lineage() -> DataFrame:
        if store.lineage.has(make_run_label("lineage", run_at)):
            publish_lineage(store)
        else:
            refresh_lineage(store, manifests, run_at)
        return read_lineage_graph(store)

    metrics, graph, _ = run_concurrently(
        spark,
        [
            partial(monitor_quality, store, build.models, run_at),
            update_lineage,
            partial(
                register_schemas, store, describe_tables(spark, build.models), run_at
            ),
        ],
    )
    model_metrics = metrics.withColumn("model_name", lower("model_name")).withColumn(
        "node_id", concat(lit(f"model.{project}."), "model_name")
    )

    def report_drift() -> TriageResult:
        triage = assess_drift(store, graph, watched=model_metrics)
        write_triage_reports(store, triage, run_at)
        if narrator is not None:
            write_briefings(store, triage, run_at, narrator)
        return triage

    triage, _ = run_concurrently(
        spark, [report_drift, partial(publish_monitoring, store)]
    )
    return DailyRunResult(build, triage, _build_summary(model_metrics, triage))


def _build_summary(model_metrics: DataFrame, triage: TriageResult) -> DataFrame:
    top_risk_assets = triage.ranking.filter("risk_rank = 1").selectExpr(
        "changed_node AS node_id",
        "asset_node AS top_asset",
        "risk_level AS top_risk_level",
    )
    downstream_counts = triage.below.groupBy(expr("start_node AS node_id")).agg(
        expr("count(*) AS descendants")
    )
    return (
        model_metrics.join(
            triage.drift.groupBy("model_name").count(), "model_name", "left"
        )
        .join(downstream_counts, "node_id", "left")
        .join(top_risk_assets, "node_id", "left")
        .selectExpr(
            "model_name",
            "row_count",
            "is_volume_anomaly",
            "is_null_anomaly",
            "coalesce(count, 0) AS drift_count",
            "coalesce(descendants, 0) AS downstream_count",
            "top_asset",
            "top_risk_level",
        )
    )
