"""End-to-end tests of fault detection and recovery from interrupted runs, using the smallest sample dataset."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, expr, lit

from tests.support import (
    assert_matches_sql,
    data_dir,
    connect_duckdb,
    collect_sorted_rows,
    stop_after_write,
    table,
)
from wardhouse import cli
from wardhouse.jobs.daily_run import run_daily
from wardhouse.jobs.fault_drill import STANDARD_FAULTS, FaultDrill
from wardhouse.jobs.freshness_monitor import monitor_freshness, build_published_catalog
from wardhouse.jobs.incidents import apply_requests
from wardhouse.jobs.quality_monitor import monitor_quality
from wardhouse.jobs.schema_registration import register_schemas
from wardhouse.jobs.store import Store, make_run_label
from wardhouse.jobs.triage import assess_drift
from wardhouse.plans import overview_sql, star_schema_sql
from wardhouse.plans.inputs import Inputs
from wardhouse.session import materialize
from wardhouse.sources import schemas
from wardhouse.sources.catalog import describe_tables
from wardhouse.warehouse.models import PART_SNAPSHOT
from wardhouse.warehouse.rules import MART_TESTS

NOW = datetime(2025, 4, 1)


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def marts(inputs):
    return {
        name: materialize(inputs.models()[name])
        for name in ("dim_customer", "fact_orders", "fact_lineitem")
    }


def test_volume_drop_and_null_surge_are_raised_once_and_resolved(spark, store, marts):
    baseline_metrics = monitor_quality(store, marts, NOW)
    backdated_metrics = baseline_metrics.withColumn(
        "days", explode(lit(list(range(1, 10))))
    ).withColumns(
        {
            "collected_at": expr("collected_at - make_dt_interval(days)"),
            "metric_id": expr("metric_id || days"),
        }
    )
    store.quality_metrics.append(backdated_metrics.drop("days"))
    monitor_quality(store, marts, NOW + timedelta(1))
    assert store.incidents.read().isEmpty()

    faulty_marts = {
        **marts,
        "fact_lineitem": marts["fact_lineitem"].filter("order_key % 4 != 0"),
        "fact_orders": marts["fact_orders"].withColumn(
            "customer_key", expr("nullif(order_key % 3, 0)")
        ),
    }
    for _ in range(2):
        metrics = monitor_quality(store, faulty_marts, NOW + timedelta(2))
    volume_drop, null_surge = store.incidents.read().orderBy("affected_model").collect()
    assert (
        volume_drop.affected_model,
        volume_drop.incident_type,
        volume_drop.severity,
    ) == ("FACT_LINEITEM", "volume_anomaly", "HIGH")
    assert (
        null_surge.incident_type,
        json.loads(null_surge.incident_details)["column"],
    ) == ("null_surge", "CUSTOMER_KEY")
    assert collect_sorted_rows(
        metrics, "model_name", "volume_incident_id", "null_incident_id"
    ) == [
        ("DIM_CUSTOMER", None, None),
        ("FACT_LINEITEM", volume_drop.incident_id, None),
        ("FACT_ORDERS", None, null_surge.incident_id),
    ]
    assert (
        store.quality_metrics.read().count(),
        store.column_metrics.read().count(),
    ) == (12 * 3, 3 * 28)

    resolutions = [
        (n, "resolve", NOW + timedelta(3), row.incident_id)
        for n, row in enumerate([volume_drop, null_surge])
    ]
    result = apply_requests(
        store, table(spark, schemas.INCIDENT_REQUESTS_SCHEMA, resolutions), "repairs"
    )
    assert collect_sorted_rows(result.incidents, "status") == [("RESOLVED",)] * 2


def test_column_rename_and_type_change_are_traced_downstream(
    spark, store, inputs, marts
):
    drifted_marts = {
        "dim_customer": marts["dim_customer"].withColumnRenamed(
            "market_segment", "segment"
        ),
        "fact_orders": marts["fact_orders"].withColumn(
            "total_price", expr("string(total_price)")
        ),
    }
    register_schemas(store, describe_tables(spark, marts), NOW)
    register_schemas(store, describe_tables(spark, drifted_marts), NOW + timedelta(1))
    triage = assess_drift(store, inputs.graph())
    assert collect_sorted_rows(
        triage.drift, "model_name", "column_name", "change_type"
    ) == [
        ("dim_customer", "MARKET_SEGMENT", "column_dropped"),
        ("dim_customer", "SEGMENT", "column_added"),
        ("fact_orders", "TOTAL_PRICE", "type_changed"),
    ]
    ranked = collect_sorted_rows(
        triage.ranking, "changed_node", "asset_node", "depth", "risk_level"
    )
    assert ("model.core.dim_customer", "model.core.fact_orders", 1, "HIGH") in ranked


def test_stale_tables_raise_or_reuse_incidents_idempotently(spark, tmp_path):
    stale_at = NOW - timedelta(hours=48)
    existing_incidents = [
        ("WAITING", "sla_breach", "other", stale_at, None, None, "INJECTED", "LOW"),
        (
            "CLOSED",
            "sla_breach",
            "other",
            stale_at,
            stale_at,
            stale_at,
            "RESOLVED",
            "LOW",
        ),
    ]
    store = Store(
        spark,
        tmp_path,
        incidents=table(spark, schemas.INCIDENTS_SCHEMA, existing_incidents),
    )
    last_altered = {
        "A": NOW,
        "A2": NOW,
        "B": NOW,
        "C": NOW,
        "FRESH": NOW,
        "GONE": None,
        "STALE": stale_at,
    }
    catalog = table(
        spark,
        schemas.MODEL_CATALOG_SCHEMA,
        [(name, None, 24, ts) for name, ts in last_altered.items()],
    )
    incident_id_by_model = {
        "a": "WAITING",
        "a2": "WAITING",
        "b": "CLOSED",
        "c": "NOWHERE",
    }
    overrides = table(
        spark,
        schemas.FRESHNESS_OVERRIDES_SCHEMA,
        [(1, m, stale_at, 24, True, i) for m, i in incident_id_by_model.items()],
    )
    with stop_after_write(make_run_label("freshness", NOW), count=2), pytest.raises(
        RuntimeError, match="stopped"
    ):
        monitor_freshness(store, catalog, overrides, NOW)
    for _ in range(2):
        result = monitor_freshness(store, catalog, overrides, NOW)

    assert store.freshness_checks.read().count() == 7
    assert collect_sorted_rows(
        result.checks.filter("opens_incident"), "model_name", "age_hours"
    ) == [("STALE", 48.0)]
    assert collect_sorted_rows(result.errors) == [
        ("C", "unknown incident NOWHERE"),
        ("GONE", "no known change time"),
    ]
    closed, opened, reused = store.incidents.read().orderBy("incident_id").collect()
    assert closed[:8] == existing_incidents[1] and closed.incident_details is None
    for incident in (opened, reused):
        assert (incident.status, incident.severity, incident.detected_at) == (
            "DETECTED",
            "HIGH",
            NOW,
        )
        assert json.loads(incident.incident_details)["age_hours"] == 48.0


def test_interrupted_daily_run_resumes_without_duplicates(spark, tmp_path, inputs):
    existing_tables = {name: inputs[name] for name in cli.EXISTING_TABLES}
    store = Store(spark, tmp_path, **existing_tables)
    with stop_after_write(make_run_label("quality", NOW), count=2), pytest.raises(
        RuntimeError, match="stopped"
    ):
        run_daily(store, inputs["manifests"], NOW, inputs.raw)
    assert store.schema_registry.exists() and not store.reports("blast_radius").exists()

    result = run_daily(
        Store(spark, tmp_path, **existing_tables), inputs["manifests"], NOW, inputs.raw
    )
    assert_matches_sql(
        result.summary.toArrow(),
        connect_duckdb(inputs.folder),
        overview_sql.DAILY_OBSERVABILITY_RUN,
    )
    opened_count = store.detections.read().filter("matched_incident_id IS NULL").count()
    assert (
        store.incidents.read().count()
        == existing_tables["incidents"].count() + opened_count
    )
    assert (
        store.quality_metrics.read().count()
        == existing_tables["quality_history"].count() + 10
    )
    assert (
        store.schema_registry.read().count()
        == existing_tables["schema_registry"].count() + 10
    )
    assert (
        store.history(PART_SNAPSHOT).read().count()
        == result.build.models["dim_part"].dropna(subset="part_key").count()
    )
    assert (
        store.mart("fact_lineitem").version().number
        == store.lineage.version().number
        == 1
    )
    assert (
        spark.newSession().table(f"{store.database}.incidents").count()
        == store.incidents.read().count()
    )
    first_pages = store.reports("blast_radius").read().filter("page = 0")
    assert collect_sorted_rows(first_pages, "model_name") == collect_sorted_rows(
        result.triage.drift.select("model_name").distinct()
    )
    failures = dict(
        collect_sorted_rows(result.build.test_results, "test_name", "failures")
    )
    assert result.build.tests_failed
    assert (
        MART_TESTS[-1].offending_rows(result.build.models).count()
        == failures["orders_have_lines"]
    )


def test_cli_runs_pipeline_from_extracts_to_marts(spark, tmp_path, inputs):
    def run_cli(command, *args):
        return cli.main(
            [command, "--data", inputs.folder, "--store", str(tmp_path), *args]
        )

    assert [run_cli("init"), run_cli("validate"), run_cli("load")] == [
        0,
        cli.EXIT_CHECKS_FAILED,
        0,
    ]
    assert [
        run_cli("validate", "--day", day) for day in ("2025-03-28", "2030-01-01")
    ] == [0, cli.EXIT_CHECKS_FAILED]
    catalog = build_published_catalog(Store(spark, tmp_path)).selectExpr(
        "model_name", "sla_hours", "last_altered IS NULL"
    )
    assert {
        ("STG_ORDERS", 24, False),
        ("FACT_ORDERS", 24, True),
        ("DIM_PART", 48, True),
    } < set(collect_sorted_rows(catalog))
    assert [
        run_cli(command, "--run-at", "2025-04-01") for command in ("build", "requests")
    ] == [cli.EXIT_CHECKS_FAILED, 0]
    line_items = Store(spark, tmp_path).mart("fact_lineitem").read()
    assert_matches_sql(
        line_items.toArrow(),
        connect_duckdb(inputs.folder),
        star_schema_sql.FACT_LINEITEM,
    )
    assert len(list(Path(tmp_path).glob("staging/orders/*/extract_date=*"))) == 6
    assert (
        run_cli("reload", "--table", "orders", "--day", "2025-03-29")
        == run_cli("publish", "--database", "shop")
        == 0
    )
    assert spark.table("shop.staged_orders").count() == inputs["src_orders"].count()
    assert_matches_sql(
        spark.table("shop.stg_orders").toArrow(),
        connect_duckdb(inputs.folder),
        star_schema_sql.STG_ORDERS,
    )
    assert (
        run_cli(
            "whatif", "--change", "model.core.stg_orders", "CLERK", "column_dropped"
        )
        == 0
    )


def test_injected_fault_is_rolled_back_only_after_detection(spark, store, marts):
    fault = next(
        fault for fault in STANDARD_FAULTS if fault.name == "schema_column_rename"
    )
    drill = FaultDrill(store, fault, marts[fault.model], NOW)
    assert not drill.alarm_before()
    drill.inject()
    with pytest.raises(ValueError, match="has not been detected"):
        drill.undo()
    assert "mktsegment" in drill.mart.read().columns and drill.monitor().is_raised
    assert (
        drill.undo() == marts[fault.model].count()
        and drill.mart.read().dtypes == marts[fault.model].dtypes
    )
    assert collect_sorted_rows(
        store.incidents.read(), "affected_model", "severity", "status"
    ) == [("DIM_CUSTOMER", "CRITICAL", "RESOLVED")]
