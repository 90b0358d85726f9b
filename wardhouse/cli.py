"""Run one job against a store. Exits with status 3 if the job completed but its data checks failed."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from wardhouse.jobs.daily_run import run_daily
from wardhouse.jobs.fault_drill import run_fault_drill
from wardhouse.jobs.freshness_monitor import monitor_freshness
from wardhouse.jobs.incidents import apply_requests
from wardhouse.jobs.lineage_refresh import read_lineage_graph
from wardhouse.jobs.publication import publish_monitoring, publish_store
from wardhouse.jobs.quarantine import load_with_quarantine
from wardhouse.jobs.raw_load import load_raw_layer, reload_extract
from wardhouse.jobs.source_validation import validate_sources
from wardhouse.jobs.store import Store, make_run_label
from wardhouse.jobs.triage import assess_changes
from wardhouse.jobs.warehouse_build import build_warehouse
from wardhouse.operators.incident_reports import (
    ALL_STATUSES,
    list_incidents,
    add_incident_json,
)
from wardhouse.operators.narrative import load_narrator_from_config
from wardhouse.plans.inputs import Inputs
from wardhouse.session import build_session
from wardhouse.sources.files import HadoopDirectory
from wardhouse.sources.literals import create_literal_df
from wardhouse.warehouse.models import MARTS
from wardhouse.warehouse.tables import SOURCE_TABLES

# Unlike a crash (exit code 1), failed checks should not trigger a retry.
EXIT_CHECKS_FAILED = 3

# Optional input tables holding history that predates the store.
EXISTING_TABLES = ("incidents", "quality_history", "schema_registry")


def init(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Create the store's staging directory."""
    store.staging.create()
    return True


def validate(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Validate the source extracts and write a report for each; also fails if there are no extracts."""
    extracts = inputs.extracts()
    if options.day:
        extracts = {
            name: df.filter(df.extract_date == options.day)
            for name, df in extracts.items()
        }
    result = validate_sources(store, extracts)
    result.reports.select("extract_date", "status", "error_count").show()
    return not result.failed and not result.checks.isEmpty()


def load(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Upsert pending extracts into the raw layer and list those skipped as already loaded."""
    result = load_raw_layer(store, inputs.extracts())
    result.log.orderBy("extract_date", ascending=False).show()
    for name, table_result in result.tables.items():
        if table_result.skipped:
            print(
                f"{name}: skipped as finished: {', '.join(map(str, table_result.skipped))}"
            )
    return True


def reload(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Reload one table's corrected extract for a date that was already loaded."""
    table = next(table for table in SOURCE_TABLES if table.name == options.table)
    result = reload_extract(store, table, inputs.extract(table), options.day)
    result.counts().show()
    return bool(result.merged)


def quarantine(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Load only the valid rows of pending extracts; fails if any row is quarantined."""
    result = load_with_quarantine(store, inputs.extracts())
    result.outcomes.orderBy("extract_date", ascending=False).show(50)
    return not result.any_quarantined


def build(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Build and test the star schema from the raw layer."""
    result = build_warehouse(store, options.run_at)
    result.test_results.show(truncate=False)
    return not result.tests_failed


def daily(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Build the warehouse, refresh lineage, register schemas, compute quality metrics and triage drift."""
    result = run_daily(
        store,
        inputs["manifests"],
        options.run_at,
        narrator=load_narrator_from_config(store.spark),
    )
    result.summary.show(truncate=False)
    result.build.test_results.filter("NOT passed").show(truncate=False)
    return not result.build.tests_failed


def freshness(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Check each monitored table's freshness; fails if a last update time is unknown."""
    result = monitor_freshness(
        store, inputs["model_catalog"], inputs["freshness_overrides"], options.run_at
    )
    publish_monitoring(store)
    result.checks.groupBy("is_breached").count().show()
    result.errors.show(truncate=False)
    return result.errors.isEmpty()


def requests(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Apply pending incident requests."""
    result = apply_requests(
        store, inputs["incident_requests"], make_run_label("requests", options.run_at)
    )
    publish_monitoring(store)
    result.rejected.groupBy("reason").count().show()
    return True


def incidents(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Print the latest incidents as JSON, one per line."""
    incidents_df = list_incidents(
        store.incidents.read(), options.status, limit=options.limit
    )
    for row in (
        add_incident_json(incidents_df).orderBy("list_position").toLocalIterator()
    ):
        print(row.incident_json)
    return True


def publish(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Register all of the store's tables in the catalog."""
    publish_store(store)
    print(f"Published in the database {store.database}")
    return True


def whatif(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Rank the assets that proposed schema changes would put at risk."""
    columns = ("changed_node", "column_name", "change_type")
    rows = [dict(zip(columns, change)) for change in options.change]
    changes = create_literal_df(
        store.spark, rows, ", ".join(f"{name} string" for name in columns)
    )
    result = assess_changes(
        store,
        read_lineage_graph(store) if store.lineage.exists() else inputs.graph(),
        changes,
    )
    result.ranking.orderBy("risk_rank").select("risk_level", "reason").show(
        truncate=False
    )
    result.nothing_downstream.toDF("nothing_downstream").show(truncate=False)
    return True


def drill(store: Store, inputs: Inputs, options: Namespace) -> bool:
    """Inject five faults into copies of the marts; fails if any goes undetected."""
    results = run_fault_drill(
        store, {name: store.mart(name).read() for name in MARTS}, options.run_at
    )
    results.show(truncate=False)
    return results.filter("NOT detected").isEmpty()


JOBS = (
    init,
    validate,
    load,
    reload,
    quarantine,
    build,
    daily,
    freshness,
    requests,
    incidents,
    publish,
    whatif,
    drill,
)


def build_argument_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        command = subparsers.add_parser(job.__name__, help=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--store", required=True, help="folder of the stored tables"
        )
        command.add_argument(
            "--database", help="catalog database in which tables are published"
        )
        if job in (build, daily, freshness, requests, drill):
            help_text = "the run's time in UTC; give the same one to retry a run"
            command.add_argument(
                "--run-at", required=True, type=datetime.fromisoformat, help=help_text
            )
        if job is validate:
            command.add_argument(
                "--day", type=date.fromisoformat, help="check only this day's extracts"
            )
        if job is reload:
            command.add_argument(
                "--table",
                required=True,
                choices=[table.name for table in SOURCE_TABLES],
            )
            command.add_argument(
                "--day",
                required=True,
                type=date.fromisoformat,
                help="the extract's date",
            )
        if job is whatif:
            help_text = (
                "TYPE is column_dropped, type_changed or column_added; may be repeated"
            )
            command.add_argument(
                "--change",
                required=True,
                action="append",
                nargs=3,
                metavar=("NODE", "COLUMN", "TYPE"),
                help=help_text,
            )
        if job is incidents:
            command.add_argument(
                "--status", default=ALL_STATUSES, help="list only this status"
            )
            command.add_argument(
                "--limit", default=20, type=int, help="how many to list"
            )
    return parser


def main(argv: Sequence[str]) -> int:
    options = build_argument_parser().parse_args(argv)
    spark = build_session()
    inputs = Inputs(spark, options.data)
    history_tables = {
        n: inputs[n]
        for n in EXISTING_TABLES
        if HadoopDirectory(spark, inputs.path(n)).exists()
    }
    passed = options.job(
        Store(spark, options.store, database=options.database, **history_tables),
        inputs,
        options,
    )
    return 0 if passed else EXIT_CHECKS_FAILED
