"""Check every monitored table's freshness against its SLA and raise incidents for breaches."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import upper

from wardhouse.functions.text import deterministic_id
from wardhouse.jobs.incidents import raise_incidents
from wardhouse.jobs.store import Store, make_run_label
from wardhouse.operators.detections import build_freshness_detections
from wardhouse.operators.freshness import check_freshness
from wardhouse.operators.keyed import anti_join
from wardhouse.sources.files import get_storage_summary
from wardhouse.sources.literals import create_literal_df
from wardhouse.warehouse.models import (
    MARTS,
    MODEL_NAMES,
    build_freshness_catalog,
    get_source_table,
)


@dataclass(frozen=True)
class FreshnessResult:
    """The run's stored checks, plus a (`model_name`, `error`) row for each check that needs manual review."""

    checks: DataFrame
    errors: DataFrame


def monitor_freshness(
    store: Store, catalog: DataFrame, overrides: DataFrame, run_at: datetime
) -> FreshnessResult:
    """Append one check per catalog model and record each breach as a detected, HIGH-severity incident.

    Incidents that are already detected are left unchanged. Retries with the same `run_at` are
    idempotent: they add no checks or incidents.
    """
    label = make_run_label("freshness", run_at)
    if not store.freshness_checks.has(label):
        checks = check_freshness(catalog, overrides, run_at)
        incident_links = raise_incidents(
            store, build_freshness_detections(checks), label
        )
        store.freshness_checks.append(_with_incident_ids(checks, incident_links), label)
    stored_checks = store.freshness_checks.batch(label)
    return FreshnessResult(
        stored_checks, _find_check_errors(stored_checks, store.incidents.read())
    )


def build_published_catalog(store: Store) -> DataFrame:
    """Build a catalog of the store's models, using file modification times as their last update times.

    Views use the modification time of their raw table. The time is null for models that were never built.
    """

    def get_last_modified(name: str) -> DataFrame:
        table = store.mart(name) if name in MARTS else store.raw(get_source_table(name))
        if not (latest_write := table.version().newest):
            return create_literal_df(store.spark, [{}], "last_modified timestamp_ntz")
        return get_storage_summary(
            store.spark, table.folder.child(latest_write.name)
        ).select("last_modified")

    return build_freshness_catalog(
        {name: get_last_modified(name) for name in MODEL_NAMES}
    )


def _with_incident_ids(checks: DataFrame, incident_links: DataFrame) -> DataFrame:
    incident_ids = incident_links.selectExpr(
        "model_name AS model_key",
        "matched_incident_id AS linked_incident_id",
        "incident_id",
    )
    return (
        checks.withColumn("model_key", upper("model_name"))
        .join(incident_ids, "model_key", "left")
        .withColumn(
            "check_id", deterministic_id("FRESH-", 16, "model_name", "checked_at")
        )
        .selectExpr(
            "*",
            "incident_id IS NOT NULL AND linked_incident_id IS NULL AS opens_incident",
        )
        .drop("model_key", "override_incident_id")
    )


def _find_check_errors(checks: DataFrame, incidents: DataFrame) -> DataFrame:
    unknown_freshness_checks = checks.filter("freshness_source = 'UNKNOWN'")
    orphaned_checks = anti_join(
        checks.filter("incident_id IS NOT NULL"), incidents, ["incident_id"]
    )
    return unknown_freshness_checks.selectExpr(
        "model_name", "'no known change time' AS error"
    ).unionByName(
        orphaned_checks.selectExpr(
            "model_name", "concat('unknown incident ', incident_id) AS error"
        )
    )
