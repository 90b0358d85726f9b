"""Test the monitors by fault injection: corrupt a mart, check for an alert, restore it and resolve the incident.

Each fault runs in its own isolated store, so published tables, metrics and incidents are never
modified. Stored versions are immutable, so the original mart serves as the backup and a failed
injection leaves it unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardhouse.functions.times import to_naive_utc
from wardhouse.jobs.freshness_monitor import monitor_freshness
from wardhouse.jobs.incidents import raise_current_drift, submit_request
from wardhouse.jobs.quality_monitor import monitor_quality, score_models
from wardhouse.jobs.schema_registration import register_schemas
from wardhouse.jobs.store import Store
from wardhouse.operators.detections import build_drift_detections
from wardhouse.operators.freshness import check_freshness
from wardhouse.operators.profile import null_counts
from wardhouse.session import run_concurrently
from wardhouse.sources.catalog import describe_tables
from wardhouse.sources.literals import create_literal_df
from wardhouse.sources.schemas import FRESHNESS_OVERRIDES_SCHEMA, MODEL_CATALOG_SCHEMA
from wardhouse.warehouse.models import SLA_HOURS, get_source_table

RESULTS_SCHEMA = """
    scenario string, model_name string, rows_before bigint, rows_during bigint, affected_rows bigint,
    detected boolean, z_score double, alarmed_before boolean, status string, rows_restored bigint"""

# The quality monitor's anomaly flag and z-score columns for each incident type.
QUALITY_ALERT_COLUMNS = {
    "volume_anomaly": ("is_volume_anomaly", "z_score"),
    "null_surge": ("is_null_anomaly", "null_z_score"),
}


@dataclass(frozen=True)
class Fault:
    """A fault to inject: a change to a mart's data or schema, or an override of its age and SLA in hours.

    `affected` is a SQL predicate matching the rows that `damage` drops or sets a value to null in.
    """

    name: str
    model: str
    incident_type: str
    damage: Callable[[DataFrame], DataFrame] | None = None
    affected: str = "false"
    age_hours: int = 0
    sla_hours: int = 0

    @classmethod
    def lost_rows(cls, name: str, model: str, predicate: str) -> Fault:
        return cls(
            name,
            model,
            "volume_anomaly",
            lambda df: df.filter(f"({predicate}) IS NOT TRUE"),
            predicate,
        )

    @classmethod
    def lost_values(cls, name: str, model: str, column: str, predicate: str) -> Fault:
        nullify_expr = f"if({predicate}, NULL, {column})"
        return cls(
            name,
            model,
            "null_surge",
            lambda df: df.withColumn(column, expr(nullify_expr)),
            predicate,
        )


STANDARD_FAULTS = (
    Fault.lost_rows("volume_drop", "fact_lineitem", "order_key % 4 = 0"),
    Fault.lost_values("null_surge", "fact_orders", "customer_key", "order_key % 3 = 0"),
    Fault(
        "schema_column_rename",
        "dim_customer",
        "schema_drift",
        lambda df: df.withColumnRenamed("market_segment", "mktsegment"),
    ),
    Fault(
        "schema_type_change",
        "fact_orders",
        "schema_drift",
        lambda df: df.withColumn("total_price", df.total_price.cast("string")),
    ),
    Fault(
        "freshness_sla_breach", "fact_orders", "sla_breach", age_hours=48, sla_hours=24
    ),
)


class Alert(NamedTuple):
    is_raised: bool
    z_score: float | None = None


class FaultDrill:
    """Runs one fault against a mart built at `run_at`. `store` must be dedicated to this drill."""

    def __init__(self, store: Store, fault: Fault, backup: DataFrame, run_at: datetime):
        self.store = store
        self.fault = fault
        self.backup = backup
        self.run_at = to_naive_utc(run_at)
        self.mart = store.table(f"marts/{fault.model}", initial=backup)
        self.overrides = store.table(
            "monitoring/freshness_overrides", FRESHNESS_OVERRIDES_SCHEMA
        )
        self.incident_id: str | None = None

    def alarm_before(self) -> bool:
        """Return whether the monitor would alert before injection. For schema drift, also register the baseline."""
        if self.fault.incident_type in QUALITY_ALERT_COLUMNS:
            return self._quality_alarm(
                score_models(self.store, self._models(), self.run_at)
            ).is_raised
        if self.fault.incident_type == "sla_breach":
            return (
                check_freshness(self._catalog(), self.overrides.read(), self.run_at)
                .first()
                .is_breached
            )
        self._register_schema(self.run_at - timedelta(microseconds=1))
        return not build_drift_detections(self.store.schema_registry.read()).isEmpty()

    def inject(self) -> None:
        """Inject the fault and open its incident. Roll back the fault if either step fails."""
        severity = "CRITICAL" if self.fault.incident_type == "schema_drift" else "HIGH"
        incident_fields = {
            "incident_type": self.fault.incident_type,
            "affected_model": self.fault.model,
            "severity": severity,
        }
        try:
            self._set_fault(active=True)
            self.incident_id = submit_request(
                self.store,
                "create",
                self.run_at,
                details={"drill": self.fault.name},
                **incident_fields,
            )
        except Exception:
            self._set_fault(active=False)
            raise

    def monitor(self) -> Alert:
        """Run the production monitor on the stored data. An alert marks the incident as detected."""
        if self.fault.incident_type in QUALITY_ALERT_COLUMNS:
            return self._quality_alarm(
                monitor_quality(self.store, self._models(), self.run_at)
            )
        if self.fault.incident_type == "sla_breach":
            result = monitor_freshness(
                self.store, self._catalog(), self.overrides.read(), self.run_at
            )
            return Alert(result.checks.first().is_breached)
        self._register_schema(self.run_at)
        return Alert(not raise_current_drift(self.store, self.run_at).isEmpty())

    def undo(self) -> int:
        """Restore and verify the mart, resolve the incident and return the row count. Requires a detected fault."""
        if self.status() != "DETECTED":
            raise ValueError(
                f"The fault {self.fault.name} has not been detected, so it stays in place"
            )
        self._set_fault(active=False)
        restored = self.mart.read()
        expected, actual = (
            null_counts(self.backup).union(null_counts(restored)).collect()
        )
        if restored.dtypes != self.backup.dtypes or actual != expected:
            raise RuntimeError(
                f"{self.fault.model} differs from its backup after the restore"
            )
        submit_request(self.store, "resolve", self.run_at, incident_id=self.incident_id)
        return actual.row_count

    def status(self) -> str:
        return (
            self.store.incidents.read()
            .filter(col("incident_id") == self.incident_id)
            .first()
            .status
        )

    def _set_fault(self, active: bool) -> None:
        if self.fault.damage:
            self.mart.replace(self.fault.damage(self.backup) if active else self.backup)
            return
        override = {
            "override_id": 1,
            "model_name": self.fault.model,
            "simulated_last_updated_at": (
                self.run_at - timedelta(hours=self.fault.age_hours)
            ).isoformat(),
            "sla_hours": self.fault.sla_hours,
            "active": active,
        }
        self.overrides.replace(
            create_literal_df(self.store.spark, [override], FRESHNESS_OVERRIDES_SCHEMA)
        )

    def _models(self) -> dict[str, DataFrame]:
        return {self.fault.model: self.mart.read()}

    def _catalog(self) -> DataFrame:
        model = self.fault.model
        entry = {
            "model_name": model.upper(),
            "sla_hours": SLA_HOURS[get_source_table(model).name],
        }
        return create_literal_df(
            self.store.spark,
            [{**entry, "last_altered": self.run_at.isoformat()}],
            MODEL_CATALOG_SCHEMA,
        )

    def _register_schema(self, snapshot_at: datetime) -> None:
        register_schemas(
            self.store, describe_tables(self.store.spark, self._models()), snapshot_at
        )

    def _quality_alarm(self, scored_metrics: DataFrame) -> Alert:
        return Alert(
            *scored_metrics.select(
                *QUALITY_ALERT_COLUMNS[self.fault.incident_type]
            ).first()
        )


def run_fault_drill(
    store: Store,
    models: dict[str, DataFrame],
    run_at: datetime,
    faults: Sequence[Fault] = STANDARD_FAULTS,
) -> DataFrame:
    """Run each fault on the stored `models`, using the metric history in `store`. Return one row per fault.

    An undetected fault remains in the drill's store with status `INJECTED` for investigation.
    """
    root = f"{store.root}/drills/{uuid.uuid4().hex}"

    def run_scenario(fault: Fault) -> dict:
        drill_store = Store(
            store.spark,
            f"{root}/{fault.name}",
            quality_history=store.quality_metrics.read(),
        )
        drill = FaultDrill(drill_store, fault, models[fault.model], run_at)
        row_counts = drill.backup.selectExpr(
            "count(*) AS rows_before", f"count_if({fault.affected}) AS affected_rows"
        )
        result = {
            "scenario": fault.name,
            "model_name": fault.model.upper(),
            **row_counts.first().asDict(),
        }
        result["alarmed_before"] = drill.alarm_before()
        drill.inject()
        result["rows_during"] = drill.mart.read().count()
        result["detected"], result["z_score"] = drill.monitor()
        if result["detected"]:
            result["rows_restored"] = drill.undo()
        return {**result, "status": drill.status()}

    return create_literal_df(
        store.spark,
        run_concurrently(
            store.spark, [partial(run_scenario, fault) for fault in faults]
        ),
        RESULTS_SCHEMA,
    )
