"""Storage layout of the tables that the jobs read and write."""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.times import to_naive_utc
from wardhouse.operators.layout import NewColumn, add_missing_columns
from wardhouse.sources import schemas
from wardhouse.sources.files import HadoopDirectory
from wardhouse.sources.publishing import CatalogPublisher
from wardhouse.sources.staging import StagingArea
from wardhouse.sources.tables import StoredTable
from wardhouse.warehouse.extracts import get_raw_schema
from wardhouse.warehouse.models import SnapshotSpec
from wardhouse.warehouse.tables import SourceTable

# Columns added since the original metric table schema, with defaults for existing rows.
ADDED_METRIC_COLUMNS = (
    NewColumn("max_null_rate", "double", "0"),
    NewColumn("max_null_column", "string"),
    NewColumn("z_score", "double"),
    NewColumn("is_volume_anomaly", "boolean", "false"),
    NewColumn("is_null_anomaly", "boolean", "false"),
)


def make_run_label(job_name: str, run_at: datetime) -> str:
    """Return the batch label for a run's writes. A retry has the same run time, so it finds its earlier output."""
    return f"{job_name}-{to_naive_utc(run_at):%Y%m%dT%H%M%S%f}"


class Store:
    """The tables of one warehouse under a single root directory. Each is created on first write.

    `incidents`, `quality_history` and `schema_registry` are existing tables used as initial data.
    They are never modified, and are read in place until the store's table is first published,
    which copies them into the store. Pass them on every run.

    Jobs publish their tables to the catalog's `database`. Its default name is derived from a hash of the root path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        database: str | None = None,
        incidents: DataFrame | None = None,
        quality_history: DataFrame | None = None,
        schema_registry: DataFrame | None = None,
    ):
        if quality_history is not None:
            quality_history = add_missing_columns(quality_history, ADDED_METRIC_COLUMNS)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.staging = StagingArea(spark, f"{self.root}/staging")
        self.database = (
            database or f"wardhouse_{sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.publisher = CatalogPublisher(
            spark, self.database, HadoopDirectory(spark, self.root).uri("catalog")
        )
        self.lineage = self.table("lineage")
        self.schema_registry = self.table(
            "monitoring/schema_registry",
            schemas.SCHEMA_REGISTRY_SCHEMA,
            initial=schema_registry,
        )
        self.quality_metrics = self.table(
            "monitoring/quality_metrics",
            schemas.QUALITY_METRICS_SCHEMA,
            initial=quality_history,
        )
        self.column_metrics = self.table(
            "monitoring/column_metrics", schemas.COLUMN_METRICS_SCHEMA
        )
        self.freshness_checks = self.table("monitoring/freshness_checks")
        self.mart_tests = self.table("monitoring/mart_tests")
        self.incidents = self.table(
            "incidents/state",
            schemas.INCIDENTS_SCHEMA,
            keys=["incident_id"],
            initial=incidents,
        )
        self.detections = self.table("incidents/detections", schemas.DETECTIONS_SCHEMA)
        self.requests = self.table(
            "incidents/requests", schemas.REQUEST_OUTCOMES_SCHEMA
        )

    def table(self, name: str, schema: str | None = None, **options) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", schema, **options)

    def raw(self, table: SourceTable) -> StoredTable:
        """Return a raw table. It is read with the full schema, so missing audit columns appear as nulls."""
        return self.table(
            f"raw/{table.name}", get_raw_schema(table), keys=table.raw_key
        )

    def mart(self, name: str) -> StoredTable:
        return self.table(f"marts/{name}")

    def history(self, snapshot: SnapshotSpec) -> StoredTable:
        return self.table(
            f"snapshots/{snapshot.name}", keys=[snapshot.key, "valid_from"]
        )

    def reports(
        self, name: str, schema: str | None = None, partition_by: str | None = None
    ) -> StoredTable:
        """Return a report table stored as JSON Lines."""
        return self.table(
            f"reports/{name}", schema, file_format="json", partition_by=partition_by
        )
