"""Input tables for the named queries, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.jobs.store import Store
from wardhouse.operators.drift import schema_drift
from wardhouse.operators.freshness import check_freshness
from wardhouse.operators.manifests import build_lineage_graph
from wardhouse.session import create_scratch_path
from wardhouse.sources import schemas
from wardhouse.warehouse.extracts import build_raw_null_patterns, build_raw_rows
from wardhouse.warehouse.models import WarehouseModels
from wardhouse.warehouse.tables import SOURCE_TABLES, SourceTable

# Default timestamp of the daily run, used when a query is not given one.
RUN_AT = datetime(2025, 4, 1)

DECLARED_SCHEMAS = {
    **{f"src_{table.name}": table.extract_schema for table in SOURCE_TABLES},
    "manifests": schemas.MANIFESTS_SCHEMA,
    "model_catalog": schemas.MODEL_CATALOG_SCHEMA,
    "schema_registry": schemas.SCHEMA_REGISTRY_SCHEMA,
    "quality_history": schemas.QUALITY_HISTORY_SCHEMA,
    "freshness_overrides": schemas.FRESHNESS_OVERRIDES_SCHEMA,
    "incidents": schemas.INCIDENTS_SCHEMA,
    "incident_requests": schemas.INCIDENT_REQUESTS_SCHEMA,
}


class Inputs:
    """Reads the tables in a data directory and builds the derived DataFrames that queries share."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids a Spark job for schema inference."""
        return self.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(self.path(name))

    def discover(self, name: str) -> DataFrame:
        """Read any table, inferring the schema from its files."""
        return self.spark.read.parquet(self.path(name))

    def extract(self, table: SourceTable) -> DataFrame:
        """Read all daily extracts of a source table."""
        return self[f"src_{table.name}"]

    def extracts(self, *tables: SourceTable) -> dict[str, DataFrame]:
        return {table.name: self.extract(table) for table in tables or SOURCE_TABLES}

    def raw(self, table: SourceTable) -> DataFrame:
        return build_raw_rows(self.extract(table), table)

    def models(self) -> WarehouseModels:
        return WarehouseModels(self.raw)

    def model_null_patterns(self) -> WarehouseModels:
        """Return the models reduced to keys and null patterns, which are much cheaper to profile."""
        return WarehouseModels(
            lambda table: build_raw_null_patterns(self.extract(table), table)
        )

    def graph(self) -> DataFrame:
        return build_lineage_graph(self["manifests"])

    def drift(self) -> DataFrame:
        return schema_drift(self["schema_registry"])

    def freshness(self, checked_at: datetime) -> DataFrame:
        return check_freshness(
            self["model_catalog"], self["freshness_overrides"], checked_at
        )

    def new_store(self, *seed_tables: str) -> Store:
        """Create a new store in the scratch directory, seeded with the named input tables."""
        root = create_scratch_path(self.spark, "store")
        store = Store(self.spark, root, **{name: self[name] for name in seed_tables})
        store.staging.create()
        return store
