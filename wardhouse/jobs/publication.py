"""Publish a store's tables to the catalog so that dashboards and other sessions can query them by name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.text import quoted, sql_string
from wardhouse.jobs.lineage_refresh import publish_lineage
from wardhouse.jobs.store import Store
from wardhouse.jobs.warehouse_build import publish_staging_view
from wardhouse.session import run_concurrently
from wardhouse.warehouse.models import MARTS, SNAPSHOTS, STAGING_MODELS


def publish_monitoring(store: Store) -> None:
    """Publish the store's existing metric, schema, check and incident tables as views."""
    tables = {
        "quality_metrics": store.quality_metrics,
        "column_metrics": store.column_metrics,
        "schema_registry": store.schema_registry,
        "freshness_checks": store.freshness_checks,
        "mart_tests": store.mart_tests,
        "incidents": store.incidents,
    }
    existing_tables = {
        name: table
        for name, table in tables.items()
        if table.exists() or table.initial is not None
    }
    run_concurrently(
        store.spark,
        [
            partial(store.publisher.view, name, table)
            for name, table in existing_tables.items()
        ],
    )


def publish_store(store: Store) -> None:
    """Publish the whole store, including staged extracts, e.g. to populate a new catalog."""
    publisher = store.publisher
    for name, table in STAGING_MODELS.items():
        if (raw := store.raw(table)).exists():
            publish_staging_view(store, name, raw)
        if (staged := store.staging.table(table.name)).partitions():
            publisher.view(f"staged_{table.name}", staged)
    for name in MARTS:
        if (mart := store.mart(name)).exists():
            publisher.table(name, mart)
    for snapshot in SNAPSHOTS:
        if (history := store.history(snapshot)).exists():
            publisher.view(snapshot.name, history)
    if store.lineage.exists():
        publish_lineage(store)
    publish_monitoring(store)


def count_published_rows(
    spark: SparkSession, database: str, object_names: list[str]
) -> DataFrame:
    """Return the `row_count` of each `object_name`, queried with plain SQL in the given session."""
    count_queries = [
        f"SELECT {sql_string(name)} AS object_name, count(*) AS row_count FROM {quoted(database)}.{quoted(name)}"
        for name in object_names
    ]
    return spark.sql(" UNION ALL ".join(count_queries))
