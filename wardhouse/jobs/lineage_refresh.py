"""Rebuild the stored lineage from each project's current manifest.

Nodes and edges are stored as two row kinds in one table, so they are replaced atomically.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardhouse.functions.times import timestamp_literal
from wardhouse.jobs.store import Store, make_run_label
from wardhouse.operators import manifests as lineage
from wardhouse.session import run_concurrently, materialize

# Columns of each row kind, keyed by its published view name.
LINEAGE_COLUMNS = {
    "lineage_nodes": [
        "project_name",
        "node_id",
        "node_name",
        "resource_type",
        "schema_name",
        "database_name",
        "columns",
        "captured_at",
    ],
    "lineage_edges": ["project_name", "upstream_node", "downstream_node", "parsed_at"],
}


@dataclass(frozen=True)
class LineageRefreshResult:
    """The stored nodes and edges, and the manifests that could not be parsed."""

    nodes: DataFrame
    edges: DataFrame
    unreadable: DataFrame


def refresh_lineage(
    store: Store, manifests: DataFrame, run_at: datetime
) -> LineageRefreshResult:
    """Parse each manifest once, overwrite and publish the nodes and edges, and report unreadable manifests."""
    parsed = materialize(lineage.parse_manifests(manifests))
    current_manifests = lineage.get_current_manifests(parsed)
    run_ts = timestamp_literal(run_at)
    nodes = lineage.extract_manifest_nodes(current_manifests).withColumns(
        {"captured_at": run_ts, "kind": lit("lineage_nodes")}
    )
    edges = lineage.extract_manifest_edges(current_manifests).withColumns(
        {"parsed_at": run_ts, "kind": lit("lineage_edges")}
    )
    report_table = store.reports("unreadable_manifests")
    outputs = {
        store.lineage: nodes.unionByName(
            edges.drop("manifest_id"), allowMissingColumns=True
        ),
        report_table: lineage.unreadable_manifests(parsed),
    }
    label = make_run_label("lineage", run_at)
    run_concurrently(
        store.spark,
        [partial(table.replace, df, label) for table, df in outputs.items()],
    )
    publish_lineage(store)
    return LineageRefreshResult(
        *[read_lineage(store, kind) for kind in LINEAGE_COLUMNS], report_table.read()
    )


def publish_lineage(store: Store) -> None:
    """Publish `lineage_nodes` and `lineage_edges` as views over the `lineage` table."""
    store.publisher.table("lineage", store.lineage)
    table_name = store.publisher.full_name("lineage")
    for kind, columns in LINEAGE_COLUMNS.items():
        store.publisher.query(
            kind, f"SELECT {', '.join(columns)} FROM {table_name} WHERE kind = '{kind}'"
        )


def read_lineage(store: Store, kind: str) -> DataFrame:
    """Read the stored `lineage_nodes` or `lineage_edges`."""
    return (
        store.lineage.read().filter(col("kind") == kind).select(LINEAGE_COLUMNS[kind])
    )


def read_lineage_graph(store: Store) -> DataFrame:
    """Return the distinct lineage edges, materialized for graph traversal."""
    return materialize(
        read_lineage(store, "lineage_edges")
        .select("upstream_node", "downstream_node")
        .distinct()
    )
