"""Extract lineage from build manifests: JSON documents that list a project's nodes and dependencies.

A manifest is readable if it parses as a JSON object with a `nodes` object. Only model and
snapshot nodes are tracked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col, expr, lag, lead

from wardhouse.functions.json_objects import parse_json_object
from wardhouse.operators.keyed import get_latest_per_key, skew_join
from wardhouse.operators.layout import add_column_without_pushdown
from wardhouse.operators.series import apply_series_window
from wardhouse.session import materialize

BUILD_ORDER = ["built_at", "manifest_id"]

# Only these fields are read. The parser skips all others.
MANIFEST_SCHEMA = """struct<nodes map<string, struct<
    name string, resource_type string, schema string, database string,
    columns map<string, struct<>>, depends_on struct<nodes array<string>>>>>"""

TRACKED_NODES_SQL = """transform(
    filter(map_entries(document.nodes), n -> n.value.resource_type IN ('model', 'snapshot')),
    n -> struct(
        n.key AS node_id,
        n.value.name AS node_name,
        n.value.resource_type AS resource_type,
        coalesce(n.value.schema, '') AS schema_name,
        coalesce(n.value.database, '') AS database_name,
        coalesce(map_keys(n.value.columns), array()) AS columns,
        n.value.depends_on.nodes AS depends_on))"""


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse `manifest_json` into `nodes`, an array of tracked nodes that is null if unreadable."""
    document = parse_json_object(col("manifest_json"), MANIFEST_SCHEMA)
    parsed = add_column_without_pushdown(manifests, "document", document)
    return parsed.selectExpr(
        "project_name", *BUILD_ORDER, f"{TRACKED_NODES_SQL} AS nodes"
    )


def unreadable_manifests(parsed: DataFrame) -> DataFrame:
    """Return the unreadable manifests. `hides_changes` flags those with no later readable build."""
    latest_readable = (
        parsed.filter("nodes IS NOT NULL")
        .groupBy("project_name")
        .agg(expr("max((built_at, manifest_id)) AS current"))
    )
    return skew_join(
        parsed.filter("nodes IS NULL"), latest_readable, ["project_name"], "left"
    ).selectExpr(
        "manifest_id",
        "project_name",
        "built_at",
        "current.manifest_id AS current_manifest_id",
        "(current > (built_at, manifest_id)) IS NOT TRUE AS hides_changes",
    )


def get_current_manifests(parsed: DataFrame) -> DataFrame:
    """Return the latest readable manifest for each project."""
    return get_latest_per_key(
        parsed.filter("nodes IS NOT NULL"), ["project_name"], BUILD_ORDER
    )


def extract_manifest_nodes(parsed: DataFrame) -> DataFrame:
    """Return one row per manifest and tracked node."""
    return parsed.selectExpr("project_name", "inline(nodes)").drop("depends_on")


def extract_manifest_edges(parsed: DataFrame) -> DataFrame:
    """Return one row per declared dependency of a tracked node, even if no manifest defines it."""
    return (
        parsed.selectExpr("project_name", "manifest_id", "inline(nodes)")
        .selectExpr(
            "project_name",
            "manifest_id",
            "explode(depends_on) AS upstream_node",
            "node_id AS downstream_node",
        )
        .filter("upstream_node IS NOT NULL")
    )


def build_lineage_graph(manifests: DataFrame) -> DataFrame:
    """Return the distinct edges of all projects' current manifests, materialized for reuse."""
    edges = extract_manifest_edges(get_current_manifests(parse_manifests(manifests)))
    return materialize(edges.select("upstream_node", "downstream_node").distinct())


def compute_lineage_changes(parsed: DataFrame) -> DataFrame:
    """Return the edges added or removed between consecutive readable manifests of each project."""

    def add_adjacent_ids(builds: DataFrame, window: WindowSpec) -> DataFrame:
        return builds.withColumns(
            {
                "previous_id": lag("manifest_id").over(window),
                "next_id": lead("manifest_id").over(window),
            }
        )

    readable = materialize(parsed.filter("nodes IS NOT NULL"))
    builds = apply_series_window(
        readable.drop("nodes"),
        ["project_name"],
        BUILD_ORDER,
        add_adjacent_ids,
        before=1,
        after=1,
    )
    # Each edge is compared twice: against the previous build and against the next build.
    comparisons_sql = """inline(array(
        struct(manifest_id AS later_id, previous_id AS earlier_id, true AS is_later),
        struct(next_id AS later_id, manifest_id AS earlier_id, false AS is_later)))"""
    return (
        extract_manifest_edges(readable)
        .join(builds.drop("project_name"), "manifest_id")
        .selectExpr("project_name", "upstream_node", "downstream_node", comparisons_sql)
        .filter("later_id IS NOT NULL AND earlier_id IS NOT NULL")
        .groupBy(
            "later_id", "upstream_node", "downstream_node", "project_name", "earlier_id"
        )
        .agg(expr("any(is_later) AS in_later"), expr("any(NOT is_later) AS in_earlier"))
        .filter("in_later != in_earlier")
        .selectExpr(
            "later_id AS manifest_id",
            "upstream_node",
            "downstream_node",
            "project_name",
            "earlier_id AS previous_manifest_id",
            "if(in_later, 'edge_added', 'edge_removed') AS change_type",
        )
    )
