"""Queries on the build manifests and the lineage graph that they define."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.jobs.lineage_refresh import refresh_lineage
from wardhouse.operators import graph, manifests
from wardhouse.plans.inputs import RUN_AT, Inputs
from wardhouse.session import materialize


def lineage_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Rebuild the stored lineage from the current manifests and return the stored edges."""
    inputs = Inputs(spark, data_dir)
    return refresh_lineage(inputs.new_store(), inputs["manifests"], run_at).edges


def lineage_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models and snapshots defined in the current manifests."""
    nodes_df = manifests.extract_manifest_nodes(
        manifests.get_current_manifests(_load_parsed_manifests(spark, data_dir))
    )
    return nodes_df.selectExpr(
        "* EXCEPT (columns)",
        "array_join(columns, ',') AS column_names",
        "size(columns) AS column_count",
    )


def unreadable_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifests that fail to parse, flagging those that leave their project's lineage stale."""
    return manifests.unreadable_manifests(
        materialize(_load_parsed_manifests(spark, data_dir))
    )


def lineage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependencies added or removed by each build of a project."""
    return manifests.compute_lineage_changes(_load_parsed_manifests(spark, data_dir))


def lineage_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage graph's node, edge, root and leaf counts and maximum degrees in one row."""
    return graph.summary(Inputs(spark, data_dir).graph())


def downstream_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's downstream assets and their distance from it."""
    return graph.find_descendants(Inputs(spark, data_dir).graph())


def upstream_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leaf asset's upstream models and sources, with the next hop on a shortest path to it."""
    return graph.find_leaf_ancestors(Inputs(spark, data_dir).graph())


def lineage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's child count, descendant count and maximum descendant depth."""
    return graph.compute_reach(Inputs(spark, data_dir).graph())


def approx_lineage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's descendant count without enumerating node pairs."""
    return graph.estimate_reach(Inputs(spark, data_dir).graph())


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes in dependency cycles, grouped by strongly connected component."""
    return graph.find_cycles(Inputs(spark, data_dir).graph())


def _load_parsed_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.parse_manifests(Inputs(spark, data_dir)["manifests"])
