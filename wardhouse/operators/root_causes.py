"""Trace stale and anomalous nodes up the lineage graph to their root causes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardhouse.operators import graph as graphs
from wardhouse.operators.impact import map_models_to_nodes
from wardhouse.operators.keyed import skew_join, anti_join
from wardhouse.session import materialize


def find_stale_roots(graph: DataFrame, freshness: DataFrame) -> DataFrame:
    """Pair each stale node with every root that reaches it through stale nodes only.

    A root is a stale node with no stale parent other than itself. It is paired with itself at depth 0.
    """
    stale_nodes = materialize(
        map_models_to_nodes(graph, freshness.filter("is_breached").select("model_name"))
    )
    stale_edges = materialize(
        graphs.get_subgraph(
            graph.filter("upstream_node != downstream_node"), stale_nodes
        )
    )
    roots = anti_join(
        stale_nodes, stale_edges.selectExpr("downstream_node AS node_id"), ["node_id"]
    )
    descendants = graphs.find_descendants(stale_edges, roots).selectExpr(
        "asset_node AS stale_node", "start_node AS root_node", "depth"
    )
    return descendants.unionByName(
        roots.selectExpr("node_id AS stale_node", "node_id AS root_node", "0 AS depth")
    )


def find_anomaly_origins(graph: DataFrame, anomalous_runs: DataFrame) -> DataFrame:
    """For each day and anomalous node, count the ancestors that were also anomalous and find the farthest.

    A node without such ancestors is its own `suspected_origin`, at depth 0.
    """
    anomaly_dates = anomalous_runs.groupBy(expr("upper(model_name) AS model_name")).agg(
        expr("collect_set(date(collected_at)) AS days")
    )
    anomalous_nodes = materialize(map_models_to_nodes(graph, anomaly_dates))
    # Traverse the graph once per node rather than once per day, then intersect the dates.
    pairs = graphs.compute_pairwise_distances(graph, anomalous_nodes)
    pairs = skew_join(pairs, anomalous_nodes.toDF("asset_node", "days"), ["asset_node"])
    pairs = skew_join(
        pairs, anomalous_nodes.toDF("start_node", "start_days"), ["start_node"]
    )
    upstream_origins = pairs.selectExpr(
        "explode(array_intersect(days, start_days)) AS run_date",
        "asset_node AS node_id",
        "start_node AS origin",
        "depth",
    )
    self_origins = anomalous_nodes.selectExpr(
        "explode(days) AS run_date", "node_id", "node_id AS origin", "0 AS depth"
    )
    return (
        self_origins.unionByName(upstream_origins)
        .groupBy("run_date", "node_id")
        .agg(
            expr("count_if(depth > 0) AS anomalous_ancestors"),
            expr("min_by(origin, (-depth, origin)) AS suspected_origin"),
            expr("max(depth) AS origin_depth"),
        )
    )
