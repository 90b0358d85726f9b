"""Lineage graph traversals, implemented as iterative joins.

A graph is a DataFrame of distinct `upstream_node` and `downstream_node` pairs. It is read many
times, so pass a stored or materialized table. It may have cycles, self-loops and high-degree nodes.

Each loop runs a few hops per Spark job, deduplicates after every hop to avoid path explosion, and
then materializes its state to the shared scratch directory. The driver collects only one scalar
per job, used as the termination check. There is no depth limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    theta_sketch_agg,
    theta_union_agg,
    xxhash64,
)

from wardhouse.operators.keyed import skew_join, union_all, semi_join, anti_join
from wardhouse.session import materialize, materialize_with_metric
from wardhouse.sources.literals import empty_table

HOPS_PER_JOB = 4

# On a deep graph, this many partial results are compacted into one table to keep query plans small.
MAX_PIECES = 8

# A theta sketch of 2^11 hashes is exact up to that size, and accurate to about 2% beyond it.
REACH_SKETCH_LG_K = 11


def nodes(graph: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as `node_id`."""
    return graph.selectExpr(
        "explode(array(upstream_node, downstream_node)) AS node_id"
    ).distinct()


def reverse_edges(graph: DataFrame) -> DataFrame:
    return graph.selectExpr(
        "downstream_node AS upstream_node", "upstream_node AS downstream_node"
    )


def get_subgraph(graph: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in the `node_id` column of `node_ids`."""
    for endpoint in ("upstream_node", "downstream_node"):
        graph = semi_join(
            graph, node_ids.selectExpr(f"node_id AS {endpoint}"), [endpoint]
        )
    return graph


def summary(graph: DataFrame) -> DataFrame:
    """Return one row with the node, edge, root and leaf counts and the maximum in- and out-degree."""
    degrees = (
        graph.selectExpr(
            "stack(2, upstream_node, 1, 0, downstream_node, 0, 1) AS (node, leaving, entering)"
        )
        .groupBy("node")
        .agg(expr("sum(leaving) AS out_degree"), expr("sum(entering) AS in_degree"))
    )
    return degrees.selectExpr(
        "count(*) AS node_count",
        "coalesce(sum(out_degree), 0) AS edge_count",
        "count_if(in_degree = 0) AS root_count",
        "count_if(out_degree = 0) AS leaf_count",
        "coalesce(max(out_degree), 0) AS max_out_degree",
        "coalesce(max(in_degree), 0) AS max_in_degree",
    )


def find_descendants(
    graph: DataFrame, start_nodes: DataFrame | None = None, route: bool = False
) -> DataFrame:
    """Return every other node reachable from each start node, with its shortest-path depth.

    `start_nodes` has the column `node_id` and defaults to all nodes. The result has `start_node`,
    `asset_node` and `depth`. With `route` it also has `via_node`: the asset's predecessor on a
    shortest path, with ties broken by the smallest node id.
    """
    seeds = (
        graph.select("upstream_node")
        if start_nodes is None
        else start_nodes.select("node_id")
    )
    frontier = (
        seeds.toDF("start_node").distinct().selectExpr("*", "start_node AS asset_node")
    )
    pair_key = ["start_node", "asset_node"]
    via_aggs = (
        [expr("min((depth, upstream_node)).upstream_node AS via_node")] if route else []
    )
    results, depth = [], 0
    while True:
        hops = []
        for _ in range(HOPS_PER_JOB):
            depth += 1
            reached = _traverse_edges(frontier, "asset_node", graph).filter(
                "start_node != asset_node"
            )
            hops.append(reached.withColumn("depth", lit(depth)))
            frontier = reached.select(pair_key).distinct()
        shortest_paths = (
            union_all(hops)
            .groupBy(pair_key)
            .agg(expr("min(depth) AS depth"), *via_aggs)
        )
        if results:
            shortest_paths = shortest_paths.join(
                union_all(results).select(pair_key), pair_key, "left_anti"
            )
        new_pairs, max_depth = materialize_with_metric(shortest_paths, F.max("depth"))
        results.append(new_pairs)
        if max_depth != depth:
            return union_all(results)
        if len(results) == MAX_PIECES:
            results = [materialize(union_all(results))]
        frontier = new_pairs.filter(f"depth = {depth}").select(pair_key)


def find_leaf_ancestors(graph: DataFrame) -> DataFrame:
    """Return the ancestors of each leaf node, with the next hop on their shortest path to it."""
    leaves = anti_join(
        graph.selectExpr("downstream_node AS node_id"),
        graph.selectExpr("upstream_node AS node_id"),
        ["node_id"],
    )
    return find_descendants(
        reverse_edges(graph), materialize(leaves), route=True
    ).selectExpr(
        "start_node AS asset_node",
        "asset_node AS upstream_node",
        "depth",
        "via_node AS next_node",
        "startswith(asset_node, 'source.') AS is_source",
    )


def compute_reach(graph: DataFrame, start_nodes: DataFrame | None = None) -> DataFrame:
    """Return the exact `child_count`, `descendant_count` and `max_depth` of each start node."""
    indexed_starts = _index_start_nodes(
        nodes(graph) if start_nodes is None else start_nodes
    )
    partials = [
        indexed_starts.selectExpr(
            "start", "0L AS child_count", "0L AS descendant_count", "0 AS max_depth"
        )
    ]

    def merge_partials() -> DataFrame:
        aggs = [F.sum("child_count"), F.sum("descendant_count"), F.max("max_depth")]
        return (
            union_all(partials).groupBy("start").agg(*aggs).toDF(*partials[0].columns)
        )

    for reached in _multi_source_bfs(graph, indexed_starts):
        if len(partials) == MAX_PIECES:
            partials = [materialize(merge_partials())]
        counts = _explode_start_bitmask(reached).selectExpr(
            "start", "bigint(depth = 1)", "1L", "depth"
        )
        partials.append(counts.toDF(*partials[0].columns))
    return indexed_starts.join(merge_partials(), "start").drop("start")


def compute_pairwise_distances(graph: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Like `find_descendants`, but only for pairs within `node_ids`. Paths may pass through any node."""
    ancestors = _propagate_until_converged(
        node_ids.selectExpr("node_id", "true AS value").distinct(),
        reverse_edges(graph),
        F.max,
    )
    subgraph = materialize(
        semi_join(
            graph,
            ancestors.selectExpr("node_id AS downstream_node"),
            ["downstream_node"],
        )
    )
    indexed_starts = _index_start_nodes(node_ids)
    distances = _explode_start_bitmask(
        semi_join(
            union_all(_multi_source_bfs(subgraph, indexed_starts)),
            indexed_starts,
            ["node_id"],
        )
    )
    return skew_join(
        distances, indexed_starts.toDF("start_node", "start"), ["start"]
    ).selectExpr("start_node", "node_id AS asset_node", "depth")


def estimate_reach(graph: DataFrame) -> DataFrame:
    """Return each node's exact `child_count` and estimated descendant count, `approx_descendants`.

    Each node keeps a bounded theta sketch of the nodes it reaches, and merges in its children's
    sketches until convergence (the neighbourhood function of Palmer, Gibbons and Faloutsos, 2002).
    The cost scales with the number of edges, not the number of reachable pairs.
    """
    sketches = (
        nodes(graph)
        .groupBy("node_id")
        .agg(theta_sketch_agg(xxhash64("node_id"), REACH_SKETCH_LG_K).alias("value"))
    )
    converged = _propagate_until_converged(
        sketches,
        reverse_edges(graph),
        lambda column: theta_union_agg(column, REACH_SKETCH_LG_K),
    )
    child_counts = (
        graph.filter("upstream_node != downstream_node")
        .groupBy(expr("upstream_node AS node_id"))
        .count()
    )
    return converged.join(child_counts, "node_id", "left").selectExpr(
        "node_id",
        "coalesce(count, 0) AS child_count",
        "greatest(theta_sketch_estimate(value) - 1, count) AS approx_descendants",
    )


def compute_rebuild_waves(graph: DataFrame, changed_nodes: DataFrame) -> DataFrame:
    """Return `changed_nodes` and their descendants, each with the `wave` in which it can be rebuilt.

    A node's wave is the length of the longest walk to it from a changed node. For nodes on or
    downstream of a cycle that length is unbounded, and the wave is null.
    """
    seeds = changed_nodes.selectExpr("node_id", "true AS value").distinct()
    affected = _propagate_until_converged(seeds, graph, F.max).select("node_id")
    # The nodes reachable in exactly n hops are a subset of those reachable in n - 1, so the
    # frontier shrinks with every hop until only nodes on or downstream of a cycle remain.
    levels = [affected.selectExpr("node_id", "0 AS wave")]
    frontier, wave = affected, 0
    while True:
        hops = [frontier.selectExpr("node_id", f"{wave} AS wave")]
        for _ in range(HOPS_PER_JOB):
            wave += 1
            frontier = (
                _traverse_edges(frontier, "node_id", graph).select("node_id").distinct()
            )
            hops.append(frontier.selectExpr("node_id", f"{wave} AS wave"))
        level, finalized_count = materialize_with_metric(
            union_all(hops).groupBy("node_id").agg(expr("max(wave) AS wave")),
            expr(f"count_if(wave = {wave - 1})"),
        )
        levels.append(level)
        if not finalized_count:
            break
        frontier = level.filter(f"wave = {wave}").select("node_id")
    combined = union_all(levels).unionByName(seeds, allowMissingColumns=True)
    return combined.groupBy("node_id").agg(
        expr("any(value) IS TRUE AS is_changed"),
        expr(f"nullif(max(wave), {wave}) AS wave"),
    )


def find_cycles(graph: DataFrame) -> DataFrame:
    """Return the nodes that lie on a cycle, grouped by strongly connected component.

    `cycle_group` is the component's smallest node id. Each node is labelled with its smallest
    ancestor and its smallest descendant. If the two are equal, it is in that node's component.
    An edge between different labels cannot be on a cycle and is removed, and the remaining graph
    is relabelled. Node pairs are never enumerated, so the cost of a large component scales with
    its edge count.
    """
    components = [empty_table(graph.sparkSession, "node_id string, cycle_group string")]
    while True:
        graph, edge_count = _prune_roots_and_leaves(graph)
        if not edge_count:
            break
        labels = _compute_min_reachable_labels(graph)
        for endpoint in ("upstream_node", "downstream_node"):
            graph = skew_join(
                graph, labels.toDF(endpoint, f"{endpoint}_label"), [endpoint]
            )
        same_label_edges = graph.filter(
            "upstream_node_label = downstream_node_label"
        ).select("upstream_node", "downstream_node", "upstream_node_label.*")
        same_label_edges, unresolved_count = materialize_with_metric(
            same_label_edges, expr("count_if(ancestor != descendant)")
        )
        component_edges = same_label_edges.filter("ancestor = descendant")
        components.append(
            component_edges.selectExpr(
                "upstream_node AS node_id", "ancestor AS cycle_group"
            )
        )
        if not unresolved_count:
            break
        graph = same_label_edges.filter("ancestor != descendant").select(
            "upstream_node", "downstream_node"
        )
    cycle_nodes = union_all(components).distinct()
    group_sizes = cycle_nodes.groupBy("cycle_group").agg(expr("count(*) AS group_size"))
    return skew_join(cycle_nodes, group_sizes, ["cycle_group"])


def _traverse_edges(rows: DataFrame, node_column: str, graph: DataFrame) -> DataFrame:
    """Advance each row one hop along every outgoing edge; `upstream_node` holds its previous node."""
    keyed = rows.withColumnRenamed(node_column, "upstream_node")
    joined = skew_join(keyed, graph, ["upstream_node"])
    return joined.withColumnRenamed("downstream_node", node_column)


def _index_start_nodes(start_nodes: DataFrame) -> DataFrame:
    """Assign a `start` index in node id order, so that nodes of one project share bitmask words."""
    ordered = start_nodes.select("node_id").distinct().orderBy("node_id")
    return materialize(ordered.withColumn("start", monotonically_increasing_id()))


def _multi_source_bfs(
    graph: DataFrame, indexed_starts: DataFrame
) -> Iterator[DataFrame]:
    """Run a bit-parallel breadth-first search with 64 start nodes per `word`.

    In each yielded row, the `lanes` bitmask marks the start nodes that first reach `node_id` at `depth`.
    Node pairs are never stored. One row covers all of a word's start nodes that have visited a node, and a
    word's rows are dropped once all of its searches have finished (Then et al., "The More the Merrier").
    """
    visited = indexed_starts.selectExpr(
        "start div 64 AS word", "node_id", "shiftleft(1L, int(start % 64)) AS lanes"
    )
    frontier, depth, state_key = visited, 0, ["word", "node_id"]
    hop_numbers = range(1, HOPS_PER_JOB + 1)
    while True:
        hops = [visited.withColumn("hop", lit(0))]
        for hop in hop_numbers:
            frontier = (
                _traverse_edges(frontier, "node_id", graph)
                .groupBy(state_key)
                .agg(expr("bit_or(lanes) AS lanes"))
            )
            hops.append(frontier.withColumn("hop", lit(hop)))
        cumulative_masks = [
            expr(f"bit_or(if(hop <= {hop}, lanes, 0)) AS by_{hop}")
            for hop in (0, *hop_numbers)
        ]
        frontier_mask = f"by_{HOPS_PER_JOB} ^ by_{HOPS_PER_JOB - 1}"
        state, has_frontier = materialize_with_metric(
            union_all(hops).groupBy(state_key).agg(*cumulative_masks),
            expr(f"any({frontier_mask} != 0)"),
        )
        stack_args = ", ".join(
            f"{depth + hop}, by_{hop} ^ by_{hop - 1}" for hop in hop_numbers
        )
        yield state.selectExpr(
            *state_key, f"stack({HOPS_PER_JOB}, {stack_args}) AS (depth, lanes)"
        ).filter("lanes != 0")
        if not has_frontier:
            return
        depth += HOPS_PER_JOB
        frontier = state.selectExpr(*state_key, f"{frontier_mask} AS lanes").filter(
            "lanes != 0"
        )
        visited = semi_join(
            state.selectExpr(*state_key, f"by_{HOPS_PER_JOB} AS lanes"),
            frontier,
            ["word"],
        )


def _explode_start_bitmask(reached: DataFrame) -> DataFrame:
    """Explode `lanes` into one row per `start`, to be pipelined into an aggregation or join."""
    set_bits = reached.selectExpr("*", "explode(sequence(0, 63)) AS lane").filter(
        "bit_get(lanes, lane) = 1"
    )
    return set_bits.selectExpr("64 * word + lane AS start", "node_id", "depth")


def _propagate_until_converged(
    initial_values: DataFrame, graph: DataFrame, merge: Callable[[str], Column]
) -> DataFrame:
    """Propagate each node's `value` along the edges, merging incoming values, until none changes.

    `merge` must be an order-independent, idempotent aggregate. Only values that changed in the
    previous iteration are propagated.
    """
    state = initial_values.selectExpr("node_id", "value", "true AS changed")
    while True:
        messages = state.filter("changed").select("node_id", "value")
        hops = []
        for _ in range(HOPS_PER_JOB):
            incoming = _traverse_edges(messages, "node_id", graph)
            messages = incoming.groupBy("node_id").agg(merge("value").alias("value"))
            hops.append(messages)
        # Earlier hops have already been propagated, so only updates from the last hop count as changes.
        propagated = union_all([state.drop("changed"), *hops[:-1]]).selectExpr(
            "*", "value AS known"
        )
        merged = (
            propagated.unionByName(hops[-1], allowMissingColumns=True)
            .groupBy("node_id")
            .agg(merge("value").alias("value"), merge("known").alias("known"))
            .selectExpr("node_id", "value", "NOT value <=> known AS changed")
        )
        state, changed_count = materialize_with_metric(merged, count_if("changed"))
        if not changed_count:
            return state.drop("changed")


def _prune_roots_and_leaves(graph: DataFrame) -> tuple[DataFrame, int]:
    """Repeatedly remove edges from roots or to leaves, until a pass removes less than 20% of the edges."""
    previous_count = None
    while True:
        internal_nodes = (
            graph.selectExpr(
                "stack(2, upstream_node, true, downstream_node, false) AS (node_id, leaving)"
            )
            .groupBy("node_id")
            .agg(expr("any(leaving) AND any(NOT leaving) AS is_inner"))
            .filter("is_inner")
        )
        graph, edge_count = materialize_with_metric(
            get_subgraph(graph, internal_nodes), count("*")
        )
        if not edge_count or (
            previous_count is not None and edge_count > 0.8 * previous_count
        ):
            return graph, edge_count
        previous_count = edge_count


def _compute_min_reachable_labels(graph: DataFrame) -> DataFrame:
    """Label each node with a struct of its smallest `ancestor` and `descendant`, including itself."""
    # Take the disjoint union of the graph and its reverse, so that one loop computes both labels.
    combined_graph = graph.selectExpr("""stack(2,
        (upstream_node AS id, true AS down), (downstream_node AS id, true AS down),
        (downstream_node AS id, false AS down), (upstream_node AS id, false AS down)
    ) AS (upstream_node, downstream_node)""")
    min_labels = _propagate_until_converged(
        nodes(combined_graph).selectExpr("node_id", "node_id.id AS value"),
        combined_graph,
        F.min,
    )
    return min_labels.groupBy("node_id.id").agg(expr("""struct(
            min(value) FILTER (WHERE node_id.down) AS ancestor,
            min(value) FILTER (WHERE NOT node_id.down) AS descendant) AS label"""))
