"""Check the graph traversals against pure-Python reference implementations."""

import random

import pytest

from tests.support import (
    data_dir,
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
    table,
)
from wardhouse.operators import graph as graphs
from wardhouse.plans import lineage, lineage_sql

EDGES_SCHEMA = "upstream_node string, downstream_node string"


def generate_random_edges(seed, node_count, edge_count):
    randrange = random.Random(seed).randrange
    return {
        (f"n{randrange(node_count)}", f"n{randrange(node_count)}")
        for _ in range(edge_count)
    }


GRAPH_SHAPES = {
    "shortcut": {
        ("a", "b"),
        ("b", "c"),
        ("a", "c"),
        ("d", "d"),
        ("e", "f"),
        ("f", "e"),
        ("a", "f"),
    },
    "lasso": {(f"n{n:02}", f"n{n + 1:02}") for n in range(18)} | {("n18", "n09")},
    "rings": {(f"{r}{n}", f"{r}{(n + 1) % 3}") for r in "abc" for n in range(3)}
    | {("a0", "x"), ("x", "b1"), ("b2", "c0")},
    **{
        f"random{seed}": generate_random_edges(seed, 40, 30 + 15 * seed)
        for seed in range(4)
    },
}

# Combine the shapes as disjoint subgraphs of one graph so that each traversal only has to run once.
GRAPHS = {
    "empty": set(),
    "all shapes": {
        (f"{shape}.{a}", f"{shape}.{b}")
        for shape, edges in GRAPH_SHAPES.items()
        for a, b in edges
    },
}


def reference_hop_distances(edges, start):
    """Return the BFS distance to each node reachable from `start`, including `start` itself if it is on a cycle."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            child
            for parent, child in edges
            if parent in frontier and child not in distances
        }
        distances.update(dict.fromkeys(frontier, depth))
    return distances


@pytest.fixture(params=GRAPHS)
def case(request, spark):
    edges = GRAPHS[request.param]
    distances = {
        node: reference_hop_distances(edges, node) for edge in edges for node in edge
    }
    return table(spark, EDGES_SCHEMA, edges), edges, distances


def test_descendants_have_shortest_path_depth(case):
    graph, edges, distances = case

    def get_predecessor(start, node, depth):
        hops = {**distances[start], start: 0}
        return min(
            parent
            for parent, child in edges
            if child == node and hops.get(parent) == depth - 1
        )

    expected = [
        (a, b, depth, get_predecessor(a, b, depth))
        for a in distances
        for b, depth in distances[a].items()
        if a != b
    ]
    assert collect_sorted_rows(graphs.find_descendants(graph, route=True)) == sorted(
        expected
    )


def test_reach_counts_each_descendant_once(case, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_PIECES", 3)
    graph, _, distances = case
    depths_by_node = {
        node: [depth for other, depth in hops.items() if other != node]
        for node, hops in distances.items()
    }
    expected = [
        (node, depths.count(1), len(depths), max(depths, default=0))
        for node, depths in depths_by_node.items()
    ]
    assert collect_sorted_rows(graphs.compute_reach(graph)) == sorted(expected)


def test_pairwise_distances_include_paths_through_unselected_nodes(spark, case):
    graph, _, distances = case
    selected = sorted(distances)[::2]
    expected = [
        (a, b, distances[a][b])
        for a in selected
        for b in selected
        if a != b and b in distances[a]
    ]
    assert (
        collect_sorted_rows(
            graphs.compute_pairwise_distances(
                graph, table(spark, "node_id string", zip(selected))
            )
        )
        == expected
    )


def test_reach_estimate_is_exact_for_small_graphs(case):
    graph, edges, distances = case
    expected = [
        (
            node,
            sum(a == node != b for a, b in edges),
            len(distances[node].keys() - {node}),
        )
        for node in distances
    ]
    assert collect_sorted_rows(graphs.estimate_reach(graph)) == sorted(expected)


def test_cycles_match_strongly_connected_components(case):
    graph, _, distances = case
    components = {a: [b for b in distances[a] if a in distances[b]] for a in distances}
    assert collect_sorted_rows(graphs.find_cycles(graph)) == sorted(
        (a, min(c), len(c)) for a, c in components.items() if c
    )


def test_rebuild_waves_follow_topological_order(spark, case):
    graph, edges, distances = case
    changed = [
        node
        for shape in GRAPH_SHAPES
        for node in sorted(n for n in distances if n.startswith(shape))[:2]
    ]
    affected = set(changed).union(*[distances[node] for node in changed])
    blocked = set().union(
        *[distances[node] for node in affected if node in distances[node]]
    )

    def compute_wave(node):
        return max(
            (compute_wave(a) + 1 for a, b in edges if b == node and a in affected),
            default=0,
        )

    expected = [
        (node, node in changed, None if node in blocked else compute_wave(node))
        for node in affected
    ]
    waves = graphs.compute_rebuild_waves(
        graph, table(spark, "node_id string", zip(changed))
    )
    assert collect_sorted_rows(waves) == sort_rows(expected)


def test_deep_graph_is_fully_traversed(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_PIECES", 2)
    chain = table(spark, EDGES_SCHEMA, [(f"n{n}", f"n{n + 1}") for n in range(13)])
    descendants = graphs.find_descendants(
        chain, table(spark, "node_id string", [("n0",), ("unknown",)])
    )
    assert collect_sorted_rows(descendants, "depth", "asset_node") == [
        (n, f"n{n}") for n in range(1, 14)
    ]


def test_reach_estimate_beyond_sketch_size_is_within_ten_percent(spark):
    edges = [(f"hub{n % 3}", f"leaf{n // 2}") for n in range(40_000)]
    edges += [("root", f"hub{n}") for n in range(3)] + [("leaf0", "root")]
    estimates = graphs.estimate_reach(table(spark, EDGES_SCHEMA, edges)).filter(
        "child_count > 0"
    )
    for node, estimate in collect_sorted_rows(
        estimates, "node_id", "approx_descendants"
    ):
        assert estimate == pytest.approx(
            len(reference_hop_distances(edges, node)), rel=0.1
        )


def test_reach_estimate_on_sample_lineage_is_within_tolerance(spark):
    exact = connect_duckdb(data_dir("sf0.01")).sql(lineage_sql.LINEAGE_REACH).fetchall()
    expected = [
        (node, children, pytest.approx(count, rel=0.1, abs=2))
        for node, children, count, _ in sorted(exact)
    ]
    assert (
        collect_sorted_rows(lineage.approx_lineage_reach(spark, data_dir("sf0.01")))
        == expected
    )


def test_summary_counts_self_loop_as_incoming_and_outgoing_edge(spark):
    assert collect_sorted_rows(graphs.summary(table(spark, EDGES_SCHEMA, []))) == [
        (0, 0, 0, 0, 0, 0)
    ]
    graph = table(spark, EDGES_SCHEMA, [("a", "a"), ("a", "b"), ("c", "b")])
    assert collect_sorted_rows(graphs.summary(graph)) == [(3, 3, 1, 1, 2, 2)]
