"""Blast radius analysis: find and rank the downstream assets that a schema change puts at risk.

A lineage node maps to the model named by the last segment of its id, ignoring case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    expr,
    lit,
    raise_error,
    upper,
    when,
)

from wardhouse.functions.text import extract_model_name
from wardhouse.operators import graph as graphs
from wardhouse.operators.anomalies import latest_runs
from wardhouse.operators.keyed import skew_join, semi_join
from wardhouse.operators.series import add_row_numbers
from wardhouse.session import materialize


@dataclass(frozen=True)
class RiskWeights:
    """Weights and thresholds for an asset's risk score. Changes that only add columns score 0."""

    column_dropped: int = 3
    type_changed: int = 2
    # Points for depth 1, depth 2 and so on; the last entry also applies to all greater depths.
    by_depth: tuple[int, ...] = (3, 2, 1)
    fragile_key_null_rate: float = 0.1
    fragile_key: int = 2
    any_null_key: int = 1
    large_table_rows: int = 1_000_000
    large_table: int = 1
    # Minimum score for each risk level above LOW, in descending order.
    levels: tuple[tuple[str, int], ...] = (("CRITICAL", 7), ("HIGH", 5), ("MEDIUM", 3))

    def score(self) -> str:
        depth_points = f"array({', '.join(map(str, self.by_depth))})"
        return f"""if(NOT is_breaking, 0,
            if(lost_column, {self.column_dropped}, {self.type_changed})
            + element_at({depth_points}, least(depth, {len(self.by_depth)}))
            + CASE
                WHEN null_pk_rate >= {self.fragile_key_null_rate}D THEN {self.fragile_key}
                WHEN null_pk_rate > 0 THEN {self.any_null_key}
                ELSE 0
            END
            + if(row_count >= {self.large_table_rows}, {self.large_table}, 0))"""

    def level(self) -> str:
        when_clauses = " ".join(
            f"WHEN score >= {min_score} THEN '{level}'"
            for level, min_score in self.levels
        )
        return f"CASE {when_clauses} ELSE 'LOW' END"


DEFAULT_WEIGHTS = RiskWeights()

CHANGE_TYPES = ("column_dropped", "type_changed", "column_added")

RISK_REASON_SQL = """concat(
    asset_node, ' is ', depth, if(depth = 1, ' hop', ' hops'), ' below ', changed_node, ', which ',
    CASE
        WHEN lost_column THEN 'lost a column'
        WHEN is_breaking THEN 'changed the type of a column'
        ELSE 'only gained columns'
    END,
    coalesce(
        concat(
            ', and holds ', format_number(row_count, 0), ' rows, ',
            format_number(100 * null_pk_rate, 2), '% of them without a key.'),
        ', and has never been measured.'))"""


def map_models_to_nodes(graph: DataFrame, models: DataFrame) -> DataFrame:
    """Join each row of `models` to its matching graph nodes, replacing `model_name` with `node_id`."""
    node_models = graphs.nodes(graph).withColumn(
        "model_name", extract_model_name("node_id")
    )
    normalized_models = models.withColumn("model_name", upper("model_name"))
    return skew_join(node_models, normalized_models, ["model_name"]).drop("model_name")


def find_changed_nodes(graph: DataFrame, drift: DataFrame) -> DataFrame:
    """Return the nodes of models with schema drift, with `is_breaking` and `lost_column` flags."""
    return materialize(
        map_models_to_nodes(
            graph, _aggregate_change_flags(drift, "upper(model_name) AS model_name")
        )
    )


def summarize_proposed_changes(changes: DataFrame) -> DataFrame:
    """Like `find_changed_nodes`, for changes keyed by `changed_node`. Fails on an unknown `change_type`."""
    change_type = col("change_type")
    unknown_type_error = raise_error(
        concat_ws(" ", lit("Unknown change type"), change_type)
    )
    validated = changes.withColumn(
        "change_type",
        when(change_type.isin(*CHANGE_TYPES), change_type).otherwise(
            unknown_type_error
        ),
    )
    return materialize(_aggregate_change_flags(validated, "changed_node AS node_id"))


def _aggregate_change_flags(changes: DataFrame, group_expr: str) -> DataFrame:
    return changes.groupBy(expr(group_expr)).agg(
        expr("any(change_type != 'column_added') AS is_breaking"),
        expr("any(change_type = 'column_dropped') AS lost_column"),
    )


def blast_radius(
    descendants: DataFrame, changed_nodes: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per changed node and downstream asset, with the asset's depth and latest metrics.

    `descendants` is the output of `find_descendants` for the changed nodes, and may include other
    start nodes.
    """
    assets = descendants.withColumnRenamed("start_node", "changed_node")
    assets = skew_join(
        assets,
        changed_nodes.withColumnRenamed("node_id", "changed_node"),
        ["changed_node"],
    )
    latest_metrics = latest_runs(history).select(
        "model_name", "row_count", "null_pk_rate"
    )
    assets_with_model = assets.withColumn(
        "model_name", extract_model_name("asset_node")
    )
    return skew_join(assets_with_model, latest_metrics, ["model_name"], "left").drop(
        "model_name"
    )


def rank_blast_radius(
    graph: DataFrame,
    drift: DataFrame,
    history: DataFrame,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank the downstream assets of every node whose model has schema drift; see `rank_assets`."""
    changed_nodes = find_changed_nodes(graph, drift)
    return rank_assets(
        graphs.find_descendants(graph, changed_nodes), changed_nodes, history, weights
    )


def rank_assets(
    descendants: DataFrame,
    changed_nodes: DataFrame,
    history: DataFrame,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return the `blast_radius` with each asset's `score`, `risk_level`, `risk_rank` and `reason`."""
    assets = blast_radius(descendants, changed_nodes, history)
    scored = materialize(assets.selectExpr("*", f"{weights.score()} AS score"))
    risk_order = [
        desc("score"),
        "depth",
        desc_nulls_last("null_pk_rate"),
        desc_nulls_last("row_count"),
        "asset_node",
    ]
    return add_row_numbers(
        scored, ["changed_node"], risk_order, "risk_rank"
    ).selectExpr(
        "changed_node",
        "asset_node",
        "depth",
        "row_count",
        "null_pk_rate",
        "score",
        f"{weights.level()} AS risk_level",
        "int(risk_rank) AS risk_rank",
        f"{RISK_REASON_SQL} AS reason",
    )


def compute_rebuild_order(graph: DataFrame, drift: DataFrame) -> DataFrame:
    """Group the nodes affected by breaking changes into waves that each depend only on earlier waves."""
    return graphs.compute_rebuild_waves(
        graph, find_changed_nodes(graph, drift).filter("is_breaking")
    )


def compute_column_exposure(
    graph: DataFrame, drift: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the assets downstream of a dropped or retyped column, via tables that all have that column."""
    breaking_changes = drift.filter("severity = 'HIGH'").selectExpr(
        "upper(model_name) AS model_name", "column_name", "change_type"
    )
    start_nodes = materialize(map_models_to_nodes(graph, breaking_changes.distinct()))
    catalog_columns = catalog.selectExpr(
        "upper(model_name) AS model_name",
        "explode(column_list.column_name) AS column_name",
    )
    matching_columns = semi_join(catalog_columns, start_nodes, ["column_name"])
    # Column-level lineage: a node is a (table, column) pair, linked to the same column in a child table.
    edges_with_model = graph.withColumn(
        "model_name", extract_model_name("downstream_node")
    )
    column_graph = skew_join(
        edges_with_model, matching_columns, ["model_name"]
    ).selectExpr(
        "(upstream_node AS id, column_name) AS upstream_node",
        "(downstream_node AS id, column_name) AS downstream_node",
    )
    seeds = start_nodes.selectExpr(
        "(node_id AS id, column_name) AS node_id", "change_type"
    )
    exposed = graphs.find_descendants(materialize(column_graph), seeds)
    return skew_join(
        exposed, seeds.toDF("start_node", "change_type"), ["start_node"]
    ).selectExpr(
        "start_node.id AS changed_node",
        "start_node.column_name",
        "change_type",
        "asset_node.id AS asset_node",
        "depth",
    )
