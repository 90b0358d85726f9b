"""Connected components for graphs too large to fit on a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, least

from wardhouse.operators.keyed import skew_join
from wardhouse.session import materialize_with_metric


def find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` that has an edge, with its `root`, the smallest node in its component.

    `input_edges_df` has two non-null columns. Each iteration connects every node's larger neighbours
    (large-star), then its smaller ones (small-star), to its smallest neighbour (Kiveris et al., "Connected
    Components in MapReduce and Beyond"). The edge count never grows, long chains shrink geometrically,
    and high-degree nodes are always pre-aggregated or split to avoid skew.
    """
    endpoints = greatest(*input_edges_df.columns).alias("high"), least(
        *input_edges_df.columns
    ).alias("low")
    edges_df, num_changed = materialize_with_metric(
        input_edges_df.select(*endpoints).filter("high != low").distinct(), count("*")
    )
    while num_changed:
        low_min_neighbour_df = (
            edges_df.groupBy("high")
            .agg(F.min("low").alias("lowest"))
            .toDF("low", "lowest")
        )
        edges_df = skew_join(
            edges_df.select("high", "low"), low_min_neighbour_df, ["low"], "left"
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        high_min_neighbour_df = edges_df.groupBy("high").agg(
            F.min("low").alias("lowest")
        )
        edges_df = skew_join(edges_df, high_min_neighbour_df, ["high"]).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        edges_df, num_changed = materialize_with_metric(
            edges_df.groupBy("high", "low").agg(F.max("moved").alias("moved")),
            count_if("moved"),
        )
    return edges_df.selectExpr("high AS node", "low AS root")


def find_local_component_roots(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node connected to each node in `range(size)`, using the edges local to one task."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
