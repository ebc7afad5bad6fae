"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.operators.joins import skew_join
from twofold.runtime import materialize


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one edge from each non-root node to the smallest id in its component."""
    node_ids, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
    return node_ids[non_roots], node_ids[parent[non_roots]]


def connected_components(df: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in the two-column edge list ``df``.

    The root is the smallest id in a component. Alternates large-star and small-star steps (Kiveris
    et al., 2014), which never increase the edge count and converge quickly even on long chains.
    Neighbours are aggregated to their minimum, so no task has to collect a large component.
    """
    edges_df = materialize(
        df.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) node", "least(a, b) other")
    )
    while True:
        symmetric_df = edges_df.union(edges_df.select("other", "node"))
        neighbour_range_df = materialize(
            symmetric_df.groupBy("node").agg(
                F.min("other").alias("low"), F.max("other").alias("high")
            )
        )
        if neighbour_range_df.filter("low < node AND low < high").count() == 0:
            return neighbour_range_df.filter("low < node").selectExpr(
                "node", "low AS root"
            )
        large_star_df = skew_join(
            edges_df.toDF("larger", "node"), neighbour_range_df.drop("high"), ["node"]
        ).selectExpr("larger AS node", "least(node, low) AS other")
        min_neighbour_df = materialize(
            large_star_df.groupBy("node").agg(F.min("other").alias("low"))
        )
        small_star_df = (
            skew_join(large_star_df, min_neighbour_df, ["node"])
            .filter("other > low")
            .select("other", "low")
        )
        edges_df = materialize(
            small_star_df.union(min_neighbour_df).toDF("node", "other").distinct()
        )
