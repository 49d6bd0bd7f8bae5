"""Group near duplicates into connected components, first within each task and then across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyboard.operators.graphs import connected_components
from tallyboard.operators.skew import balanced_join


def find_local_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given undirected edges ``(src[i], dst[i])``.

    Emitting roots instead of edges limits a task's output to one row per node, regardless of graph density.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component_id``: the minimum ``first_id`` in its connected component."""
    labeled_df = nodes.join(connected_components(edges), "node", "left")
    labeled_df = labeled_df.withColumn("component", coalesce("component", "node"))
    component_ids_df = labeled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return balanced_join(labeled_df, component_ids_df, ["component"]).drop(
        "component", "first_id"
    )
