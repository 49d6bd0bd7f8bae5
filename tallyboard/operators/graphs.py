"""Iterative graph algorithms. State is materialized to shared storage to truncate lineage and allow recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallyboard.functions.numbers import or_zero
from tallyboard.operators.rows import union_by_name
from tallyboard.operators.skew import balanced_join, repeated_join
from tallyboard.scratch import materialize, materialize_with_metrics

_RANK_STEPS_PER_WRITE = 5


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by its smallest node.

    That smallest node is omitted from the output. Large-star and small-star steps alternate (Kiveris et al., 2014),
    so a chain of n nodes needs about log n iterations and the edge count never increases.
    """
    src, dst = map(col, edge_list.columns)
    node = col("node")
    parent = col("parent")
    min_parent = col("smallest")
    edges = materialize(
        edge_list.filter(src != dst).select(
            greatest(src, dst).alias("node"), least(src, dst).alias("parent")
        )
    )
    while True:
        large_star = balanced_join(
            edges, _min_parents(edges).toDF("parent", "smallest"), ["parent"], "left"
        ).select(
            node,
            coalesce(min_parent, parent).alias("parent"),
            min_parent.isNotNull().alias("moved"),
        )
        small_star = balanced_join(
            large_star, _min_parents(large_star), ["node"]
        ).select(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
            (col("moved") | (parent != min_parent)).alias("moved"),
        )
        materialized, metrics = materialize_with_metrics(
            small_star.groupBy(node, parent).agg(F.max("moved").alias("moved")),
            moved=count_if("moved"),
        )
        edges = materialized.drop("moved")
        if not metrics["moved"]:
            return edges.toDF("node", "component")


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Follow (``node``, ``parent``) edges to each node's ``root``, counting the ``hops``.

    Both are null for a node in or leading into a cycle. Uses pointer jumping: each iteration doubles the distance
    covered and rewrites only unresolved nodes. If an iteration resolves none, the rest cannot reach a root,
    because any remaining acyclic path would have had a node within that distance of its root.
    """
    non_roots = edges.select(col("node").alias("root"), lit(False).alias("done"))
    paths = balanced_join(
        edges.withColumn("root", col("parent")), non_roots, ["root"], "left"
    ).select(
        "node",
        "parent",
        "root",
        lit(1).cast("long").alias("hops"),
        col("done").isNull().alias("done"),
    )
    resolved = []
    while True:
        paths, metrics = materialize_with_metrics(
            paths, done=count_if("done"), rows=count("*")
        )
        resolved.append(paths.filter("done"))
        unresolved = paths.filter(~col("done"))
        if metrics["done"] in (0, metrics["rows"]):
            return union_by_name([*resolved, unresolved.select("node", "parent")]).drop(
                "done"
            )
        next_paths = union_by_name([*resolved, unresolved]).select(
            col("node").alias("root"), struct("root", "hops", "done").alias("next")
        )
        paths = balanced_join(unresolved, next_paths, ["root"]).select(
            "node",
            "parent",
            "next.root",
            (col("hops") + col("next.hops")).alias("hops"),
            "next.done",
        )


def _node_weights(edges: DataFrame) -> DataFrame:
    endpoints = union_by_name(
        [
            edges.select(col("target").alias("node"), col("weight").alias("weight_in")),
            edges.select(
                col("source").alias("node"), col("weight").alias("weight_out")
            ),
        ]
    )
    return endpoints.groupBy("node").agg(
        *(or_zero(F.sum(name)).alias(name) for name in ("weight_in", "weight_out"))
    )


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, num_sinks: int
) -> DataFrame:
    """Return transition weights (``share``) from ``sender`` to ``receiver``. A null node represents the base score."""
    weighted_edges = balanced_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    )
    transitions = weighted_edges.select(
        "source", "target", (col("weight") / col("weight_out")).alias("share")
    )
    base_to_nodes = transitions.groupBy("target").agg(F.sum("share").alias("share"))
    sinks_to_base = nodes.filter("weight_out = 0").select(
        col("node").alias("source"), lit(1 / num_nodes).alias("share")
    )
    base_self_loop = edges.sparkSession.range(1).select(
        lit(num_sinks / num_nodes).alias("share")
    )
    # Wrap the join keys in structs so that the null node matches in equi-joins.
    return union_by_name(
        [transitions, base_to_nodes, sinks_to_base, base_self_loop]
    ).select(
        struct(col("source").alias("node")).alias("sender"),
        struct(col("target").alias("node")).alias("receiver"),
        "share",
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over (``source``, ``target``, ``weight``) edges.

    Returns ``node``, ``score``, ``weight_in`` and ``weight_out``. Sinks (nodes without outgoing edges) distribute
    their score evenly, so scores always sum to 1. Each score is stored as a per-node term plus a base score common
    to all nodes, tracked as one virtual node. An iteration is then one join and one aggregation, with no global
    total to collect between iterations.
    """
    edges = materialize(edges)
    nodes, metrics = materialize_with_metrics(
        _node_weights(edges), nodes=count("*"), sinks=count_if(col("weight_out") == 0)
    )
    num_nodes = max(metrics["nodes"], 1)
    base_node = struct(lit(None).cast(nodes.schema["node"].dataType).alias("node"))
    partial_scores = edges.sparkSession.range(1).select(
        base_node.alias("sender"), lit(1 / num_nodes).alias("part")
    )

    teleport = when(col("receiver.node").isNull(), (1 - damping) / num_nodes).otherwise(
        0.0
    )
    next_score = teleport + damping * F.sum(col("part") * col("share"))
    with repeated_join(
        _build_transition_matrix(edges, nodes, num_nodes, metrics["sinks"]), ["sender"]
    ) as join_transitions:
        for step in range(1, iterations + 1):
            partial_scores = (
                join_transitions(partial_scores)
                .groupBy("receiver")
                .agg(next_score)
                .toDF("sender", "part")
            )
            if step % _RANK_STEPS_PER_WRITE == 0 or step == iterations:
                partial_scores = materialize(partial_scores)

    node_scores = partial_scores.select("sender.node", "part")
    base_score = node_scores.filter(col("node").isNull()).first()["part"]
    score = (or_zero("part") + base_score).alias("score")
    return nodes.join(node_scores, "node", "left").select(
        "node", score, "weight_in", "weight_out"
    )
