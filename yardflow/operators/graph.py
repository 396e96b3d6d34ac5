"""Graph algorithms implemented as iterative joins.

Each pass is materialized to shared scratch storage to truncate lineage, so losing an executor
requires recomputing at most one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.operators.relational import create_literal_df, union_all
from yardflow.operators.skew import HotKeys, find_hot_keys, salted_join
from yardflow.sources.scratch import materialize

STEPS_PER_PASS = 8


def relabel(df: DataFrame, labels: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each `node` with its `label` from `labels`, leaving unmatched nodes unchanged."""
    labelled = salted_join(df, labels, ["node"], hot_keys, "left")
    return labelled.withColumn("node", F.coalesce("label", "node")).drop("label")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )


def _simplify_graph(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("node") != F.col("neighbour")).distinct())


def _hash_priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("lot"), F.col(node_col).alias("node")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to every node in the undirected (node, neighbour) edges.

    Each pass contracts every node into the node with the lowest hash in its neighbourhood and
    relabels the edges. The graph shrinks by a constant factor per pass regardless of topology,
    so even a long chain takes a logarithmic number of passes (Bögeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020).
    """
    edges = _simplify_graph(edges.unionByName(_reverse_edges(edges)))
    passes = []
    while not edges.isEmpty():
        min_priority = F.min(
            F.least(
                _hash_priority("node", len(passes)),
                _hash_priority("neighbour", len(passes)),
            )
        )
        representatives = materialize(
            edges.groupBy("node").agg(min_priority["node"].alias("label"))
        )
        hot_keys = find_hot_keys(edges, "node")
        edges = _simplify_graph(
            relabel(
                _reverse_edges(relabel(edges, representatives, hot_keys)),
                representatives,
                hot_keys,
            )
        )
        passes.append((representatives, hot_keys))

    labels = edges.withColumnRenamed("neighbour", "label")
    for representatives, hot_keys in reversed(passes):
        resolved = relabel(representatives.toDF("member", "node"), labels, hot_keys)
        labels = resolved.select(
            F.col("member").alias("node"), F.col("node").alias("label")
        )
    return labels


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, node_count: int
) -> DataFrame:
    """Return the transition probability (`share`) from each node to each neighbour.

    Dangling nodes link to a virtual null node, which redistributes their score uniformly. This keeps
    every iteration a plain join and only scales the scores of the real nodes by a common factor.
    """
    totals = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    return union_all(
        [
            edges.join(totals, "node").select(
                "node", "neighbour", (F.col("weight") / F.col("total")).alias("share")
            ),
            nodes.join(totals, "node", "left_anti").withColumn("share", F.lit(1.0)),
            nodes.select(
                F.col("node").alias("neighbour"), F.lit(1 / node_count).alias("share")
            ),
            create_literal_df(nodes.sparkSession, [(0.0,)], "share double"),
        ]
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of every `node` over directed (node, neighbour, weight) edges.

    Scores sum to 1. Iteration stops when their L1 change over a full pass is below `tolerance`. Edges are
    shuffled once per pass, and each step leaves its scores partitioned for the next step's join.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))
    # Nulls compare equal inside a struct, so wrapping the join keys lets an equi-join match the virtual node.
    struct_keys = {
        name: F.struct(F.col(name).alias("id")) for name in ("node", "neighbour")
    }
    transitions = materialize(
        _build_transitions(nodes, edges, node_count).withColumns(struct_keys)
    )
    scores = materialize(
        transitions.select("node").distinct().withColumn("score", F.lit(1 / node_count))
    )
    updated_score = (1 - damping) / node_count + damping * F.sum(
        F.col("score") * F.col("share")
    )
    delta = F.abs(F.col("score") - F.col("before"))
    while True:
        prev_scores = scores.withColumnRenamed("score", "before")
        for _ in range(STEPS_PER_PASS):
            contributions = transitions.join(scores.hint("shuffle_hash"), "node")
            scores = contributions.groupBy(F.col("neighbour").alias("node")).agg(
                updated_score.alias("score")
            )
        scores = materialize(scores)
        real_scores = scores.filter(F.col("node.id").isNotNull())
        total_delta, total_score = (
            real_scores.join(prev_scores, "node")
            .agg(F.sum(delta), F.sum("score"))
            .first()
        )
        if total_delta < tolerance * total_score:
            return real_scores.select(
                F.col("node.id").alias("node"),
                (F.col("score") / total_score).alias("score"),
            )
