"""Connected components over 64-bit node ids, used to group near duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.llm.arrays import splitmix64_hash
from yardflow.llm.tasks import Columns, map_partitions
from yardflow.operators.graph import relabel
from yardflow.operators.skew import find_hot_keys, salted_join
from yardflow.sources.scratch import materialize

LINKS_PER_TASK = 500_000


def union_components(leaders: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find over the edges in place. `leaders` maps each element to the smallest element of its component."""
    while (is_unmerged := leaders[left] != leaders[right]).any():
        left = leaders[left[is_unmerged]]
        right = leaders[right[is_unmerged]]
        np.minimum.at(leaders, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := leaders[leaders], leaders):
            leaders[:] = compressed


def _find_local_leaders(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Map each node to the lowest-hash node it is connected to within this partition."""
    edges = [np.column_stack([batch["node"], batch["neighbour"]]) for batch in batches]
    if edges:
        endpoints = np.concatenate(edges).ravel()
        hashes = splitmix64_hash(endpoints.view(np.uint64) + np.uint64(seed)).view(
            np.int64
        )
        unique_hashes, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        leaders = np.arange(len(unique_hashes))
        union_components(leaders, inverse[::2], inverse[1::2])
        yield endpoints[first_indices], endpoints[
            first_indices[leaders]
        ], unique_hashes[leaders]


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping duplicate edges and self-loops."""
    for _ in range(2):
        edges = relabel(edges, leaders, find_hot_keys(edges, "node"))
        edges = materialize(
            edges.select(
                F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
            ).distinct()
        )
    return edges.filter(F.col("node") != F.col("neighbour"))


def _label_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each `node` in `edges` a `label` that uniquely identifies its connected component.

    Each task merges a bounded partition of the edges, and each node takes the lowest-hash leader that any task
    found for it. This shrinks a graph of any shape by a constant factor, and is repeated on the contracted graph.
    """
    num_partitions = max(1, -(-edges.count() // LINKS_PER_TASK))
    local_leaders = map_partitions(
        edges.repartition(num_partitions),
        partial(_find_local_leaders, seed),
        "node long, label long, lot long",
    )
    if num_partitions == 1:
        return materialize(local_leaders.drop("lot"))
    leaders = materialize(
        local_leaders.groupBy("node").agg(F.min_by("label", "lot").alias("label"))
    )
    members = leaders.toDF("member", "node")
    relabelled = relabel(
        members,
        _label_components(_contract_edges(edges, leaders), seed + 1),
        find_hot_keys(members, "node"),
    )
    return materialize(
        relabelled.select(F.col("member").alias("node"), F.col("node").alias("label"))
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add connected component columns to distinct nodes (node, first_id, ...), given (node, neighbour) edges.

    `label` is an arbitrary node of the component, and `component_id` is the component's smallest `first_id`.
    """
    labelled = nodes.join(
        _label_components(materialize(edges)), "node", "left"
    ).withColumn("label", F.coalesce("label", "node"))
    labelled = materialize(labelled)
    component_ids = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(
        labelled, component_ids, ["label"], find_hot_keys(labelled, "label")
    )
