"""Find close pairs of unit vectors using NN-descent.

A neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and Li, "Efficient k-nearest
neighbor graph construction for generic similarity measures", WWW 2011). Each round runs a *local join*:
a node's neighbours are compared pairwise, and each keeps its nearest candidates so far. Local joins
also run on the leaves of new random projections, to initialise the graph and escape local optima.

A node is a ball (node, group, sketch, radius) whose centre is stored in half precision. The `gap` between
two nodes in a group is the distance between their balls, and they are *close* if it is at most `reach`.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardflow.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    find_run_starts,
    split_runs,
)
from yardflow.llm.frames import collect_sample, seeded_sample
from yardflow.llm.tasks import Columns, map_batches
from yardflow.operators.skew import spread
from yardflow.sources.scratch import materialize

# Upper bound on the error in the distance between two sketches.
SKETCH_ERROR = 0.005

# Larger neighbourhoods are split into tiles of about this size, which are joined pairwise.
TILE_SIZE = 256
COMPARISONS_PER_STEP = 1 << 18

# The graph has converged when a round adds at most this fraction of its close pairs.
CONVERGENCE_THRESHOLD = 0.001

_CANDIDATE_SCHEMA = "node long, neighbour long, gap float"


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters for NN-descent.

    Each node keeps its `neighbours` nearest nodes. Each round adds `projections` random projections,
    split into leaves of `leaf_size`. The search stops when the graph has converged and reaches
    `target_recall`, measured against a brute-force search for a sample of at most `audit_size` nodes.
    If recall is still too low after `max_rounds`, it stops with a warning.
    """

    neighbours: int = 8
    projections: int = 4
    leaf_size: int = 64
    audit_size: int = 4096
    target_recall: float = 0.995
    max_rounds: int = 30
    seed: int = 0


def hyperplane_hashes(vectors: np.ndarray, *seed: int) -> np.ndarray:
    """Return a 64-bit locality-sensitive hash of each vector, with one sign bit per seeded random hyperplane."""
    planes = (
        np.random.default_rng(seed)
        .standard_normal((vectors.shape[1], 64))
        .astype(vectors.dtype)
    )
    return np.packbits(vectors @ planes > 0).view(np.int64)


class NodeArrays(NamedTuple):
    """Node ids, centres and radii as parallel NumPy arrays."""

    node: np.ndarray
    centre: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> NodeArrays:
        """Decode nodes from an Arrow batch or table, which must not be empty."""
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.float16)
        centres = sketches.reshape(len(rows), -1).astype(np.float32)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        return cls(
            rows["node"].to_numpy(),
            centres,
            rows["radius"].to_numpy().astype(np.float32),
        )

    def at(self, index: np.ndarray | slice) -> NodeArrays:
        """Select the nodes at `index`, preserving the shape of the index."""
        return NodeArrays(*(values[index] for values in self))

    def gaps(self, others: NodeArrays) -> np.ndarray:
        """Compute pairwise gaps between these nodes and `others`. Supports leading batch dimensions."""
        distances = np.sqrt(np.maximum(2 - 2 * (self.centre @ others.centre.mT), 0))
        return distances - self.radius[..., :, None] - others.radius[..., None, :]


def _local_join(
    members: pa.RecordBatch, starts: np.ndarray, limit: float, neighbours: int
) -> Iterator[Columns]:
    """Compare nodes pairwise within the contiguous buckets beginning at `starts` and yield candidate edges.

    A node's candidates are all nodes within `limit`, plus its nearest nodes within its current `worst` gap.
    """
    nodes = NodeArrays.of(members)
    sizes = np.diff(starts, append=len(members))
    worst_gaps = members["worst"].to_numpy()
    is_new = members["fresh"].to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 1]):
        bucket_starts = starts[sizes == size]
        kth = min(neighbours, size) - 1
        for chunk in bounded_slices(
            np.full(len(bucket_starts), size**2), COMPARISONS_PER_STEP
        ):
            indices = bucket_starts[chunk, None] + np.arange(size)
            buckets = nodes.at(indices)
            gaps = buckets.gaps(buckets)
            is_new_pair = (buckets.node[:, :, None] != buckets.node[:, None]) & (
                is_new[indices][:, :, None] | is_new[indices][:, None]
            )
            gaps[~is_new_pair] = np.inf
            threshold = np.minimum(
                worst_gaps[indices], np.partition(gaps, kth, axis=2)[:, :, kth]
            )
            bucket_idx, src_idx, dst_idx = np.nonzero(
                is_new_pair & (gaps <= np.maximum(threshold, limit)[:, :, None])
            )
            yield buckets.node[bucket_idx, src_idx], buckets.node[
                bucket_idx, dst_idx
            ], gaps[bucket_idx, src_idx, dst_idx]


def _project(
    descent: NNDescentConfig, turn: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    centres = NodeArrays.of(batch).centre
    for tree in range(descent.projections):
        yield np.full(len(batch), tree), hyperplane_hashes(
            centres, descent.seed, turn, tree
        ), *batch.columns


def _find_leaf_candidates(
    nodes: DataFrame, limit: float, descent: NNDescentConfig, turn: int
) -> DataFrame:
    """Generate candidate edges from local joins over runs of nodes with similar hyperplane hashes."""
    schema = "tree int, code long, node long, group string, sketch binary, radius double, worst float"
    rows = nodes.select("node", "group", "sketch", "radius", "worst")
    sort_keys = ["tree", "group", "code", "node"]
    hashed = map_batches(rows, partial(_project, descent, turn), schema)

    def join_leaves(batch: pa.RecordBatch) -> Iterator[Columns]:
        group_starts = find_run_starts(
            batch["tree"].to_numpy(),
            batch["group"].dictionary_encode().indices.to_numpy(),
        )
        return _local_join(
            batch,
            split_runs(group_starts, len(batch), descent.leaf_size),
            limit,
            descent.neighbours,
        )

    sorted_nodes = hashed.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(
        sorted_nodes.withColumn("fresh", F.lit(True)), join_leaves, _CANDIDATE_SCHEMA
    )


def _sample_neighbourhoods(
    edges: DataFrame, is_close: Column, descent: NNDescentConfig, turn: int
) -> DataFrame:
    """Sample each node's forward and reverse neighbours, prioritising close edges and then new ones."""
    forward = edges.select(
        F.col("node").alias("host"), F.col("neighbour").alias("node"), "gap", "fresh"
    )
    bidirectional = forward.unionByName(edges.withColumnRenamed("neighbour", "host"))
    window = Window.partitionBy("host").orderBy(
        ~is_close, ~F.col("fresh"), F.xxhash64(F.lit(turn), "host", "node")
    )
    sample = bidirectional.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= 2 * descent.neighbours
    )
    return (
        sample.groupBy("host", "node")
        .agg(F.max("fresh").alias("fresh"))
        .withColumn("room", F.lit(-1).cast("long"))
    )


def _group_saturated_neighbourhoods(
    edges: DataFrame, is_close: Column, descent: NNDescentConfig
) -> DataFrame:
    """Group each saturated node and all its close neighbours under their smallest node id (`host`).

    Nodes in a dense cluster quickly converge on the same key, so the cluster needs one local join
    instead of one per node.
    """
    close_edges = edges.filter(is_close)
    node_stats = close_edges.groupBy("node").agg(
        F.min(F.least("node", "neighbour")).alias("host"),
        F.count("*").alias("links"),
        F.max("fresh").alias("grew"),
    )
    saturated_edges = close_edges.join(
        node_stats.filter((F.col("links") >= descent.neighbours) & F.col("grew")),
        "node",
    )
    members = materialize(
        saturated_edges.select(
            "host", F.explode(F.array("node", "neighbour")).alias("node")
        ).distinct()
    )
    tiled = members.join(
        members.groupBy("host").agg(F.ceil(F.count("*") / TILE_SIZE).alias("tiles")),
        "host",
    )
    tiled = tiled.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tile_id = F.pmod(F.xxhash64("node"), "tiles")
    tile_pair_id = F.least(tile_id, "other") * F.col("tiles") + F.greatest(
        tile_id, "other"
    )
    return tiled.select(
        "host", "node", F.lit(True).alias("fresh"), tile_pair_id.alias("room")
    )


def _find_neighbour_candidates(
    nodes: DataFrame,
    graph: DataFrame,
    limit: float,
    descent: NNDescentConfig,
    turn: int,
) -> DataFrame:
    """Generate candidate edges from a local join over each node's neighbourhood."""
    edges = graph.select(
        "node", "neighbour", "gap", (F.col("turn") == turn - 1).alias("fresh")
    )
    is_close = F.col("gap") <= limit
    members = (
        _sample_neighbourhoods(edges, is_close, descent, turn)
        .unionByName(_group_saturated_neighbourhoods(edges, is_close, descent))
        .join(nodes, "node")
    )
    member_list = F.collect_list(
        F.struct("node", "sketch", "radius", "worst", "fresh")
    ).alias("members")
    neighbourhoods = (
        spread(members, ["host", "room"])
        .groupBy("host", "room")
        .agg(member_list)
        .select("members")
    )

    def join_neighbourhoods(batch: pa.RecordBatch) -> Iterator[Columns]:
        flattened = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        return _local_join(
            flattened,
            sizes_to_offsets(batch["members"].value_lengths().to_numpy())[:-1],
            limit,
            descent.neighbours,
        )

    return map_batches(neighbourhoods, join_neighbourhoods, _CANDIDATE_SCHEMA)


def _refine_graph(
    nodes: DataFrame,
    graph: DataFrame | None,
    limit: float,
    descent: NNDescentConfig,
    turn: int,
) -> DataFrame:
    """Run one NN-descent round and return the updated graph (node, neighbour, gap, turn).

    The `turn` column is the round in which an edge was first found. A neighbour list saturated with
    close nodes grows to hold them all, so close pairs are never evicted.
    """
    infinity = F.lit(float("inf")).cast("float")
    round_col = {"turn": F.lit(turn)}
    if graph is None:
        edges = _find_leaf_candidates(
            nodes.withColumn("worst", infinity), limit, descent, turn
        ).withColumns(round_col)
    else:
        worst_gaps = graph.groupBy("node").agg(
            F.when(F.count("*") >= descent.neighbours, F.max("gap")).alias("worst")
        )
        nodes = materialize(
            nodes.join(worst_gaps, "node", "left").withColumn(
                "worst", F.coalesce("worst", infinity)
            )
        )
        candidates = _find_neighbour_candidates(nodes, graph, limit, descent, turn)
        edges = graph.unionByName(
            candidates.union(
                _find_leaf_candidates(nodes, limit, descent, turn)
            ).withColumns(round_col)
        )
    edges = edges.groupBy("node", "neighbour").agg(
        F.min("gap").alias("gap"), F.min("turn").alias("turn")
    )
    ranked = edges.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("node").orderBy("gap", "neighbour")),
    )
    return materialize(
        ranked.filter(
            (F.col("rank") <= descent.neighbours) | (F.col("gap") <= limit)
        ).drop("rank")
    )


def _brute_force_search(
    sample_broadcast: Broadcast[pa.Table], reach: float, batch: pa.RecordBatch
) -> Iterator[Columns]:
    sample = sample_broadcast.value
    for group in set(batch["group"].unique().to_pylist()) & set(
        sample["group"].unique().to_pylist()
    ):
        queries, candidates = (
            NodeArrays.of(rows.filter(pc.equal(rows["group"], group)))
            for rows in (sample, batch)
        )
        for chunk in bounded_slices(
            np.full(len(candidates.node), len(queries.node)), COMPARISONS_PER_STEP
        ):
            query_idx, candidate_idx = np.nonzero(
                queries.gaps(candidates.at(chunk)) <= reach
            )
            yield queries.node[query_idx], candidates.node[chunk][candidate_idx]


def _find_audit_pairs(
    nodes: DataFrame, reach: float, descent: NNDescentConfig
) -> DataFrame:
    """Find all close pairs for a bounded sample of nodes by brute force, as ground truth for recall."""
    sample = collect_sample(
        seeded_sample(nodes, "node", descent.audit_size, descent.seed),
        "node",
        descent.audit_size,
    )
    search_batch = partial(
        _brute_force_search, nodes.sparkSession.sparkContext.broadcast(sample), reach
    )
    return materialize(
        map_batches(nodes, search_batch, "node long, neighbour long").filter(
            "node != neighbour"
        )
    )


def close_pairs(
    nodes: DataFrame, reach: float, descent: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return the pairs (node < neighbour, gap) found within `reach` plus `SKETCH_ERROR`, and the estimated recall."""
    nodes = nodes.select("node", "group", "sketch", "radius")
    limit = reach + SKETCH_ERROR
    ground_truth = _find_audit_pairs(nodes, reach, descent)
    graph = _refine_graph(nodes, None, limit, descent, 0)
    num_expected, recall = ground_truth.count(), 0.0
    for turn in range(1, descent.max_rounds + 1):
        graph = _refine_graph(nodes, graph, limit, descent, turn)
        close_edges = graph.filter(F.col("gap") <= limit)
        num_found, num_new = close_edges.agg(
            F.count("*"), F.count_if(F.col("turn") == turn)
        ).first()
        if num_new <= CONVERGENCE_THRESHOLD * num_found or turn == descent.max_rounds:
            recall = (
                ground_truth.join(
                    close_edges, ["node", "neighbour"], "left_semi"
                ).count()
                / num_expected
                if num_expected
                else 1.0
            )
            if recall >= descent.target_recall:
                break
    else:
        warnings.warn(
            f"recall is only {recall:.3f} after {descent.max_rounds} rounds",
            stacklevel=2,
        )
    endpoints = F.least("node", "neighbour").alias("node"), F.greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return (
        graph.filter(F.col("gap") <= limit)
        .groupBy(*endpoints)
        .agg(F.min("gap").alias("gap")),
        recall,
    )
