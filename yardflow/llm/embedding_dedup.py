"""Near-duplicate embedding detection using a cosine similarity threshold and connected components.

For unit vectors, a cosine threshold is equivalent to a Euclidean distance threshold. Identical and nearly identical
vectors are first grouped into clusters with a diameter below that distance, whose members are all linked without
comparison. Even a very large group of duplicates thus becomes a few nodes. NN-descent then finds node pairs within
the distance threshold, and their members are compared only if the bounds from the cluster radii are inconclusive.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.llm.arrays import to_list_array, to_matrix, sizes_to_offsets
from yardflow.llm.components import with_components
from yardflow.llm.nn_descent import (
    SKETCH_ERROR,
    NNDescentConfig,
    close_pairs,
    hyperplane_hashes,
)
from yardflow.llm.tasks import Columns, apply_arrow_udf, map_batches
from yardflow.llm.vectors import (
    get_count_and_dimension,
    l2_normalize,
    euclidean_distance,
    is_finite,
)
from yardflow.operators.relational import union_all
from yardflow.operators.skew import HotKeys, find_hot_keys, salted_join, spread
from yardflow.sources.scratch import materialize

# Cluster radius as a fraction of the distance threshold. Must be below 0.5.
CLUSTER_RADIUS = 0.49

# Number of LSH hyperplanes that vectors must agree on to share a cell. Few of them split a tight cluster.
CELL_BITS = 32

# Approximate number of cluster members per comparison tile.
TILE_SIZE = 256


def _normalize_and_hash(
    dimension: int, seed: int, embeddings: pa.Array
) -> Iterator[Columns]:
    vectors = to_matrix(embeddings, dimension)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    yield to_list_array(
        vectors.ravel(), np.full(len(vectors), dimension)
    ), hyperplane_hashes(vectors, seed) >> (64 - CELL_BITS)


def _encode_sketches(dimension: int, centroids: pa.Array) -> Iterator[Columns]:
    yield [
        [
            sketch.tobytes()
            for sketch in to_matrix(centroids, dimension).astype(np.float16)
        ]
    ]


def _make_node_id(point_id: Column, pass_index: int) -> Column:
    """Derive a node id from a point id, unique across the three clustering passes."""
    return 3 * point_id + pass_index


def _cluster_by_cell(
    points: DataFrame, cell: Column, radius: float, pass_index: int
) -> DataFrame:
    """Assign a `node` to points within `radius` of their cell's normalized centroid (`centre`). Other points get null."""
    points = points.select("point", "vec_id", "group", "vector", cell.alias("cell"))
    cells = points.groupBy("cell", "group").agg(
        _make_node_id(F.min("point"), pass_index).alias("node"),
        vector_to_array(Summarizer.mean(array_to_vector(F.col("vector")))).alias(
            "mean"
        ),
        F.ceil(F.count("*") / TILE_SIZE).alias("tiles"),
    )
    cells = cells.withColumn("centre", l2_normalize(F.col("mean"))).drop("mean")
    joined = salted_join(
        points, cells, ["cell", "group"], find_hot_keys(points, "cell")
    )
    joined = joined.withColumn(
        "distance", euclidean_distance(F.col("vector"), F.col("centre"))
    )
    assignment_cols = {
        "node": F.when(F.col("distance") <= radius, F.col("node")),
        "tile": F.pmod(F.hash("point"), "tiles"),
    }
    return materialize(joined.withColumns(assignment_cols).drop("cell", "tiles"))


def _assign_nodes(points: DataFrame, radius: float) -> DataFrame:
    """Assign each point a `node` by LSH code, falling back to its exact duplicates and then to a singleton cluster."""
    is_unassigned = F.col("node").isNull()
    by_code = _cluster_by_cell(points, F.xxhash64("group", "code"), radius, 0)
    by_value = _cluster_by_cell(
        by_code.filter(is_unassigned), F.xxhash64("group", "vector"), radius, 1
    )
    singleton_cols = {
        "node": _make_node_id(F.col("point"), 2),
        "centre": F.col("vector"),
        "distance": F.lit(0.0),
    }
    assignments = [
        by_code.filter(~is_unassigned),
        by_value.filter(~is_unassigned),
        by_value.filter(is_unassigned).withColumns(singleton_cols),
    ]
    # Materialize because Spark 4.1 can infer the wrong partitioning when a join is pushed into a union.
    return materialize(union_all(assignments))


def _tiles_to_matrices(tiles: pa.ListArray, dimension: int) -> list[np.ndarray]:
    vectors = to_matrix(tiles.flatten().field("vector"), dimension)
    return np.split(vectors, sizes_to_offsets(tiles.value_lengths().to_numpy())[1:-1])


def _compare_tiles(
    threshold: float, dimension: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """For each point in a tile pair, count its matches in the other tile."""
    sides = batch["guests"], batch["residents"]
    matrix_pairs = zip(
        *(_tiles_to_matrices(side, dimension) for side in sides), strict=True
    )
    match_masks = (
        probe_matrix @ target_matrix.T >= threshold
        for probe_matrix, target_matrix in matrix_pairs
    )
    counts_by_side = zip(
        *((mask.sum(axis=1), mask.sum(axis=0)) for mask in match_masks), strict=True
    )
    for side, match_counts in zip(
        sides, map(np.concatenate, counts_by_side), strict=True
    ):
        node_ids, point_ids = (
            side.flatten().field(name).to_numpy() for name in ("node", "point")
        )
        target_ids = np.repeat(
            batch["host"].to_numpy(), side.value_lengths().to_numpy()
        )
        yield [
            column[match_counts > 0]
            for column in (node_ids, target_ids, point_ids, match_counts)
        ]


def build_tile_pairs(
    node_pairs: DataFrame, members: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build the probe (`guests`) and target (`residents`) tiles for comparing each `node` of a given `size` to its target `host`.

    Probe points with the same target share tiles regardless of their source node, and these tiles are replicated to
    each target tile up to `last_tile`. A very large target is therefore neither replicated nor shuffled to a single task.
    """
    members = members.select("node", "point", "vector", "tile")
    tile_agg = F.collect_list(F.struct("node", "point", "vector"))
    target_nodes = node_pairs.groupBy("host", "last_tile").agg(
        F.ceil(F.sum("size") / TILE_SIZE).alias("parties")
    )
    probes = salted_join(
        members,
        node_pairs.select("node", "host").join(target_nodes, "host"),
        ["node"],
        hot_keys,
    )
    probes = probes.groupBy(
        "host", "last_tile", F.pmod(F.xxhash64("point"), "parties")
    ).agg(tile_agg.alias("guests"))
    probes = probes.select(
        "host",
        "guests",
        F.explode(F.sequence(F.lit(0), F.col("last_tile"))).alias("tile"),
    )
    targets = salted_join(
        members,
        target_nodes.select(F.col("host").alias("node")),
        ["node"],
        hot_keys,
        "left_semi",
    )
    targets = targets.groupBy(F.col("node").alias("host"), "tile").agg(
        tile_agg.alias("residents")
    )
    return spread(probes, ["host", "tile"]).join(targets, ["host", "tile"])


def _link_members(
    members: DataFrame, threshold: float, dimension: int, descent: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return each member's `n_links` and `component_id`, along with the audited recall."""
    hot_keys = find_hot_keys(members, "node")
    nodes = members.groupBy("node").agg(
        F.min("group").alias("group"),
        F.min("centre").alias("centre"),
        F.max("distance").alias("radius"),
        F.count("*").alias("size"),
        F.max("tile").alias("last_tile"),
        F.min("vec_id").alias("first_id"),
    )
    sketch = apply_arrow_udf(
        nodes.sparkSession,
        F.col("centre"),
        partial(_encode_sketches, dimension),
        "sketch binary",
    )["sketch"]
    nodes = materialize(nodes.withColumn("sketch", sketch).drop("centre"))
    pairs, recall = close_pairs(nodes, _cosine_to_distance(threshold), descent)
    pairs = pairs.union(pairs.select("neighbour", "node", "gap")).join(
        nodes.select("node", "radius", "size"), "node"
    )
    neighbours = nodes.select("node", "radius", "size", "last_tile").toDF(
        "neighbour", "other_radius", "links", "last_tile"
    )
    pairs = materialize(pairs.join(neighbours, "neighbour"))
    upper_bound = (
        F.col("gap") + 2 * (F.col("radius") + F.col("other_radius")) + SKETCH_ERROR
    )
    guaranteed = pairs.filter(upper_bound <= _cosine_to_distance(threshold))
    ambiguous = pairs.filter(upper_bound > _cosine_to_distance(threshold))

    # Compare the members of ambiguous pairs in double precision, with the smaller node as the probe side.
    pairs_to_verify = ambiguous.filter(
        F.array("size", "node") < F.array("links", "neighbour")
    )
    tile_pairs = build_tile_pairs(
        pairs_to_verify.withColumnRenamed("neighbour", "host"), members, hot_keys
    )
    compare = partial(_compare_tiles, threshold, dimension)
    verified = materialize(
        map_batches(
            tile_pairs, compare, "node long, neighbour long, point long, links long"
        )
    )

    edges = guaranteed.filter("node < neighbour"), verified.filter("node != neighbour")
    edges = union_all(df.select("node", "neighbour") for df in edges).distinct()
    node_link_counts = guaranteed.groupBy("node").agg(
        F.sum("links").alias("shared_links")
    )
    nodes = with_components(
        nodes.select("node", "first_id", "size").join(node_link_counts, "node", "left"),
        edges,
    )
    point_link_counts = verified.groupBy("point").agg(F.sum("links").alias("own_links"))
    linked = salted_join(
        members.select("point", "vec_id", "node"), nodes, ["node"], hot_keys
    )
    linked = linked.join(point_link_counts, "point", "left").fillna(
        0, ["shared_links", "own_links"]
    )
    n_links = F.col("size") - 1 + F.col("shared_links") + F.col("own_links")
    return linked.select("vec_id", n_links.alias("n_links"), "component_id"), recall


def _cosine_to_distance(threshold: float) -> float:
    return (2 - 2 * threshold) ** 0.5


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Find near duplicates, returning (vec_id, n_links, component_id, kept, audited_recall) for each row of `vectors`.

    Two rows are linked if they are found to have a cosine similarity of at least `threshold` and, if `within`
    is given, share a non-null value in that column. Pairs below the threshold are never linked, and a row
    may have any number of links. `component_id` is the smallest id in the connected component, and rows
    with that id are marked `kept`. `audited_recall` is the recall of the close-node search, measured on a sample.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked.
    Shorter vectors are zero-padded. Duplicate rows and rows with null ids are linked like any others.
    Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    group_key = F.col(within).cast("string") if within else F.lit("")
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>"),
        group_key.alias("group"),
    )
    embedding = F.col("embedding")
    is_valid = (
        F.col("group").isNotNull()
        & is_finite(embedding)
        & F.exists(embedding, lambda x: x != 0)
    )
    _, dimension = get_count_and_dimension(df.filter(is_valid), "embedding")
    schema = "vector array<double>, code long"
    normalized = apply_arrow_udf(
        df.sparkSession,
        embedding,
        partial(_normalize_and_hash, dimension, descent.seed),
        schema,
    )
    points = df.filter(is_valid).select("vec_id", "group", normalized.alias("unit"))
    points = materialize(
        points.select(
            F.monotonically_increasing_id().alias("point"), "vec_id", "group", "unit.*"
        )
    )

    # Keep the radius positive so that, at a threshold of 1, rounding cannot exclude exact duplicates from their cluster.
    radius = max(CLUSTER_RADIUS * _cosine_to_distance(threshold), 1e-12)
    linked, recall = _link_members(
        _assign_nodes(points, radius), threshold, dimension, descent
    )
    invalid = df.filter(~is_valid).select(
        "vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id")
    )
    result_cols = {
        "kept": F.col("vec_id").eqNullSafe(F.col("component_id")),
        "audited_recall": F.lit(recall),
    }
    return linked.unionByName(invalid).withColumns(result_cols)
