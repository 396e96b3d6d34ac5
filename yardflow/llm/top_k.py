"""Exact top-k maximum inner product search.

Vectors are scanned by descending norm, so a query stops early once the product of the norms falls below
its k-th best score. Until then, an SVD rotation concentrates most of each inner product in the leading
coordinates. That partial sum plus the Cauchy-Schwarz bound on the residual prunes most pairs, and only
the remaining ones are scored exactly (Li, Chan, Yiu and Mamoulis, "FEXIPRO", SIGMOD 2017).

Queries are partitioned into blocks and vectors into shards, both of bounded size. Every block scans the
shard with the largest norms first, then uses those scores as thresholds to prune the remaining shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from yardflow.llm.arrays import to_matrix, expand_runs, find_run_starts
from yardflow.llm.frames import collect_sample, seeded_sample, with_offsets
from yardflow.llm.tasks import Columns, map_cogroups
from yardflow.llm.vectors import get_count_and_dimension, is_finite, l2_norm
from yardflow.operators.skew import broadcast_if_small, spread
from yardflow.sources.scratch import materialize

# These bound task memory and tune the pruning. They don't affect the result.
VALUES_PER_SHARD = 1 << 20
QUERY_BATCH_SIZE = 256
VECTOR_BATCH_SIZE = 2048
LEADING_ENERGY_RATIO = 0.8

# Bounds are widened by this fraction of the product of the two norms, far more than any rounding error.
MARGIN = 1e-9


class Hits(NamedTuple):
    """Search results as parallel arrays of query index, vector id and score."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class TopKSearch:
    """Pruned top-k search. Partial sums use the first `leading` columns of the orthogonal matrix `basis`."""

    basis: np.ndarray
    leading: int
    k: int
    exclude_own: bool

    def _bounding(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return low-dimensional vectors whose inner products are upper bounds on those of the inputs."""
        rotated = vectors @ self.basis
        residual_norms = np.linalg.norm(rotated[:, self.leading :], axis=1)
        return np.column_stack(
            [rotated[:, : self.leading], residual_norms, norms * MARGIN**0.5]
        )

    def _keep_best(
        self, top_hits: Hits, new_hits: Hits, thresholds: np.ndarray
    ) -> Hits:
        """Merge hits and keep the top k per query. Updates `thresholds` in place for queries with k hits."""
        hits = Hits(*map(np.concatenate, zip(top_hits, new_hits, strict=True)))
        order = np.lexsort((hits.vec_id, -hits.score, hits.query))
        _, rank = expand_runs(
            np.diff(find_run_starts(hits.query[order]), append=len(order))
        )
        kth_idx = order[rank == self.k - 1]
        thresholds[hits.query[kth_idx]] = hits.score[kth_idx]
        return Hits(*(column[order[rank < self.k]] for column in hits))

    def scan(self, block: pa.Table, shard: pa.Table) -> Iterator[Columns]:
        """For each query in `block`, yield the top k vectors in `shard` that score at least its `floor`."""
        shard = shard.sort_by([("length", "descending")])
        ids = shard["vec_id"].to_numpy()
        norms = shard["length"].to_numpy()
        vectors = to_matrix(shard["vector"], len(self.basis))
        vec_bounds = self._bounding(vectors, norms)
        for batch in block.combine_chunks().to_batches(QUERY_BATCH_SIZE):
            query_ids, query_norms, thresholds = (
                np.array(batch[name]) for name in ("vec_id", "length", "floor")
            )
            queries = to_matrix(batch["vector"], len(self.basis))
            query_bounds = self._bounding(queries, query_norms)
            top_hits = Hits(ids[:0], ids[:0], vectors[:0, 0])
            start = 0
            while start < len(ids):
                active = np.flatnonzero(
                    query_norms * norms[start] * (1 + MARGIN) >= thresholds
                )
                if not len(active):
                    break
                # Start with small batches, since they set the thresholds that prune the later ones.
                stop = start + min(max(start, 2 * self.k), VECTOR_BATCH_SIZE)
                query_idx, vec_idx = np.nonzero(
                    query_bounds[active] @ vec_bounds[start:stop].T
                    >= thresholds[active, None]
                )
                query_idx = active[query_idx]
                vec_idx = vec_idx + start
                start = stop
                scores = _products(queries, query_idx, vectors, vec_idx)
                mask = (scores >= thresholds[query_idx]) & ~(
                    self.exclude_own & (query_ids[query_idx] == ids[vec_idx])
                )
                top_hits = self._keep_best(
                    top_hits,
                    Hits(query_idx[mask], ids[vec_idx[mask]], scores[mask]),
                    thresholds,
                )
            yield batch["query"].take(top_hits.query), query_ids[
                top_hits.query
            ], top_hits.vec_id, top_hits.score


def _products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the indexed row pairs, preserving the input dtype."""
    products = np.empty(len(left_idx), left.dtype)
    batch_size = 1 + (1 << 16) // left.shape[1]
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return products


def _filter_valid_vectors(vectors: DataFrame, number: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{number}>")
    max_norm = 3.037e9 if number == "long" else 1e150
    df = vectors.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        l2_norm(vector).alias("length"),
    )
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite(F.col("vector"))
        & (F.col("length") < max_norm)
    )


def _fit_rotation(
    items: DataFrame, dimension: int, sample_size: int
) -> tuple[np.ndarray, int]:
    """Return a sample's right singular vectors and the number needed to capture `LEADING_ENERGY_RATIO`."""
    sample = collect_sample(
        seeded_sample(items, "vec_id", sample_size, 0), "vec_id", sample_size
    )
    matrix = to_matrix(sample["vector"], dimension).astype(float)
    basis, energies, _ = np.linalg.svd(matrix.T @ matrix)
    return basis, 1 + int(
        np.searchsorted(np.cumsum(energies), LEADING_ENERGY_RATIO * energies.sum())
    )


def _scan_cells(search: TopKSearch, queries: DataFrame, items: DataFrame) -> DataFrame:
    """Cogroup queries and vectors by (`block`, `shard`) and search each group."""
    keys = ["block", "shard"]
    element_type = items.schema["vector"].dataType.elementType.simpleString()
    sides = (spread(df.toDF(*df.columns), keys) for df in (queries, items))
    return map_cogroups(
        *sides,
        keys,
        search.scan,
        f"query long, query_id long, vec_id long, score {element_type}",
    )


def _find_candidate_cells(
    queries: DataFrame, items: DataFrame, all_blocks: Column
) -> DataFrame:
    """Return the (block, shard) pairs, excluding shard 0, whose largest norm could still meet a query's threshold."""
    min_norms = queries.groupBy("block").agg(
        F.min(F.zeroifnull(F.try_divide("floor", "length"))).alias("needed")
    )
    shards = (
        items.filter(F.col("shard") > 0)
        .groupBy("shard")
        .agg(F.max("length").alias("longest"))
    )
    cells = shards.withColumn("block", all_blocks).join(min_norms, "block")
    return materialize(
        cells.filter(F.col("longest") * (1 + MARGIN) >= F.col("needed")).select(
            "block", "shard"
        )
    )


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own: bool = True,
    rotation_sample_size: int = 4096,
) -> DataFrame:
    """Return up to `k` highest inner products per query as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and `embedding`. Scores are exact integers if both embeddings are integral, otherwise
    doubles. Ties are broken by ascending id. With `exclude_own`, vectors with the query's id are skipped.
    The rotation is fitted on at most `rotation_sample_size` vectors and only affects performance.

    Lower-dimensional vectors are zero-padded. A row is dropped if its id or vector is null, a component
    is null or not finite, or its squared norm would overflow. Rows are not deduplicated.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    items = materialize(_filter_valid_vectors(vectors, element_type))
    valid_queries = materialize(
        _filter_valid_vectors(queries, element_type).withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    query_count, query_dimension = get_count_and_dimension(valid_queries, "vector")
    dimension = max(query_dimension, get_count_and_dimension(items, "vector")[1])
    search = TopKSearch(
        *_fit_rotation(items, dimension, rotation_sample_size), k, exclude_own
    )

    shard_size = max(k + 1, VALUES_PER_SHARD // dimension)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        1 + query_count // shard_size, min(cores, query_count // QUERY_BATCH_SIZE)
    )
    valid_queries = valid_queries.withColumn(
        "block", F.pmod(F.hash("query"), F.lit(num_blocks))
    )
    items = with_offsets(items, [F.desc("length"), "vec_id"], F.lit(1))
    items = materialize(
        items.withColumn("shard", F.floor(F.col("offset") / shard_size)).drop("offset")
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    initial_queries = valid_queries.withColumns(
        {"shard": F.lit(0).cast("long"), "floor": F.lit(float("-inf"))}
    )
    initial_hits = materialize(
        _scan_cells(
            search,
            initial_queries,
            items.filter(F.col("shard") == 0).withColumn("block", all_blocks),
        )
    )
    thresholds = initial_hits.groupBy("query").agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).alias("floor")
    )
    valid_queries = materialize(
        valid_queries.join(thresholds, "query", "left").fillna({"floor": float("-inf")})
    )
    cells = broadcast_if_small(_find_candidate_cells(valid_queries, items, all_blocks))
    hits = initial_hits.unionByName(
        _scan_cells(
            search, valid_queries.join(cells, "block"), items.join(cells, "shard")
        )
    )

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
