"""Tests for embedding similarity search against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.builders import compute_component_ids, make_vectors_df
from yardflow.llm import embedding_dedup, nn_descent, top_k
from yardflow.llm.embedding_dedup import find_near_duplicate_vectors
from yardflow.llm.nn_descent import NNDescentConfig
from yardflow.llm.vectors import quantize
from yardflow.operators.skew import HotKeys
from yardflow.session import session_settings
from yardflow.sources.scratch import materialize

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = (
            (-sum(x * y for x, y in zip(query, vector)), key)
            for key, vector in rows
            if key != query_id
        )
        yield from (
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], start=1)
        )


def brute_force_adjacency(points, labels, threshold):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )


def make_labelled_vectors(spark, points, labels, extra_rows=()):
    rows = [
        *zip(range(len(points)), points.tolist(), labels.tolist(), strict=True),
        *extra_rows,
    ]
    return make_vectors_df(spark, rows, more_columns=", kind int")


@pytest.mark.parametrize("element", ["long", "double"])
def test_top_inner_products_match_brute_force_across_blocks_and_shards(
    spark, monkeypatch, element
):
    monkeypatch.setattr(top_k, "VALUES_PER_SHARD", 6 * 40)
    rng = np.random.default_rng(0)
    points = (
        rng.integers(-3, 4, (400, 6)) * rng.choice([1, 1, 2, 30], (400, 1))
    ).tolist()
    points += [
        [0] * 6,
        [],
        [5],
        [-(10**9) - 1] * 6 if element == "long" else [0.5] * 6,
        *[points[0]] * 30,
    ]
    rows = [*enumerate(points), (7, points[7])]
    query_rows = [row for row in rows if row[0] % 7 == 0 or 400 <= row[0] < 404]
    invalid_rows = [(-1, None), (-2, [1, None]), (None, points[0])]
    result_df = top_k.find_top_inner_products(
        make_vectors_df(spark, query_rows + invalid_rows, element),
        make_vectors_df(spark, rows + invalid_rows, element),
        9,
    )
    expected = list(brute_force_top_k(query_rows, rows, 9))
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_large_k_returns_all_valid_vectors_and_excludes_invalid_ones(spark):
    vectors_df = make_vectors_df(
        spark,
        enumerate(
            [[0.5, -0.01], [1.0, 1.0], [-0.02, 0.0], *INVALID_VECTORS, [1e30, 0.0]]
        ),
        "float",
    )
    vectors_df = vectors_df.withColumn("embedding", quantize(F.col("embedding"), 64))
    result_df = top_k.find_top_inner_products(vectors_df, vectors_df, 20)
    quantized_rows = [(0, [32, -1]), (1, [64, 64]), (2, [-2, 0])]
    assert_same_rows(result_df, brute_force_top_k(quantized_rows, quantized_rows, 20))


def test_bounds_prune_most_inner_product_computations(monkeypatch):
    rng = np.random.default_rng(1)
    product_counts = []
    original_products = top_k._products
    points = (
        rng.standard_normal((4_000, 32))
        * 0.8 ** np.arange(32)
        @ np.linalg.qr(rng.standard_normal((32, 32)))[0]
    )
    shard = pa.table(
        {
            "vec_id": range(4_000),
            "vector": list(points),
            "length": np.linalg.norm(points, axis=1),
        }
    )
    query_block = (
        shard[:50]
        .append_column("query", [range(50)])
        .append_column("floor", [[-math.inf] * 50])
    )
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: product_counts.append(len(args[1])) or original_products(*args),
    )
    search = top_k.TopKSearch(
        np.linalg.svd(points.T @ points)[0], leading=8, k=5, exclude_own=False
    )
    [(_, _, neighbour_ids, _)] = search.scan(query_block, shard)
    assert (
        neighbour_ids.reshape(50, 5)
        == np.argsort(-points[:50] @ points.T, axis=1)[:, :5]
    ).all()
    assert sum(product_counts) < 0.03 * 50 * 4_000


def test_link_counts_and_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "TILE_SIZE", 100)
    monkeypatch.setattr(embedding_dedup, "TILE_SIZE", 20)
    rng = np.random.default_rng(2)
    random_points = rng.standard_normal((900, 24))

    def add_noise(centres, scale):
        return centres + scale * rng.standard_normal(centres.shape)

    angles = np.linspace(0, 3, 20)[:, None]
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    clusters = [
        add_noise(random_points[[0] * size], scale)
        for size, scale in ((50, 0), (150, 0.01), (300, 0.12))
    ]
    points = np.vstack(
        [random_points, add_noise(random_points[:300], 0.18), chain, *clusters]
    ) * rng.uniform(0.5, 2, (1_720, 1))
    labels = (rng.random(len(points)) < 0.1).astype(int)
    edge_case_rows = [
        (2_000 + index, vector, 0)
        for index, vector in enumerate([*INVALID_VECTORS, [], [0.0], [0.0]])
    ]
    edge_case_rows += [(key, points[0].tolist(), None) for key in (3_000, 3_001)]

    result_df = find_near_duplicate_vectors(
        make_labelled_vectors(spark, points, labels, edge_case_rows),
        0.98,
        "kind",
        NNDescentConfig(target_recall=1),
    )
    adjacency = brute_force_adjacency(points, labels, 0.98)
    groups = compute_component_ids(range(len(points)), adjacency)
    expected = [
        (key, count, groups[key], key == groups[key], 1.0)
        for key, count in enumerate(adjacency.sum(axis=1))
    ]
    assert adjacency.sum(axis=1).max() > 300
    assert_same_rows(
        result_df, expected + [(key, 0, key, True, 1.0) for key, *_ in edge_case_rows]
    )


def test_hot_node_comparisons_are_tiled_and_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIZE", 20)
    point = F.col("id").alias("point")
    assignment_cols = F.when(point < 600, 0).otherwise(point).alias("node"), (
        point % 30
    ).alias("tile")
    members_df = spark.range(700).select(
        point, F.array(F.lit(1.0)).alias("vector"), *assignment_cols
    )
    node_pairs_df = spark.range(600, 700).selectExpr(
        "id AS node", "1L AS size", "0L AS host", "29L AS last_tile"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tile_pairs = embedding_dedup.build_tile_pairs(
            materialize(node_pairs_df),
            materialize(members_df),
            HotKeys("node", {0: 600}),
        )
        tile_pairs = tile_pairs.select(
            "guests.point", "residents.point", F.spark_partition_id()
        ).collect()
    point_pairs = [
        pair
        for left_points, right_points, _ in tile_pairs
        for pair in product(left_points, right_points)
    ]
    assert sorted(point_pairs) == list(product(range(600, 700), range(600)))
    assert (
        len(tile_pairs) == 5 * 30
        and max(Counter(partition_id for *_, partition_id in tile_pairs).values())
        <= len(tile_pairs) / 3
    )


def test_deduplication_handles_duplicate_and_null_ids_and_short_and_extreme_vectors(
    spark,
):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (2, [1e-300]),
        (None, [0.0, 1.0]),
    ]
    expected = [
        *[(1, 3, 1, True)] * 2,
        (None, 3, 1, False),
        (2, 3, 1, False),
        (None, 0, None, True),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(make_vectors_df(spark, rows)).drop(
            "audited_recall"
        ),
        expected,
    )


def test_audit_measures_and_warns_about_low_recall(spark):
    rng = np.random.default_rng(3)
    points = np.tile(rng.standard_normal((600, 64)), (2, 1)) + rng.normal(
        0, 0.5, (1_200, 64)
    )
    labels = np.zeros(len(points), int)
    low_recall_config = NNDescentConfig(
        neighbours=2, projections=1, leaf_size=4, max_rounds=1
    )
    with pytest.warns(UserWarning, match="recall is only"):
        result_df = find_near_duplicate_vectors(
            make_labelled_vectors(spark, points, labels), 0.7, descent=low_recall_config
        )
    link_count, recall = result_df.agg(
        F.sum("n_links"), F.max("audited_recall")
    ).first()
    assert 0 < recall < 0.9 and recall == pytest.approx(
        link_count / brute_force_adjacency(points, labels, 0.7).sum(), abs=0.01
    )
