"""Test the generic operators against brute-force references and on skewed input."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import at
from tests.comparison import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    largest_group_fraction,
)
from yardflow.operators import graph, integrity, ordered, relational, skew
from yardflow.operators.dimensions import assign_surrogate_keys, month_calendar
from yardflow.operators.intervals import count_overlapping_owners
from yardflow.operators.relational import create_literal_df
from yardflow.schemas import build_schema
from yardflow.session import session_settings


def hours(offset):
    return at("2022-01-01") + timedelta(hours=offset)


def make_skewed_df(spark, hot_key=0):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key).cast("long")).otherwise(
        F.col("id")
    )
    timestamp = F.lit("2022-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        mins=F.col("id").cast("int")
    )
    return spark.range(40_000, numPartitions=32).select(
        key.alias("key"), timestamp.alias("time")
    )


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize(
    "columns", [["key", "time"], ["key"]], ids=["different rows", "exact copies"]
)
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, hot_key, columns):
    skewed_df = make_skewed_df(spark, hot_key).select(columns)
    lookup_df = spark.range(1_000).select(
        (F.col("id") % 600).alias("key"), F.col("id").alias("value")
    )
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        unsalted_df = skewed_df.join(lookup_df, "key", "left")
        salted_df = skew.salted_join(
            skewed_df, lookup_df, ["key"], skew.find_hot_keys(skewed_df, "key"), "left"
        )
        assert_same_rows(salted_df, unsalted_df)
        assert largest_group_fraction(unsalted_df, [F.spark_partition_id()]) > 0.5
        assert largest_group_fraction(salted_df, [F.spark_partition_id()]) < 0.25


@pytest.mark.parametrize(
    ("size", "join"),
    [(10, "BroadcastHashJoin"), (skew.MAX_BROADCAST_ROWS + 1, "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_within_row_limit(spark, capsys, size, join):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        spark.range(5).join(skew.broadcast_if_small(spark.range(size)), "id").explain()
    assert join in capsys.readouterr().out


def test_time_buckets_shrink_to_fit_task_row_limit(spark, monkeypatch):
    skewed_df = make_skewed_df(spark)
    assert skew.plan_time_buckets(skewed_df.filter("key > 0"), "key", "time") is None
    assert (
        largest_group_fraction(
            skewed_df, ["key", skew.plan_time_buckets(skewed_df, "key", "time").index]
        )
        == 720 / 40_000
    )
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    assert (
        largest_group_fraction(
            skewed_df, ["key", skew.plan_time_buckets(skewed_df, "key", "time").index]
        )
        == 100 / 40_000
    )


def test_time_buckets_split_bursts_but_not_duplicate_timestamps(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    start_ts = F.lit("2022-01-01").cast("timestamp_ntz")
    burst_df = spark.range(3_000).select(
        F.lit(0).alias("key"), (start_ts + F.make_dt_interval(secs="id")).alias("time")
    )
    assert (
        largest_group_fraction(
            burst_df, [skew.plan_time_buckets(burst_df, "key", "time").index]
        )
        < 250 / 3_000
    )
    duplicates_df = burst_df.withColumn("time", start_ts)
    assert (
        largest_group_fraction(
            burst_df, [skew.plan_time_buckets(duplicates_df, "key", "time").index]
        )
        == 1
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeated_df = skew.repeat_rows(
        create_literal_df(spark, [("a", 1), ("b", 2_000_001)], "name string, n long"),
        "n",
    )
    assert_same_rows(repeated_df.groupBy("name").count(), [("a", 1), ("b", 2_000_001)])
    assert largest_group_fraction(repeated_df, [F.spark_partition_id()]) < 0.25


@pytest.mark.parametrize("split", [None, "true", "key = 1", "key IS NULL"])
def test_running_aggregates_are_independent_of_bucketing(spark, split):
    rng = random.Random(3)
    steps = rng.sample(range(400), 150)
    rows = [
        (rng.choice([None, 1, 2]), step, rng.choice([None, *range(-5, 20)]))
        for step in steps
    ]

    def compute_expected(aggregate, key, in_frame):
        values = [
            value
            for row_key, step, value in rows
            if row_key == key and in_frame(step) and value is not None
        ]
        return aggregate(values) if values else None

    result_df = ordered.with_running_aggregates(
        create_literal_df(spark, rows, "key int, step int, value int"),
        ["key"],
        ["step"],
        split and skew.BucketSpec(F.expr(split), F.floor(F.col("step") / 17)),
        a=ordered.sum_before(F.col("value")),
        b=ordered.max_before(F.col("value")),
        c=ordered.sum_after(F.col("value")),
        d=ordered.min_after(F.col("value")),
    )
    expected = [
        (key, step, value)
        + tuple(
            compute_expected(aggregate, key, step.__gt__) for aggregate in (sum, max)
        )
        + tuple(
            compute_expected(aggregate, key, step.__lt__) for aggregate in (sum, min)
        )
        for key, step, value in rows
    ]
    assert_same_rows(result_df, expected)


def test_runs_span_buckets_and_end_at_nulls(spark):
    values = [*"aaa", None, None, *"abb"]
    steps_df = create_literal_df(
        spark, [(1, *step) for step in enumerate(values)], "k int, t int, v string"
    )
    runs_df = ordered.collapse_runs(
        steps_df, "k", ["t"], "v", skew.BucketSpec(F.lit(True), F.floor(F.col("t") / 2))
    )
    assert_same_rows(
        runs_df, [(1, 0, "a", 1, 3, 3), (1, 5, "a", 2, 1, 6), (1, 6, "b", 3, 2, None)]
    )


def test_forward_asof_join_excludes_exact_matches_and_breaks_ties_by_min_value(spark):
    events_df = create_literal_df(
        spark,
        [(1, 5, "x"), (1, 90, "c"), (1, 90, "b"), (None, 9, "n")],
        "k int, t int, v string",
    )
    probes = [(1, 4), (1, 5), (1, 5), (1, 90), (1, None), (None, 1), (2, 1)]
    buckets = skew.BucketSpec(F.lit(True), F.floor(F.col("t") / 10))
    joined_df = ordered.join_asof_forward(
        create_literal_df(spark, probes, "k int, t int"),
        events_df,
        "k",
        "t",
        "v",
        buckets,
    )
    expected_matches = [(5, "x"), (90, "b"), (90, "b"), None, None, None, None]
    assert_same_rows(
        joined_df,
        [
            (*probe, match)
            for probe, match in zip(probes, expected_matches, strict=True)
        ],
    )


@pytest.mark.usefixtures("every_key_is_heavy")
def test_percentiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {
        None: [7],
        "tied": [3] * 9 + [900],
        "spread": [rng.randrange(-300, 3_000) for _ in range(501)],
    }
    df = create_literal_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, v long",
    )
    quantiles = [0.0, 0.5, 0.9, 0.99, 1.0]
    percentile_exprs = [
        ordered.interpolated_percentile("v", quantile) for quantile in quantiles
    ]
    result_df = (
        ordered.build_cumulative_histogram(df, ["name"], "v")
        .groupBy("name")
        .agg(*percentile_exprs)
    )
    assert_same_rows(
        result_df,
        [
            (name, *np.quantile(values, quantiles).tolist())
            for name, values in groups.items()
        ],
    )


@pytest.mark.usefixtures("every_key_is_heavy")
def test_owners_with_multiple_overlapping_intervals_are_counted_once(spark):
    rng, rows = random.Random(7), []
    for owner in range(60):
        boundaries = sorted(rng.sample(range(200), rng.choice([2, 3, 5, 60])))
        weight = rng.randrange(3)
        rows += [
            (
                rng.choice("aab"),
                owner,
                hours(start),
                hours(end),
                rng.random() < 0.4,
                1,
                weight,
            )
            for start, end in zip(boundaries, boundaries[1:], strict=False)
        ]
    schema = "group string, owner int, start timestamp_ntz, end timestamp_ntz, asks boolean, one int, weight int"

    def compute_expected(group, owner, start, end):
        overlapping_rows = [
            row for row in rows if row[0] == group and row[2] < end and start < row[3]
        ]
        weight_by_owner = {
            row[1]: row[6] for row in overlapping_rows if row[1] != owner
        }
        return (
            group,
            owner,
            start,
            end,
            True,
            len(weight_by_owner),
            sum(weight_by_owner.values()),
        )

    counts_df = count_overlapping_owners(
        create_literal_df(spark, rows, schema), ["one", "weight"]
    )
    assert_same_rows(counts_df, [compute_expected(*row[:4]) for row in rows if row[4]])


@pytest.mark.usefixtures("every_key_is_heavy")
def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = range(300)
    star_nodes = range(1_000, 1_100)
    cycle_nodes = range(2_000, 2_003)
    edges = [
        *zip(path_nodes[1:], path_nodes, strict=False),
        *((star_nodes[50], node) for node in star_nodes),
        (5_000, None),
    ]
    edges += [(cycle_nodes[index - 1], cycle_nodes[index]) for index in range(3)] * 2
    labels_df = graph.connected_components(
        create_literal_df(spark, edges, "node int, neighbour int")
    )
    components_df = (
        labels_df.groupBy("label")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("label")
    )
    assert_same_rows(
        components_df,
        [(tuple(nodes),) for nodes in (path_nodes, star_nodes, cycle_nodes)],
    )


def test_page_rank_matches_exact_solution(spark):
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 0, 1),
        (1, 2, 1),
        (2, 3, 5),
        (2, 0, 2),
        (4, 2, 1),
    ]
    num_nodes = 6
    damping = 0.85
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    edges_df = create_literal_df(spark, edges, "node long, neighbour long, weight long")
    scores = dict(
        graph.page_rank(
            spark.range(num_nodes).toDF("node"), edges_df, damping
        ).collect()
    )
    assert scores == pytest.approx(dict(enumerate(expected_scores)), abs=1e-9)


def test_surrogate_keys_continue_from_existing_max(spark):
    initial_rows = [("b", "x"), (None, "x"), ("", None), ("b", "x")]
    new_rows = [("a", "y"), (None, "x"), (None, None)]
    existing_df = assign_surrogate_keys(
        create_literal_df(spark, initial_rows, "p string, q string"), "id"
    )
    assert_same_rows(existing_df, [(1, None, "x"), (2, "", None), (3, "b", "x")])
    added_df = assign_surrogate_keys(
        create_literal_df(spark, new_rows, "p string, q string"), "id", existing_df
    )
    assert_same_rows(added_df, [(4, None, None), (5, "a", "y")])


def test_month_calendar_skips_years_without_data(spark):
    months = month_calendar(
        create_literal_df(spark, [(2021,), (2023,), (2021,), (None,)], "year int")
    ).collect()
    assert Counter(row.year for row in months) == {2021: 12, 2023: 12}
    assert ("202302", 2023, 2) in months


def test_keep_max_per_key_ranks_nulls_lowest_and_strings_by_code_point(spark):
    rows = [(1, "z", None), (1, None, 2), (1, "a", 2), (1, "B", 2), (None, "n", None)]
    deduplicated_df = relational.keep_max_per_key(
        create_literal_df(spark, rows, "k int, v string, t int"), ["k"], ["t"]
    )
    assert_same_rows(deduplicated_df, [(1, "a", 2), (None, "n", None)])


def test_project_to_schema_matches_by_name_and_fills_missing_columns(spark):
    df = create_literal_df(
        spark, [("x", "S1", 5)], "`a.b` string, STACK string, Item_Key int"
    )
    projected_df = relational.project_to_schema(
        df, build_schema(["item_key", "area", "stack"])
    )
    assert_same_rows(projected_df, [(5, None, "S1")])
    assert projected_df.schema["stack"].metadata == {"width": 3}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(relational.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        relational.collect_bounded(spark.range(4), 3, "rows")


def test_integrity_checks_report_primary_and_foreign_key_violations(spark):
    parent_df = create_literal_df(spark, [(1,), (1,), (None,)], "k int")
    child_df = create_literal_df(spark, [(1,), (9,), (9,), (None,)], "k int")
    pk_violations_df = integrity.find_primary_key_violations(parent_df, "k")
    fk_violations_df = integrity.find_foreign_key_violations(child_df, parent_df, "k")
    assert_same_rows(
        pk_violations_df, [(1, "repeated", 2, 1), (None, "null_key", 1, 1)]
    )
    assert_same_rows(fk_violations_df, [(9, 2)])
    integrity.require_no_violations({"sound": fk_violations_df.filter("k = 1")})
    with pytest.raises(
        integrity.IntegrityError, match="orphans: 1 found.*repeats: 2 found"
    ):
        integrity.require_no_violations(
            {"repeats": pk_violations_df, "orphans": fk_violations_df}
        )
