"""Check that sketches, samples and iterative scores are within tolerance of the exact results."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_messy_tables, write_extracts
from tests.comparison import assert_same_rows, connect_duckdb
from yardflow.entities.sql import (
    LIFTS,
    TRANSFERS,
    VISITS,
    normalize_code,
    seconds_between,
)
from yardflow.quality.queries import sample_visits
from yardflow.quality.sampling import sample_extracts
from yardflow.reports import queries, sketches
from yardflow.sources.extracts import read_extracts


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, tmp_path):
    return (
        str(data_root / "sf0.01")
        if request.param == "sample"
        else write_extracts(tmp_path, **make_messy_tables(seed=5))
    )


def run_duckdb_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_distinct_visit_estimates_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    exact_counts = run_duckdb_query(
        data_dir,
        f"""SELECT {normalize_code("stack")} AS s, year(exec_ts) AS y, month(exec_ts) AS m, count(*), count(DISTINCT item_key)
        FROM item_location WHERE s <> '' AND y IS NOT NULL AND item_key IS NOT NULL GROUP BY s, ROLLUP (y, m)""",
    )
    estimates = {
        (row.stack, row.year, row.month): row
        for row in queries.approx_distinct_visits(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for stack, year, month, row_count, visit_count in exact_counts:
        row = estimates[stack, year, month]
        assert (row.level, row.row_count) == (
            "month" if month else "year" if year else "all",
            row_count,
        )
        assert abs(row.visits - visit_count) <= max(2, 0.05 * visit_count)


def test_distinct_visit_estimates_are_within_tolerance_at_high_cardinality(spark):
    exec_ts = F.make_date(
        F.lit(2022), (F.col("id") % 3 + 1).cast("int"), F.lit(1)
    ).cast("timestamp_ntz")
    columns = {
        "item_key": F.col("id") % 200_000,
        "stack": F.lit("S1"),
        "exec_ts": exec_ts,
    }
    history_df = spark.range(600_000).withColumns(columns)
    estimates = [
        row.visits for row in sketches.estimate_distinct_visits(history_df).collect()
    ]
    assert estimates == pytest.approx([200_000] * 5, rel=0.05)


def test_dwell_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    dwell_sql = seconds_between("arr_ts", "dep_ts")
    completed_sql = f"({VISITS}) WHERE dep_ts >= arr_ts"
    groups = run_duckdb_query(
        data_dir,
        f"SELECT site_id, fel, year(dep_ts), list({dwell_sql}) FROM {completed_sql} GROUP BY ALL",
    )
    estimates = {
        tuple(row[:3]): row
        for row in queries.approx_dwell_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for *group_key, dwell_times in groups:
        row, dwell_times, tolerance = (
            estimates[tuple(group_key)],
            sorted(dwell_times),
            0.002 * len(dwell_times) + 1,
        )
        assert row.visits == len(dwell_times)
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert value in dwell_times
            min_rank = bisect_left(dwell_times, value) + 1
            max_rank = bisect_right(dwell_times, value)
            assert (
                min_rank - tolerance
                <= quantile * len(dwell_times)
                <= max_rank + tolerance
            )


def test_frequent_keys_match_exact_counts_at_one_percent_support(spark, data_dir):
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{column}', {expression} AS v, count(*), (SELECT count(*) FROM item_location) AS n
        FROM item_location WHERE v IS NOT NULL
        GROUP BY v HAVING count(*) * 100 >= (SELECT count(*) FROM item_location)"""
        for column, expression in (
            ("item_key", "item_key::VARCHAR"),
            ("stack", normalize_code("stack")),
        )
    )
    assert_same_rows(
        queries.frequent_history_keys(spark, data_dir),
        run_duckdb_query(data_dir, expected_sql),
    )


def test_flow_rank_matches_exact_page_rank_solution(spark, data_dir):
    stack_index = {
        stack: index
        for index, (stack,) in enumerate(
            run_duckdb_query(data_dir, f"SELECT DISTINCT stack FROM ({LIFTS})")
        )
    }
    num_stacks = len(stack_index)
    flows = np.zeros((num_stacks, num_stacks))
    for _, source, target in run_duckdb_query(data_dir, TRANSFERS):
        flows[stack_index[source], stack_index[target]] += 1
    outflows = flows.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflows > 0, flows / np.maximum(outflows, 1), 1 / num_stacks
    )
    expected_scores = np.linalg.solve(
        np.eye(num_stacks) - 0.85 * transition_matrix.T,
        np.full(num_stacks, 0.15 / num_stacks),
    )
    rows = sorted(
        queries.stack_flow_rank(spark, data_dir).collect(),
        key=lambda row: stack_index[row.stack],
    )
    assert [row.score for row in rows] == pytest.approx(expected_scores, rel=1e-7)
    assert [tuple(row[2:]) for row in rows] == list(
        zip(flows.sum(axis=0), flows.sum(axis=1), strict=True)
    )


def test_sample_contains_five_percent_of_keys_overall_and_in_each_half(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    keys = [
        key
        for (key,) in run_duckdb_query(
            data_dir,
            "SELECT DISTINCT item_key FROM item WHERE item_key NOT NULL ORDER BY 1",
        )
    ]
    sampled_keys = {row.item_key for row in sample_visits(spark, data_dir).collect()}
    for subset in (keys, keys[: len(keys) // 2], keys[len(keys) // 2 :]):
        assert (
            abs(len(sampled_keys.intersection(subset)) - 0.05 * len(subset))
            <= math.sqrt(len(subset)) + 1
        )


def test_sampling_keeps_all_related_rows_and_is_deterministic_per_key(
    spark, tmp_path, store
):
    extracts = read_extracts(
        spark, write_extracts(tmp_path / "all", **make_messy_tables(seed=6))
    )
    sample_extracts(extracts, store, fraction=0.4)
    sampled_keys = {row.item_key for row in store.read("item").collect()}
    for name, df in extracts.by_name().items():
        expected = [
            row
            for row in df.collect()
            if name == "yard_area" or row.item_key in sampled_keys
        ]
        assert_same_rows(store.read(name), expected)
    sample_extracts(
        extracts.replace(item=extracts.item.filter("item_key > 10000050")),
        store,
        fraction=0.4,
    )
    assert (
        {row.item_key for row in store.read("item").collect()}
        == {key for key in sampled_keys if key > 10000050}
        != set()
    )
