"""Tests for scans and shuffles in physical plans, covering intermediate writes as well as the final result."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from yardflow import session
from yardflow.catalog import QUERIES
from yardflow.operators.skew import COPIES_PER_BLOCK, repeat_rows


@pytest.fixture
def plans_of(spark, data_root, monkeypatch):
    """Provide a function that runs a query and returns the physical plans of its writes, then of its result."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def collect_plans(query_name):
        monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
        result_df = QUERIES[query_name](spark, str(data_root / "sf0.001"))
        return [get_physical_plan(df) for df in (*written_dfs, result_df)]

    return collect_plans


def count_history_scans(plans):
    return len(re.findall(r"Location: .*item_location\.parquet", "".join(plans)))


def count_shuffles(plans):
    return len(re.findall(r"\(\d+\) Exchange", "".join(plans)))


@pytest.mark.parametrize(
    "name", ["wide_mart_build", "star_mart_build", "dictionary_warehouse_load"]
)
def test_mart_build_scans_history_once_without_cross_joins_or_udfs(plans_of, name):
    plans = plans_of(name)
    assert count_history_scans(plans) == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas", "".join(plans)
    )


@pytest.mark.usefixtures("every_key_is_heavy")
def test_stack_stays_do_not_recompute_first_pass(plans_of):
    plans = plans_of("stack_stays")
    assert count_history_scans(plans) == 2 and count_shuffles(plans) <= 8


def test_reconciliation_scans_history_at_most_once_per_plan(plans_of):
    assert (
        max(count_history_scans([plan]) for plan in plans_of("mart_reconciliation"))
        == 1
    )


def test_reconciliation_scales_shuffle_partitions_with_row_count(
    spark, data_root, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    partition_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        partition_counts.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, *args, **kwargs)

    baseline = int(spark.conf.get(conf_key))
    history_df = spark.read.parquet(str(data_root / "sf0.001/item_location.parquet"))
    monkeypatch.setattr(
        session, "TASK_INPUT_ROWS", history_df.count() // (2 * baseline)
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    QUERIES["mart_reconciliation"](spark, str(data_root / "sf0.001"))
    assert (
        min(partition_counts) >= 2 * baseline
        and int(spark.conf.get(conf_key)) == baseline
    )


def test_repeat_rows_repartitions_only_rows_with_large_counts(spark):
    df = spark.range(40, numPartitions=4).withColumn(
        "copies", F.expr(f"if(id = 0, {30 * COPIES_PER_BLOCK}, 2)")
    )
    task_counts = (
        repeat_rows(df, "copies")
        .groupBy("id", F.spark_partition_id().alias("task"))
        .count()
        .collect()
    )
    assert {(row.id, row.task) for row in task_counts if row.id} == {
        (key, key // 10) for key in range(1, 40)
    }
    assert sum(row.id == 0 for row in task_counts) > 4
