"""Tests for atomic table updates, shared scratch storage and scratch cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from yardflow.schemas import get_staging_schema
from yardflow.sources.scratch import materialize, create_scratch_folder, scratch_scope

PARTITION_EXPR = "floor(id / 10)"


def to_local_path(uri):
    return Path(urlparse(uri).path)


def test_empty_table_preserves_schema_and_column_widths(store):
    with store.update() as update:
        update.create("item", get_staging_schema("item"))
    assert store.read("item").schema == get_staging_schema("item")
    assert store.read("item").count() == 0


def test_tables_are_committed_atomically_and_old_snapshots_stay_readable(spark, store):
    with store.update() as update:
        update.replace_all({"a": spark.range(1), "b": spark.range(2)})
    old_snapshot = store.snapshot()
    with store.update() as update:
        update.replace("a", spark.range(5))
        update.append("b", spark.range(5))
        assert (update.read("b").count(), store.read("b").count()) == (7, 2)
    assert [
        snapshot.read(name).count()
        for snapshot in (old_snapshot, store.snapshot())
        for name in "ab"
    ] == [1, 2, 5, 7]
    assert store.unused_folders() == old_snapshot.folders("a")


def test_failed_update_leaves_no_tables_or_orphaned_folders(spark, store):
    with pytest.raises(Exception, match="made-up failure"), store.update() as update:
        update.replace("a", spark.range(3))
        update.replace(
            "b", spark.range(3).select(F.raise_error("made-up failure").cast("int"))
        )
    assert store.snapshot().schemas() == {}
    assert store.unused_folders() == []


def test_update_killed_before_commit_is_not_visible_and_can_be_retried(
    spark, store, killed_before_publishing
):
    def run_job():
        with store.update() as update:
            update.append("a", spark.range(3))
            update.mark_applied("monday")

    with killed_before_publishing():
        run_job()
    assert "a" not in store.snapshot() and not store.snapshot().has_applied("monday")
    run_job()
    assert store.read("a").count() == 3 and store.snapshot().has_applied("monday")
    assert len(store.unused_folders()) == 1


def test_concurrent_writer_that_commits_second_fails(spark, store):
    with pytest.raises(FileExistsError), store.update() as slow_update:
        slow_update.replace("a", spark.range(1))
        with store.update() as fast_update:
            fast_update.replace("a", spark.range(2))
    assert store.read("a").count() == 2


def test_merge_rewrites_only_affected_partitions(spark, store):
    with store.update() as update:
        update.replace("a", spark.range(25), F.expr(PARTITION_EXPR))
    old_snapshot = store.snapshot()
    with store.update() as update:
        update.merge(
            "a", spark.range(22, 33), F.expr(PARTITION_EXPR), lambda df: df.distinct()
        )
    assert_same_rows(store.read("a"), spark.range(33))
    assert store.snapshot().folders("a", [0, 1]) == old_snapshot.folders("a", [0, 1])
    assert store.snapshot().folders("a", [2]) != old_snapshot.folders("a", [2])


def test_merge_into_unpartitioned_table_includes_all_existing_rows(spark, store):
    with store.update() as update:
        update.replace("a", spark.range(25))
        update.merge(
            "a", spark.range(22, 33), F.expr(PARTITION_EXPR), lambda df: df.distinct()
        )
    assert_same_rows(store.read("a"), spark.range(33))
    assert store.snapshot().read("a", [0]).count() == 10


def test_partition_overwrite_can_empty_partition_but_rejects_rows_outside_targets(
    spark, store
):
    with store.update() as update:
        update.replace("a", spark.range(30), F.expr(PARTITION_EXPR))
        update.replace_parts("a", spark.range(10, 12), F.expr(PARTITION_EXPR), [1, 2])
        assert_same_rows(update.read("a"), spark.range(12))
        with pytest.raises(ValueError, match="not being replaced"):
            update.replace_parts("a", spark.range(15), F.expr(PARTITION_EXPR), [1])


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="has the columns"), store.update() as update:
        update.append("a", spark.range(1))
        update.append("a", spark.range(1).select(F.col("id").cast("string")))


def test_table_name_cannot_cause_path_traversal(spark, store):
    with store.update() as update:
        update.replace("../outside", spark.range(1))
    (folder,) = store.snapshot().folders("../outside")
    assert (
        to_local_path(folder).resolve().is_relative_to(to_local_path(store.root.path))
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_file = to_local_path(materialize(spark.range(3)).inputFiles()[0])
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_scratch_folder_requires_shared_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
