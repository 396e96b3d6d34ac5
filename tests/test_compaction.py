"""Tests that compacting small loads changes only the storage layout. The deliveries are synthetic."""

import pytest

from tests.builders import write_files
from tests.comparison import assert_same_rows
from yardflow.operators.relational import create_literal_df
from yardflow.staging.compaction import (
    compact_loads,
    build_compaction_report,
    find_compaction_groups,
)
from yardflow.staging.csv_load import (
    create_staging_tables,
    reconcile_row_counts,
    load_csv_folder,
    withdraw_folders,
)

DELIVERIES = [
    {
        "backfill/5_ITEM_OOG.csv": "ITEM_KEY"
        + "".join(f"\n{key}" for key in range(100, 120))
    },
    {
        "monday/5_ITEM_OOG.csv": "ITEM_KEY\n1\n1\n2",
        "monday/4_ITEM_REEFER.csv": "ITEM_KEY\njunk",
    },
    {
        "tuesday/5_ITEM_OOG.csv": "ITEM_KEY\n2\n3",
        "tuesday/4_ITEM_REEFER.csv": "ITEM_KEY\n4",
    },
]


@pytest.mark.parametrize(
    ("sizes", "runs"),
    [
        ({}, []),
        ({1: 11, 2: 0, 3: 11}, []),
        ({4: 5, 2: 5, 7: 1, 8: 50, 9: 0, 10: 3, 11: 7}, [[2, 4], [9, 10, 11]]),
    ],
)
def test_groups_only_adjacent_loads_within_size_limit(sizes, runs):
    assert find_compaction_groups(sizes, limit=10) == runs


def test_compacted_deliveries_can_still_be_withdrawn(
    spark, tmp_path, store, killed_before_publishing
):
    for files in DELIVERIES:
        source_dir = write_files(tmp_path / "in", files)
        load_csv_folder(source_dir, store)
    before = store.snapshot()
    with killed_before_publishing():
        compact_loads(store, rows_per_load=5)
    assert store.snapshot().manifest == before.manifest

    compact_loads(store, rows_per_load=5)
    after = store.snapshot()
    non_empty_tables_df = build_compaction_report(before, after).filter(
        "rows_before > 0"
    )
    assert_same_rows(
        non_empty_tables_df,
        [("item_oog", 3, 24, 2, 24, True), ("item_reefer", 3, 1, 2, 1, True)],
    )
    assert_same_rows(reconcile_row_counts(after), reconcile_row_counts(before))
    assert before.folders("item_oog")[0] in after.folders("item_oog")

    compact_loads(store, rows_per_load=5)
    assert (
        load_csv_folder(source_dir, store) == 0
        and store.snapshot().manifest == after.manifest
    )
    withdraw_folders(create_literal_df(spark, [("monday",)], "folder string"), store)
    assert_same_rows(
        store.read("item_oog").select("item_key"), zip([2, 3, *range(100, 120)])
    )
    changed_tables_df = build_compaction_report(after, store.snapshot()).filter(
        "NOT same_rows"
    )
    assert_same_rows(changed_tables_df.select("table_name"), [("item_oog",)])


def test_compaction_is_noop_without_loads(store):
    create_staging_tables(store)
    before = store.snapshot()
    compact_loads(store)
    assert store.snapshot().manifest == before.manifest
