"""Check that incremental loads give the same tables when batches are reordered, replayed or interrupted."""

from datetime import date

from pyspark.sql import functions as F

from tests.builders import (
    at,
    extracts,
    make_five_visit_tables,
    make_dataframe,
    make_lift_row,
    make_messy_tables,
    order,
    make_yard_area_row,
    make_visit_row,
    write_extracts,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    get_physical_plan,
)
from yardflow.entities.sql import LATEST_ROWS
from yardflow.entities.visits import latest_rows
from yardflow.incremental.keyed import build_key_range_filter
from yardflow.incremental.star import FactMerger, extend_locations
from yardflow.incremental.visits import (
    CURRENT_VISITS_TABLE,
    REJECTED_VISITS_TABLE,
    upsert_visits,
    build_version_history,
)
from yardflow.incremental.wide import (
    FACT_BY_MONTH_TABLE,
    filter_by_arrival_month,
    classify_fact_changes,
    refresh_wide_fact,
    store_wide_fact,
)
from yardflow.marts.sql import STAR_FACT, WIDE_FACT
from yardflow.plans.star_mart import (
    FACT,
    LOCATIONS,
    MONTHS,
    build_star_mart,
    read_fact_with_locations,
)
from yardflow.sources.extracts import read_extracts, read_table
from yardflow.sources.store import TableStore


def test_upsert_keeps_latest_row_per_key(
    spark, tmp_path, store, killed_before_publishing
):
    rows = make_messy_tables(seed=2)["item"]
    batches = [make_dataframe(spark, "item", rows[start::3]) for start in range(3)]
    upsert_visits(batches[2], "2", store)
    rows_before = to_multiset(store.read(CURRENT_VISITS_TABLE))
    with killed_before_publishing():
        upsert_visits(batches[0], "0", store)
    assert to_multiset(store.read(CURRENT_VISITS_TABLE)) == rows_before
    for batch_id in (0, 2, 1):
        upsert_visits(batches[batch_id], str(batch_id), store)
    assert_matches_sql(
        store.read(CURRENT_VISITS_TABLE),
        LATEST_ROWS,
        write_extracts(tmp_path / "all", item=rows),
    )
    assert (
        store.read(REJECTED_VISITS_TABLE).count()
        == sum(row["item_key"] is None for row in rows)
        > 0
    )


def test_reverting_to_earlier_values_creates_new_version(spark):
    updates = [
        {"item_key": 1, "fel": fel, "upd_ts": at(f"2022-01-0{day}")}
        for day, fel in enumerate("FFEF", start=1)
    ]
    versions_df = build_version_history(
        make_dataframe(spark, "item", updates * 2)
    ).select("version_no", "fel", "valid_to", "is_current")
    expected = [
        (1, "F", at("2022-01-03"), False),
        (2, "E", at("2022-01-04"), False),
        (3, "F", None, True),
    ]
    assert_same_rows(versions_df, expected)


def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path, store):
    tables = make_five_visit_tables()
    store_wide_fact(extracts(spark, **tables), store)
    initial_snapshot = store.snapshot()
    new_rows = {
        "item": [make_visit_row(7, None, None)],
        "pregate_transact": [order(7), order(42, area="B02")],
        "item_location": [make_lift_row(7, "S01"), make_lift_row(42, "S02")],
    }
    data_dir = write_extracts(
        tmp_path / "all",
        **{name: rows + new_rows.get(name, []) for name, rows in tables.items()},
    )
    new_dfs = [make_dataframe(spark, name, rows) for name, rows in new_rows.items()]
    for _ in range(2):
        assert refresh_wide_fact(read_extracts(spark, data_dir), new_dfs, store) == [
            0,
            202101,
        ]
        assert_matches_sql(store.read(FACT_BY_MONTH_TABLE), WIDE_FACT, data_dir)
    assert (
        store.snapshot().folders(FACT_BY_MONTH_TABLE, [202112])
        == initial_snapshot.folders(FACT_BY_MONTH_TABLE, [202112])
        != []
    )
    changes_df = classify_fact_changes(
        initial_snapshot.read(FACT_BY_MONTH_TABLE), store.read(FACT_BY_MONTH_TABLE)
    )
    expected = [
        (None, "R1A01", "new"),
        (1, "R1A01", "same"),
        (1, "R2B02", "new"),
        (12, "R1A01", "same"),
    ]
    assert_same_rows(changes_df.select("month", "loc_key", "change"), expected)


def test_existing_locations_keep_their_surrogate_keys(spark, store):
    extend_locations(
        make_dataframe(spark, "yard_area", [make_yard_area_row("B", "S2", None)]), store
    )
    for _ in range(2):
        extend_locations(
            make_dataframe(
                spark,
                "yard_area",
                [
                    make_yard_area_row("A", "S1", "N"),
                    make_yard_area_row("B\t", " S2", None),
                ],
            ),
            store,
        )
        assert_same_rows(
            store.read(LOCATIONS), [(1, "S2", "B", None), (2, "S1", "A", "N")]
        )
    assert len(store.snapshot().folders(LOCATIONS)) == 2


def test_each_history_batch_is_merged_exactly_once(
    spark, tmp_path, store, killed_before_publishing
):
    tables = make_messy_tables(seed=3)
    batches = [
        make_dataframe(spark, "item_location", tables["item_location"][start::2])
        for start in range(2)
    ]
    merger = FactMerger(extracts(spark, **tables), store)
    assert merger.merge(batches[0], "first")
    with killed_before_publishing():
        merger.merge(batches[1], "second")
    assert merger.merge(batches[1], "second")
    assert not merger.merge(batches[0], "first")
    assert_matches_sql(
        read_fact_with_locations(store.snapshot()),
        STAR_FACT,
        write_extracts(tmp_path / "all", **tables),
    )


def test_merge_after_full_build_updates_fact_and_extends_calendar(
    spark, tmp_path, store
):
    tables = make_five_visit_tables()
    late_rows = [row for row in tables["item_location"] if row["item_key"] == 10000002]
    base_extracts = extracts(
        spark,
        **{
            **tables,
            "item_location": [
                row for row in tables["item_location"] if row not in late_rows
            ],
        },
    )
    build_star_mart(base_extracts, TableStore.temporary(spark), store)
    assert store.read(MONTHS).count() == 12
    FactMerger(base_extracts, store).merge(
        make_dataframe(spark, "item_location", late_rows), "late"
    )
    assert store.read(MONTHS).count() == 24
    assert_matches_sql(
        read_fact_with_locations(store.snapshot()),
        STAR_FACT,
        write_extracts(tmp_path / "all", **tables),
    )


def test_rebuild_allows_replay_only_for_batches_it_does_not_include(spark, store):
    base_extracts = extracts(spark, **make_five_visit_tables())
    late_df = make_dataframe(spark, "item_location", [make_lift_row(42, "S01")] * 2)

    def get_total_quantity():
        return store.read(FACT).agg(F.sum("quantity")).first()[0]

    for _ in range(2):
        build_star_mart(base_extracts, TableStore.temporary(spark), store)
        assert get_total_quantity() == 6
        assert (
            FactMerger(base_extracts, store).merge(late_df, "late")
            and get_total_quantity() == 8
        )
    full_extracts = base_extracts.replace(
        item_location=base_extracts.item_location.union(late_df)
    )
    build_star_mart(
        full_extracts, TableStore.temporary(spark), store, held_deliveries=["late"]
    )
    assert (
        not FactMerger(base_extracts, store).merge(late_df, "late")
        and get_total_quantity() == 8
    )


def test_refresh_pushes_down_time_and_key_range_filters(spark, data_root):
    filtered_extracts = filter_by_arrival_month(
        read_extracts(spark, str(data_root / "sf0.001")), [202112, 202201, 202305]
    )
    pushed_filters = {
        name: get_physical_plan(df).partition("PushedFilters")[2]
        for name, df in filtered_extracts.by_name().items()
    }
    assert (
        "GreaterThanOrEqual(arr_ts,2021-12-01T00:00),LessThan(arr_ts,2022-02-01T00:00)"
        in pushed_filters["item"]
    )
    assert all(
        "LessThanOrEqual(item_key," in pushed_filters[name]
        for name in ("item_location", "pregate_transact")
    )


def test_key_range_filter_covers_non_null_keys_and_excludes_large_gaps(spark):
    keys = [
        None,
        -(2**63),
        5,
        5 + 2**30,
        *range(2**31, 2**31 + 10**7, 10**5),
        2**63 - 1,
    ]
    gap_keys = [-7, 2**30 + 10**8, 2**40]
    keys_df, probe_df = (
        make_dataframe(spark, "item_oog", [{"item_key": key} for key in key_list])
        for key_list in (keys, keys + gap_keys)
    )
    assert_same_rows(probe_df.filter(build_key_range_filter(keys_df)), zip(keys[1:]))
    assert probe_df.filter(build_key_range_filter(keys_df.limit(0))).isEmpty()


def test_daily_upsert_leaves_most_stored_files_unchanged(spark, data_root, store):
    item_df = read_table(spark, str(data_root / "sf0.1"), "item")
    is_batch_date = F.to_date("upd_ts").eqNullSafe(date(2023, 6, 15))
    upsert_visits(item_df.filter(~is_batch_date), "the rest", store)
    initial_snapshot = store.snapshot()
    upsert_visits(item_df.filter(is_batch_date), "the day", store)
    unchanged_paths = set(initial_snapshot.folders(CURRENT_VISITS_TABLE)) & set(
        store.snapshot().folders(CURRENT_VISITS_TABLE)
    )
    assert (
        spark.read.parquet(*unchanged_paths).count()
        > 0.7 * initial_snapshot.read(CURRENT_VISITS_TABLE).count()
    )
    assert_same_rows(store.read(CURRENT_VISITS_TABLE), latest_rows(item_df))


def test_table_is_repartitioned_when_partition_size_changes(spark, store):
    for fel, keys_per_partition in (("E", 10), ("F", 1_000)):
        batch_df = make_dataframe(
            spark, "item", [{"item_key": key, "fel": fel} for key in (5, 50)]
        )
        upsert_visits(batch_df, fel, store, keys_per_partition)
    assert_same_rows(
        store.read(CURRENT_VISITS_TABLE).select("item_key", "fel"),
        [(5, "F"), (50, "F")],
    )
