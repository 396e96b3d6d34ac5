"""Tests that streaming output matches batch results despite out-of-order data, duplicates, restarts and replays."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    at,
    make_lift_row,
    make_messy_tables,
    order,
    write_extracts,
    write_files,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from yardflow.marts.sql import STAR_FACT
from yardflow.plans.star_mart import read_fact_with_locations
from yardflow.sources.extracts import read_extracts
from yardflow.sources.store import TableStore
from yardflow.staging.csv_load import FILE_LOG
from yardflow.streaming import loading, placements, sql, tracking, workload
from yardflow.streaming.runner import StreamTarget, read_extract_stream


class CrashAfterCommitStore(TableStore):
    """Store that fails after committing a micro-batch but before the stream checkpoints it, forcing a replay."""

    def publish(self, update):
        is_batch_commit = (
            update.manifest["applied"] != self.snapshot().manifest["applied"]
            or FILE_LOG in update
        )
        super().publish(update)
        if is_batch_commit:
            raise RuntimeError("made-up crash")


class LandingZone:
    """Test harness that delivers messy source tables in two randomly split batches."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.tables = make_messy_tables(seed=4)
        for rows in self.tables.values():
            random.Random(0).shuffle(rows)
        self.data_dir = write_extracts(folder / "all", **self.tables)
        self.static = read_extracts(spark, self.data_dir)
        self.store = TableStore(spark, str(folder / "store"))

    def land(self, table, batch_name, rows):
        (self.folder / table).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), self.folder / table / f"{batch_name}.parquet"
        )

    def stream(self, table):
        return read_extract_stream(self.spark, str(self.folder / table), table)

    def run(self, start_query, *tables):
        """Ingest the first batch, crash on the second, then restart and return the final snapshot."""
        for table in tables:
            self.land(table, "first", self.tables[table][0::2])
        start_query(
            *map(self.stream, tables), StreamTarget(self.store)
        ).awaitTermination()
        for table in tables:
            self.land(table, "second", self.tables[table][1::2])
        crashing_target = StreamTarget(
            CrashAfterCommitStore(self.spark, self.store.root.path)
        )
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query(*map(self.stream, tables), crashing_target).awaitTermination()
        start_query(
            *map(self.stream, tables), StreamTarget(self.store)
        ).awaitTermination()
        return self.store.snapshot()


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.mark.parametrize(
    ("start", "tables", "stored", "expected"),
    [
        (
            loading.stream_clean_history,
            ["item_location"],
            loading.CLEAN_HISTORY,
            sql.CLEAN_HISTORY,
        ),
        (
            workload.stream_gate_throughput,
            ["pregate_transact"],
            workload.GATE_THROUGHPUT,
            sql.GATE_THROUGHPUT,
        ),
        (
            tracking.stream_current_position,
            ["item_location"],
            tracking.CURRENT_POSITION,
            sql.CURRENT_POSITION,
        ),
        (
            placements.stream_order_placements,
            ["pregate_transact", "item_location"],
            placements.ORDER_PLACEMENTS,
            sql.ORDER_PLACEMENTS,
        ),
    ],
    ids=["clean history", "gate throughput", "current position", "order placements"],
)
def test_stored_table_matches_batch_result(landing, start, tables, stored, expected):
    assert_matches_sql(
        landing.run(start, *tables).read(stored), expected, landing.data_dir
    )


def test_area_workload_matches_batch_result(landing):
    def start_query(history_df, target):
        return workload.stream_area_workload(
            history_df, landing.static.yard_area, target
        )

    stored_df = landing.run(start_query, "item_location").read(workload.AREA_WORKLOAD)
    assert_matches_sql(stored_df, sql.AREA_WORKLOAD, landing.data_dir)


def test_sessions_match_batch_result(landing):
    stored_df = landing.run(tracking.stream_handling_sessions, "item_location").read(
        tracking.HANDLING_SESSIONS
    )
    assert_matches_sql(
        tracking.count_session_stacks(stored_df),
        sql.HANDLING_SESSIONS,
        landing.data_dir,
    )


def test_sessions_for_skewed_keys_are_merged_across_time_buckets(
    landing, every_key_is_heavy
):
    midnight = at("2022-01-02 00:00")
    minute_offsets = [*range(-40, 3_000, 20), *range(4_000, 9_000, 31)]
    lifts = [
        make_lift_row(7, stack, str(midnight + timedelta(minutes=offset)))
        for offset in minute_offsets
        for stack in ("S1", "S2")
    ]
    landing.tables["item_location"] += lifts
    stored_df = landing.run(tracking.stream_handling_sessions, "item_location").read(
        tracking.HANDLING_SESSIONS
    )
    data_dir = write_extracts(landing.folder / "busy", **landing.tables)
    assert_matches_sql(
        tracking.count_session_stacks(stored_df), sql.HANDLING_SESSIONS, data_dir
    )


def test_star_fact_matches_batch_result(landing):
    def start_query(history_df, target):
        return loading.stream_star_fact(
            landing.static.replace(item_location=history_df), target
        )

    assert_matches_sql(
        read_fact_with_locations(landing.run(start_query, "item_location")),
        STAR_FACT,
        landing.data_dir,
    )


def test_replaying_uncommitted_batch_does_not_drop_new_rows_as_duplicates(
    landing, monkeypatch
):
    def run_stream():
        loading.stream_clean_history(
            landing.stream("item_location"), StreamTarget(landing.store)
        ).awaitTermination()

    def fail_publish(store, update):
        raise RuntimeError("made-up crash")

    landing.land("item_location", "first", [make_lift_row(1, "S1")])
    run_stream()
    landing.land(
        "item_location", "second", [make_lift_row(1, "S1"), make_lift_row(2, "S1")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(TableStore, "publish", fail_publish)
        run_stream()
    run_stream()
    assert_same_rows(
        landing.store.read(loading.CLEAN_HISTORY).select("item_key"), [(1,), (2,)]
    )


def test_rows_are_deduplicated_before_state_store_lookup(landing):
    landing.land(
        "item_location", "copies", [make_lift_row(1, "S1", "2022-01-01")] * 5_000
    )
    query = loading.stream_clean_history(
        landing.stream("item_location"), StreamTarget(landing.store)
    )
    query.awaitTermination()
    assert landing.store.read(loading.CLEAN_HISTORY).count() == 1
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"]["rocksdbGetCount"]
        < 100
    )


def test_late_lift_merges_two_sessions_in_running_stream(landing):
    def process_and_read_sessions():
        query.processAllAvailable()
        return tracking.count_session_stacks(
            landing.store.read(tracking.HANDLING_SESSIONS)
        )

    landing.land(
        "item_location",
        "first",
        [
            make_lift_row(1, "S1", "2022-01-01 10:00"),
            make_lift_row(1, "S2", "2022-01-01 11:00"),
        ],
    )
    landing.land(
        "item_location", "_late", [make_lift_row(1, "s1 ", "2022-01-01 10:30")]
    )
    query = tracking.stream_handling_sessions(
        landing.stream("item_location"), StreamTarget(landing.store, "0 seconds")
    )
    try:
        assert process_and_read_sessions().count() == 2
        (landing.folder / "item_location/_late.parquet").rename(
            landing.folder / "item_location/late.parquet"
        )
        assert_same_rows(
            process_and_read_sessions(),
            [(1, at("2022-01-01 10:00"), at("2022-01-01 11:00"), 3, 2)],
        )
    finally:
        query.stop()


def test_sessions_deduplicate_redelivered_lifts_without_per_row_state(landing):
    def process_batch(batch_name, lifts):
        landing.land("item_location", batch_name, lifts)
        query = tracking.stream_handling_sessions(
            landing.stream("item_location"), StreamTarget(landing.store)
        )
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        return tracking.count_session_stacks(
            landing.store.read(tracking.HANDLING_SESSIONS)
        ).select("lifts", "stacks")

    first_lift = make_lift_row(1, "S1", "2022-01-01 10:00")
    second_lift = make_lift_row(1, "S2", "2022-01-01 10:00")
    assert_same_rows(process_batch("first", [first_lift, first_lift]), [(1, 1)])
    assert_same_rows(
        process_batch(
            "second", [make_lift_row(1, "s1 ", "2022-01-01 10:00"), second_lift]
        ),
        [(2, 2)],
    )
    assert_same_rows(process_batch("third", [first_lift, second_lift]), [(2, 2)])


def test_late_lift_matches_order_across_month_boundary(landing):
    def process_and_read_placements():
        streams = map(landing.stream, ["pregate_transact", "item_location"])
        placements.stream_order_placements(
            *streams, StreamTarget(landing.store)
        ).awaitTermination()
        return landing.store.read(placements.ORDER_PLACEMENTS).select(
            "lifts", "first_stack"
        )

    landing.land("pregate_transact", "first", [order(1, upd_ts=at("2022-01-31 23:30"))])
    landing.land(
        "item_location", "first", [make_lift_row(1, "S1", "2022-02-01 01:30:00.000001")]
    )
    assert_same_rows(process_and_read_placements(), [(0, None)])
    landing.land(
        "item_location", "second", [make_lift_row(1, "S2", "2022-02-01 01:30")]
    )
    assert_same_rows(process_and_read_placements(), [(1, "S2")])


def test_only_affected_orders_and_their_distinct_lifts_are_recomputed(
    landing, monkeypatch
):
    recomputed_keys = []
    original_placements = placements._placements

    def spy_placements(intervals_df):
        recomputed_keys.append({row.item_key for row in intervals_df.collect()})
        return original_placements(intervals_df)

    def process_batch(batch_name, orders, lifts):
        landing.land("pregate_transact", batch_name, orders)
        landing.land("item_location", batch_name, lifts)
        streams = map(landing.stream, ["pregate_transact", "item_location"])
        query = placements.stream_order_placements(
            *streams, StreamTarget(landing.store)
        )
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]

    monkeypatch.setattr(placements, "_placements", spy_placements)
    orders = [order(key, upd_ts=at("2022-01-01 11:00")) for key in (1, 2)]
    lifts = [make_lift_row(key, "S1", "2022-01-01 11:30") for key in (1, 2, 3)]
    process_batch("first", orders * 2, lifts * 2)
    process_batch(
        "second",
        orders[:1],
        [
            lifts[0],
            make_lift_row(1, "S2", "2022-01-01 13:00"),
            make_lift_row(2, "S2", "2022-01-01 18:00"),
        ],
    )
    assert recomputed_keys == [{1, 2}, {1}]
    stored_df = landing.store.read(placements.ORDER_PLACEMENTS)
    assert_same_rows(
        stored_df.select("item_key", "lifts", "first_stack"),
        [(1, 2, "S1"), (2, 1, "S1")],
    )


def test_files_load_exactly_once_and_rejected_file_does_not_block_stream(
    spark, tmp_path, store
):
    source_dir = write_files(
        tmp_path / "in",
        {"b/5_ITEM_OOG.csv": "ITEM_KEY\n1\n1\n", "b/4_ITEM_REEFER.csv": "KEY\n1\n"},
    )
    loading.stream_csv_staging(source_dir, StreamTarget(store)).awaitTermination()
    write_files(
        source_dir,
        {"a/5_ITEM_OOG.csv": "ITEM_KEY\n1\n", "a/notes.txt": "not an extract"},
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        loading.stream_csv_staging(
            source_dir, StreamTarget(CrashAfterCommitStore(spark, store.root.path))
        ).awaitTermination()
    loading.stream_csv_staging(source_dir, StreamTarget(store)).awaitTermination()
    assert_same_rows(
        store.read("item_oog"), [(1, "a/5_ITEM_OOG.csv"), (1, "b/5_ITEM_OOG.csv")]
    )
    assert_same_rows(
        store.read(FILE_LOG).select("reason"),
        [(None,), (None,), ("no column ITEM_KEY",)],
    )


def test_stream_logs_empty_files_and_loads_hidden_folders(tmp_path, store):
    source_dir = write_files(
        tmp_path / "in", {"_early/5_ITEM_OOG.csv": "ITEM_KEY\n1\n"}
    )
    query = loading.stream_csv_staging(source_dir, StreamTarget(store, "0 seconds"))
    try:
        write_files(source_dir, {"a/4_ITEM_REEFER.csv": ""})
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        ("_early/5_ITEM_OOG.csv", "loaded", None),
        ("a/4_ITEM_REEFER.csv", "unreadable", "no column ITEM_KEY"),
    ]
    assert_same_rows(
        store.read(FILE_LOG).select("file_path", "status", "reason"), expected
    )
