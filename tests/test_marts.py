"""Test the wide and star marts against hand-computed results, and the jobs that write them."""

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    read_sample_files,
    extracts,
    make_five_visit_tables,
    make_lift_row,
    order,
    write_extracts,
    write_files,
)
from tests.comparison import assert_matches_sql, assert_same_rows, to_multiset
from yardflow.marts import star, wide
from yardflow.marts.sql import STAR_FACT
from yardflow.operators.integrity import IntegrityError
from yardflow.plans import declared_mart, star_mart, wide_mart
from yardflow.plans.sql import FACT_OF_SINGLE_MOVES
from yardflow.schemas import STAGING_COLUMNS, BusinessCodes
from yardflow.sources.extracts import read_extracts, read_table, read_staged_extracts
from yardflow.sources.store import TableStore
from yardflow.staging.csv_extracts import EXTRACT_FILES

STAR_FACT_ROWS = [
    ("202101", 1, "R", 20, "G", 3, 3780),
    ("202101", 1, "R", 45, "O", 1, 36000),
    ("202201", 1, "D", 40, "R", 1, 7200),
    ("202201", 1, "D", 40, "D", 1, 7200),
]


@pytest.fixture
def case(spark):
    return extracts(spark, **make_five_visit_tables())


@pytest.fixture
def staging(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "staging"))


@pytest.fixture
def case_with_two_locations(spark):
    tables = make_five_visit_tables()
    tables["pregate_transact"].append(order(42, area="B02"))
    tables["item_location"].append(make_lift_row(42, "S02"))
    return extracts(spark, **tables)


def read_all_tables(store):
    return {name: to_multiset(store.read(name)) for name in store.snapshot().schemas()}


def test_wide_moves(case):
    assert_same_rows(
        wide.wide_moves(case).select(
            "item_key", "loc_key", "exec_time", "is_r", "is_o", "is_d", "is_g"
        ),
        [
            (10000001, "R1A01", 1, 0, 0, 0, 1),
            (10000002, "R1A01", 2, 1, 0, 1, 0),
            (10000003, "R1A01", 10, 0, 1, 0, 1),
            (42, "R1A01", 0, 0, 0, 0, 1),
        ],
    )


def test_wide_location_ignores_move_filters(case):
    assert_same_rows(
        wide.wide_location(case), [("R1A01", "A01", "R1"), ("R2B02", "B02", "R2")]
    )


def test_wide_fact_groups_delivery_moves_by_arrival_month(case):
    rows = wide.order_by_period(wide.wide_fact(wide.wide_moves(case))).collect()
    january_measures = {
        "quantity_r_20": 2,
        "total_cont_r": 3,
        "total_quantity_r": 2,
        "sum_exec_r": 11,
        "quantity_gen_r_20": 2,
    }
    december_measures = {
        "quantity_d_40": 2,
        "total_quantity_d": 2,
        "total_cont_d": 1,
        "sum_exec_d": 2,
    }
    assert [
        {name: value for name, value in row.asDict().items() if value != 0}
        for row in rows
    ] == [
        {"month": 1, "year": 2021, "loc_key": "R1A01", **january_measures},
        {
            "month": 12,
            "year": 2021,
            "loc_key": "R1A01",
            **december_measures,
            "quantity_ree_d_40": 2,
            "quantity_dan_d_40": 2,
        },
    ]


def test_total_hours_are_null_only_when_all_moves_in_direction_have_null_hours(case):
    open_visit_extracts = case.replace(
        item=case.item.withColumn("dep_ts", F.lit(None).cast("timestamp_ntz"))
    )
    hours_df = wide.wide_fact(wide.wide_moves(open_visit_extracts)).select(
        "month", "sum_exec_r", "sum_exec_d"
    )
    assert_same_rows(hours_df, [(1, None, 0), (12, 0, None)])


def test_business_codes_are_configurable(case):
    assert_same_rows(
        wide.wide_moves(case, BusinessCodes(load="e")).select("item_key"), [(10000005,)]
    )
    assert_same_rows(
        star.star_moves(case, BusinessCodes(load="E")).select("item_key"), [(10000005,)]
    )


def test_wide_fact_scans_history_once_with_column_pruning_and_pushdown(
    spark, data_root, capsys
):
    wide.wide_fact(
        wide.wide_moves(read_extracts(spark, str(data_root / "sf0.001")))
    ).explain("formatted")
    scans = [
        section
        for section in capsys.readouterr().out.split("\n\n")
        if "item_location.parquet" in section
    ]
    assert len(scans) == 1
    assert (
        "ReadSchema: struct<item_key:bigint,stack:string>" in scans[0]
        and "IsNotNull(item_key)" in scans[0]
    )


def test_wide_job_quarantines_all_moves_with_duplicate_keys(
    case_with_two_locations, store, killed_before_publishing
):
    wide_mart.build_wide_mart(case_with_two_locations, store)
    published_tables = read_all_tables(store)
    assert_same_rows(
        store.read(wide_mart.REJECTED_MOVES).select("item_key", "area"),
        [(42, "A01"), (42, "B02")],
    )
    container_count = (
        store.read(wide_mart.FACT)
        .agg(F.sum(F.col("total_cont_r") + F.col("total_cont_d")))
        .first()[0]
    )
    assert container_count == store.read(wide_mart.MOVES).count() == 3

    with killed_before_publishing():
        wide_mart.build_wide_mart(
            case_with_two_locations, store, BusinessCodes(load="E")
        )
    assert read_all_tables(store) == published_tables
    wide_mart.build_wide_mart(case_with_two_locations, store)
    assert read_all_tables(store) == published_tables


def test_strict_wide_job_writes_nothing_on_a_violation(case_with_two_locations, store):
    with pytest.raises(IntegrityError, match='"item_key":42'):
        wide_mart.build_wide_mart(case_with_two_locations, store, strict=True)
    assert read_all_tables(store) == {}


def test_star_job_writes_four_tables_and_is_idempotent(case, staging, store):
    for _ in range(2):
        star_mart.build_star_mart(case, staging, store)
    assert staging.read(star_mart.MOVES).count() == 6
    assert store.read(star_mart.MONTHS).count() == 24
    assert_same_rows(
        store.read(star_mart.LOCATIONS).select("loc_id", "stack"),
        [(1, "S01"), (2, "S02"), (3, "S03")],
    )
    assert_same_rows(store.read(star_mart.FACT), STAR_FACT_ROWS)


def test_star_job_supports_timestamp_grain_with_next_stack_only(spark, staging, store):
    history_rows = [
        make_lift_row(42, "S01", "2021-01-20 08:00"),
        make_lift_row(10000001, "S01", "2021-01-10 11:00"),
    ] * 2
    tables = extracts(
        spark, **{**make_five_visit_tables(), "item_location": history_rows}
    )
    star_mart.build_star_mart(
        tables, staging, store, grain=star.Grain.TIMESTAMP, next_stack_only=True
    )
    fact_df = store.read(star_mart.FACT).withColumn(
        "exec_ts", F.col("exec_ts").cast("string")
    )
    assert_same_rows(
        fact_df, [("2021-01-10 10:59:00", "202101", 1, "R", 20, "G", 1, 120)]
    )


def test_star_job_publishes_no_fact_if_a_check_fails(case, staging, store, monkeypatch):
    original_month_calendar = star_mart.month_calendar
    monkeypatch.setattr(
        star_mart,
        "month_calendar",
        lambda years: original_month_calendar(years.filter("year = 2021")),
    )
    with pytest.raises(IntegrityError, match="foreign key to d_DATE"):
        star_mart.build_star_mart(case, staging, store)
    assert read_all_tables(store) == {}


def test_csv_to_wide_mart_matches_reference_despite_duplicate_files(
    data_root, tmp_path, staging, store
):
    files = read_sample_files(data_root / "sf0.001", "csv_files")
    rows_by_table = {table: [] for table in STAGING_COLUMNS}
    for path, content in files.items():
        table = EXTRACT_FILES[path.rpartition("/")[2]]
        rows_by_table[table] += [
            dict(zip(STAGING_COLUMNS[table], row))
            for row in brute_force.load_csv(table, content)[2]
        ]
    source_dir = write_files(
        tmp_path / "in",
        files | {f"again/{path}": content for path, content in files.items()},
    )
    wide_mart.csv_to_wide_mart(source_dir, staging, store)
    assert not store.read(wide_mart.FACT).isEmpty()
    assert_matches_sql(
        store.read(wide_mart.FACT),
        FACT_OF_SINGLE_MOVES,
        write_extracts(tmp_path / "rows", **rows_by_table),
    )


def test_workbooks_to_star_mart_matches_reference_on_staged_rows(
    spark, data_root, tmp_path, staging
):
    source_dir = write_files(
        tmp_path / "in", read_sample_files(data_root / "sf0.001", "workbook_files")
    )
    dictionary_df = read_table(spark, str(data_root / "sf0.001"), "data_dictionary")
    fact_df = star_mart.read_fact_with_locations(
        declared_mart.workbooks_to_star_mart(
            dictionary_df, source_dir, str(tmp_path)
        ).snapshot()
    )
    staged_tables = {
        name: df.toArrow().to_pylist()
        for name, df in read_staged_extracts(staging.snapshot()).by_name().items()
    }
    assert not fact_df.isEmpty()
    assert_matches_sql(
        fact_df, STAR_FACT, write_extracts(tmp_path / "rows", **staged_tables)
    )
