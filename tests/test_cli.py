"""Tests that CLI commands invoke their jobs and forward options."""

import shlex

import pytest

from tests.builders import (
    at,
    make_dictionary_sheet,
    make_five_visit_tables,
    make_dataframe,
    make_lift_row,
    order,
    workbook,
    write_extracts,
    write_files,
)
from yardflow.cli import main
from yardflow.schemas import NUMBER_WIDTHS, STAGING_COLUMNS, TEXT_WIDTHS
from yardflow.sources.store import TableStore


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @name to a path under tmp_path and returns the captured stdout."""
    write_extracts(tmp_path / "extracts", **make_five_visit_tables())

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def count(spark, tmp_path):
    return (
        lambda store_dir, table: TableStore(spark, str(tmp_path / store_dir))
        .read(table)
        .count()
    )


def test_builds_wide_mart_from_staging_tables(run, count):
    run("stage @extracts @staging --min-key 10000000")
    run("wide-mart @staging @warehouse --strict --load F")
    assert count("warehouse", "wide_moves") == 3
    assert "wide_location" in run("show @warehouse")
    assert "R2B02" in run("show @warehouse wide_location")
    assert "|13 " in run("sql @warehouse 'SELECT sum(exec_time) FROM wide_moves'")


def test_csv_load_is_idempotent(run, tmp_path):
    write_files(tmp_path / "drops", {"5_ITEM_OOG.csv": "ITEM_KEY\n1\n"})
    assert [run("load-csv @drops @staging") for _ in range(2)] == [
        "1 new files\n",
        "0 new files\n",
    ]
    run("csv-to-wide-mart @drops @staging @warehouse --strict")
    assert "wide_fact" in run("show @warehouse")


def test_builds_star_mart_from_workbooks_and_data_dictionary(run, count, tmp_path):
    def get_source_type(name):
        return (
            "NUMBER(9)"
            if name in NUMBER_WIDTHS
            else "CHAR(1)" if name in TEXT_WIDTHS else "DATE"
        )

    sheets, files = {}, {}
    for table, rows in make_five_visit_tables().items():
        columns = STAGING_COLUMNS[table]
        sheets[table.upper()] = make_dictionary_sheet(
            **{name.upper(): get_source_type(name) for name in columns}
        )
        cells = [
            [name.upper() for name in columns],
            *([str(row.get(name, "null")) for name in columns] for row in rows),
        ]
        files[f"drops/{table.upper()}.xlsx"] = workbook({"Data": cells})
    write_files(
        tmp_path,
        {
            **files,
            "staging.xlsx": workbook(sheets),
            "warehouse.xlsx": workbook({"Empty": []}),
        },
    )
    run("ingest @staging.xlsx @warehouse.xlsx @drops @marts --keep-missing-dates")
    assert count("marts/staging", "ITEM") == 5
    run("workbooks-to-star-mart @staging.xlsx @warehouse.xlsx @drops @marts")
    assert count("marts/warehouse", "f_TRANSACT") == 4


def test_upserts_visits_and_merges_history_once_per_delivery(run, count):
    run("upsert-visits @extracts @store --delivery-id monday")
    assert count("store", "item_current") == 5
    merge_command = "merge-history @extracts @extracts @store --delivery-id monday"
    assert [run(merge_command), run(merge_command)] == ["merged\n", "already merged\n"]


def test_refresh_is_incremental_after_initial_build(spark, run, tmp_path):
    spark.range(42, 43).toDF("item_key").write.parquet(
        f"{tmp_path}/new/item_oog.parquet"
    )
    refresh_command = "refresh-wide-fact @extracts @new @warehouse"
    assert [run(refresh_command), run(refresh_command)] == [
        "",
        "refreshed months: 202101\n",
    ]


@pytest.mark.parametrize(
    ("stream", "table", "rows"),
    [
        ("csv-staging", "item_oog", 1),
        ("clean-history", "clean_history", 1),
        ("star-fact", "f_TRANSACT", 1),
        ("gate-throughput", "gate_throughput", 1),
        ("area-workload", "area_workload", 4),
        ("current-position", "current_position", 1),
        ("handling-sessions", "handling_sessions", 1),
        ("order-placements", "order_placements", 1),
    ],
)
def test_stream_processes_available_data_and_stops(
    spark, run, count, tmp_path, stream, table, rows
):
    landing_dir = write_files(
        tmp_path / "landing", {"drop/5_ITEM_OOG.csv": "ITEM_KEY\n42\n"}
    )
    row_by_table = {
        "item_location": make_lift_row(42, "S01", "2021-01-20"),
        "pregate_transact": order(42, upd_ts=at("2021-01-20")),
    }
    for name, row in row_by_table.items():
        make_dataframe(spark, name, [row, row]).write.parquet(f"{landing_dir}/{name}")
    run(f"stream @landing @store {stream} --extracts @extracts")
    assert count("store", table) == rows


def test_query_prints_or_writes_results(spark, run, tmp_path):
    assert "202212" in run("query @extracts star_month --rows 24")
    run("query @extracts star_month --output @months")
    assert spark.read.parquet(f"{tmp_path}/months").count() == 24


def test_retry_with_csv_options_then_compact_and_withdraw(run, count, tmp_path):
    write_files(
        tmp_path / "drops", {"monday/5_ITEM_OOG.csv": "ITEM_KEY\n1\n20\nnone\n"}
    )
    run("csv-to-wide-mart @drops @staging @warehouse")
    assert (
        run(
            "retry-csv @drops @staging --null-mark none --min-key 10 --date-form d.M.yyyy"
        )
        == "1 recovered files\n"
    )
    assert count("staging", "item_oog") == 2
    assert run("compact @staging --verify").count("true") == len(STAGING_COLUMNS)
    assert "boxes_before" in run("withdraw @staging @warehouse monday")
    assert count("staging", "item_oog") == 0


def test_marts_use_data_dictionary_schema_and_publish_to_catalog(spark, run, tmp_path):
    write_files(
        tmp_path,
        {
            "warehouse.xlsx": workbook(
                {"f_TRANSACT": make_dictionary_sheet(QUANTITY="NUMBER(4)")}
            )
        },
    )
    run("declared-star-mart @warehouse.xlsx @extracts @marts")
    run("publish @marts/warehouse declared")
    assert spark.table("declared.f_TRANSACT").dtypes == [("QUANTITY", "int")]
    run(
        "catalog-star-mart @extracts staged @staging mart @warehouse --delivery-id monday"
    )
    assert (
        spark.table("mart.f_TRANSACT").count()
        == spark.table("declared.f_TRANSACT").count()
        == 4
    )
