"""Tests for publishing marts to the catalog and to declared tables, and restating them after a rollback."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import (
    make_dictionary_sheet,
    extracts,
    make_five_visit_tables,
    write_extracts,
    write_files,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from yardflow.marts.sql import STAR_FACT
from yardflow.operators.relational import create_literal_df
from yardflow.plans import declared_mart, wide_mart
from yardflow.plans.catalog_mart import publish_star_mart
from yardflow.plans.star_mart import FACT, read_fact_with_locations
from yardflow.schemas import STAGING_COLUMNS, get_extract_schema
from yardflow.sources.extracts import read_table
from yardflow.sources.metastore import Namespace
from yardflow.sources.store import TableStore
from yardflow.staging.csv_load import load_csv_folder
from yardflow.staging.dictionary import build_table_definitions


@pytest.fixture
def namespace(spark, tmp_path):
    return lambda layer: Namespace(
        spark, f"{layer}_{uuid.uuid4().hex}", str(tmp_path / layer)
    )


def warehouse_dictionary(spark, **sheets):
    rows = [
        ("warehouse", name, row_no, cells)
        for name, sheet in sheets.items()
        for row_no, cells in enumerate(sheet, start=1)
    ]
    return create_literal_df(
        spark,
        rows,
        "workbook string, sheet_name string, row_no int, cells array<string>",
    )


def test_catalog_tables_expose_latest_build_across_sessions(spark, tmp_path, namespace):
    tables = make_five_visit_tables()
    staging = namespace("staging")
    warehouse = namespace("warehouse")
    halves = [
        extracts(
            spark, **{name: rows[half::2] for name, rows in tables.items()}
        ).by_name()
        for half in (0, 1)
    ]
    for half in (0, 1, 0):
        publish_star_mart(halves[half], f"it's half {half}", staging, warehouse)
    assert_matches_sql(
        read_fact_with_locations(warehouse),
        STAR_FACT,
        write_extracts(tmp_path / "all", **tables),
    )
    other_session = spark.newSession()
    assert (
        other_session.sql(
            f"SELECT sum(quantity) FROM {warehouse.name}.f_TRANSACT"
        ).first()[0]
        == 6
    )
    assert other_session.table(f"{staging.name}.star_moves").count() == 6
    assert other_session.table(f"{staging.name}.item").schema == get_extract_schema(
        "item"
    )


@pytest.mark.parametrize("rows_are_written", [False, True])
def test_retrying_interrupted_append_does_not_duplicate_rows(
    spark, namespace, monkeypatch, rows_are_written
):
    staging = namespace("staging")
    original_insert = DataFrameWriter.insertInto

    def interrupt_insert(writer, table_name):
        if rows_are_written:
            original_insert(writer, table_name)
        raise InterruptedError

    staging.create("t", spark.range(0).schema)
    staging.append("t", spark.range(2), "monday")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "insertInto", interrupt_insert)
        staging.append("t", spark.range(2, 5), "tuesday")
    with pytest.raises(RuntimeError, match="tuesday"):
        staging.append("t", spark.range(9), "wednesday")
    staging.append("t", spark.range(2, 5), "tuesday")
    assert_same_rows(staging.read("t"), spark.range(5))


def test_table_can_be_republished_with_different_schema_and_partitioning(
    spark, store, namespace
):
    published = namespace("published")
    for df, partition_expr in (
        (spark.range(30), F.col("id") % 3),
        (spark.range(2).withColumn("added", F.lit("x")), None),
    ):
        with store.update() as update:
            update.replace("t", df, partition_expr)
        published.publish(store.snapshot(), "t")
        assert_same_rows(published.read("t"), df)


def test_declared_schema_is_widened_only_to_prevent_data_loss(spark):
    sheet = make_dictionary_sheet(
        AREA="CHAR(2)", STACK="NUMBER(3)", QUANTITY="NUMBER(18,0)", NOTE="CHAR(9)"
    )
    (definition,) = build_table_definitions(warehouse_dictionary(spark, T=sheet))
    df = create_literal_df(
        spark,
        [("LONG", "007", 5, 1)],
        "area string, stack string, quantity bigint, loc_id bigint",
    )
    widened_schema = declared_mart.widen_schema(df, definition.schema)
    assert [
        (field.name, field.dataType.simpleString(), field.metadata.get("width"))
        for field in widened_schema
    ] == [
        ("AREA", "string", 4),
        ("STACK", "string", None),
        ("QUANTITY", "decimal(18,0)", None),
        ("NOTE", "string", 9),
        ("loc_id", "bigint", None),
    ]


def test_rollback_restates_mart_and_excludes_folder_from_later_loads(
    spark, tmp_path, store, killed_before_publishing
):
    def make_item_csv(*visits):
        lines = (
            f"{key},,CTL,T,2023-0{month}-01,F,,,{length_ft},CTL,KHA"
            for key, month, length_ft in visits
        )
        return "\n".join([",".join(STAGING_COLUMNS["item"]).upper(), *lines])

    order_lines = "".join(f"\n{key},,R,A1,G,CTL,F,Y" for key in range(6))
    valid_files = {
        "good/2_ITEM.csv": make_item_csv((1, 1, 20), (2, 2, 20), (4, 4, 20)),
        "good/3_ITEM_LOCATION.csv": "ITEM_KEY,STACK"
        + "".join(f"\n{key},S1" for key in range(6)),
        "good/7_PREGATE_TRANSACT.csv": ",".join(
            STAGING_COLUMNS["pregate_transact"]
        ).upper()
        + order_lines,
        "11_YARD_AREA.csv": "AREA,STACK,REGION\nA1,S1,N",
    }
    source_dir = write_files(tmp_path / "in", valid_files)
    warehouse = TableStore.temporary(spark)
    load_csv_folder(source_dir, store)
    initial_folders = store.snapshot().folders("item")
    write_files(
        source_dir,
        {
            "bad/2_ITEM.csv": make_item_csv(
                (1, 1, 20), (2, 2, 40), (3, 3, 40), (5, 4, 40)
            )
        },
    )
    wide_mart.csv_to_wide_mart(source_dir, store, warehouse)

    folders_df = create_literal_df(spark, [("bad",)], "folder string")
    with killed_before_publishing():
        wide_mart.roll_back_deliveries(folders_df, store, warehouse)
    changes_df = wide_mart.roll_back_deliveries(folders_df, store, warehouse).drop(
        "year", "loc_key"
    )
    expected = [
        (1, 1, 1, 1, 1, "same"),
        (2, 0, 1, 0, 1, "new"),
        (3, 1, 0, 2, 0, "removed"),
        (4, 2, 1, 3, 1, "updated"),
    ]
    assert_same_rows(changes_df, expected)
    assert initial_folders[0] in store.snapshot().folders("item")

    manifest_after_rollback = store.snapshot().manifest
    assert (
        load_csv_folder(
            write_files(source_dir, {"bad/5_ITEM_OOG.csv": "ITEM_KEY\n1"}), store
        )
        == 0
    )
    assert (
        wide_mart.roll_back_deliveries(folders_df, store, warehouse)
        .filter("change != 'same'")
        .isEmpty()
    )
    assert store.snapshot().manifest == manifest_after_rollback
