"""Tests for reading and loading CSV extracts. The malformed files are synthetic."""

import csv
import gzip
import io
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests import brute_force
from tests.builders import at, read_sample_files, write_files
from tests.comparison import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    largest_group_fraction,
)
from yardflow.schemas import ALL_STAGING_COLUMNS, STAGING_COLUMNS
from yardflow.session import session_settings
from yardflow.sources import csv as csv_source
from yardflow.sources.files import list_files
from yardflow.sources.typed_csv import CellFormat, read_csv
from yardflow.staging.csv_extracts import EXTRACT_FILES, read_csv_extracts
from yardflow.staging.csv_load import (
    FILE_LOG,
    WITHDRAWN_FOLDERS,
    LoadSettings,
    reconcile_row_counts,
    load_csv_folder,
    build_load_report,
    retry_refused_files,
)

ITEM_HEADER = ",".join(STAGING_COLUMNS["item"]).upper()

EDGE_CASE_FILES = {
    "by name/11_YARD_AREA.csv": (
        '\ufeff\r\nSTACK,X,REGION,"AREA",STACK\r\nNA,1, ,"a,""b",ZZ\r\n\r\nS1\r\n"x\ny",,NULL,A1'
    ),
    "a+b%20[1]/3_ITEM_LOCATION.csv": "ITEM_KEY,STACK,NOTE\n1,S1,a\n1.0,S1,a\n1,S1,b\n2,S1\n2,S1,N/A\n3,,x\n,S2,x\n",
    "dropped row too wide/3_ITEM_LOCATION.csv": "ITEM_KEY,STACK\n12345678901,\n5,S1   \n",
    "times/2_ITEM.csv": f"{ITEM_HEADER}\n"
    + "1,,,,3/14/2021 2:30:00.7,,,,,a,b\n1,,,,2021-03-14T02:30,,,,,a,b\n",
    "header only/5_ITEM_OOG.csv": "ITEM_KEY",
    "4_ITEM_REEFER.csv": 'ITEM_KEY\n""\n7\n',
    "too wide/5_ITEM_OOG.csv": "ITEM_KEY\n1\n-1000000000\n",
    "too wide/11_YARD_AREA.csv": "AREA,STACK,REGION\nA1,S1,N\nA1,S12\t,N\n",
    "no bytes/5_ITEM_OOG.csv": "",
    "blank/5_ITEM_OOG.csv": "\r\n\n",
    "lower case/5_ITEM_OOG.csv": "item_key\n1\n",
    "overlong/5_ITEM_OOG.csv": "ITEM_KEY\n1\n2,\n",
    "junk/5_ITEM_OOG.csv": "ITEM_KEY\n1\n \n",
    "overflow/5_ITEM_OOG.csv": "ITEM_KEY\n1e19\n",
    "unclosed/3_ITEM_LOCATION.csv": 'ITEM_KEY,STACK\n1,S1\n2,"S2\n3,S3\n',
    "_backfill/.deep/er/still/5_ITEM_OOG.csv": "ITEM_KEY\n8\n",
    "other/notes.csv": "ITEM_KEY\n1\n",
}


@pytest.fixture(params=["odd", "sample"])
def files(request, data_root):
    return (
        EDGE_CASE_FILES
        if request.param == "odd"
        else read_sample_files(data_root / "sf0.01", "csv_files")
    )


def map_files_to_tables(files):
    return {
        path: EXTRACT_FILES[Path(path).name]
        for path in files
        if Path(path).name in EXTRACT_FILES
    }


def assert_loaded_once(staging, files):
    outcomes = {
        path: (table, *brute_force.load_csv(table, files[path]))
        for path, table in map_files_to_tables(files).items()
    }
    expected_report = [
        (path, table, status, rows_read, len(rows))
        for path, (table, status, rows_read, rows) in outcomes.items()
    ]
    assert_same_rows(build_load_report(staging.snapshot()), expected_report)
    for name in STAGING_COLUMNS:
        expected_rows = [
            (*row, path)
            for path, (table, *_, rows) in outcomes.items()
            if table == name
            for row in rows
        ]
        assert_same_rows(staging.read(name), expected_rows)


def generate_random_csv(rng):
    cells = [
        "a",
        "",
        '5" wide',
        '"x,y"',
        '"two\nlines"',
        '"\n\n""\n"',
        '"\r\n,"',
        '""',
        '"é"tail',
        '""""',
    ]
    lines = [
        ",".join(rng.choices(cells, k=rng.randint(1, 4)))
        for _ in range(rng.randint(50, 150))
    ]
    return (
        "\n" * rng.choice([0, 200])
        + rng.choice(["\n", "\r\n"]).join(["H,I", *lines])
        + rng.choice(["", "\n"])
    )


def read_sections(spark, source_dir, **options):
    return csv_source.read_csv_sections(
        list_files(spark, source_dir), source_dir, **options
    )


@pytest.mark.parametrize("segment_bytes", [10**6, 40], ids=["whole", "split"])
def test_records_match_python_csv_reader(spark, tmp_path, segment_bytes):
    rng = random.Random(11)
    valid_files = {f"a b+{index}%.csv": generate_random_csv(rng) for index in range(6)}
    unclosed_quote_csv = generate_random_csv(rng) + '\n1,"never closed\n' + "x\n" * 100
    non_utf8_files = {
        "bytes.csv": b"H\n\xff\xfe\n",
        "both.csv": unclosed_quote_csv.encode() + b"\xff",
    }
    non_utf8_files["packed.csv.gz"] = gzip.compress(generate_random_csv(rng).encode())
    bom_files = {name: "\ufeff" + text for name, text in valid_files.items()}
    source_dir = write_files(
        tmp_path, {**bom_files, **non_utf8_files, "open.csv": unclosed_quote_csv}
    )
    sections_df = read_sections(spark, source_dir, segment_bytes=segment_bytes)
    errors_df = sections_df.select("file_path", "problem").dropna()
    assert_same_rows(
        errors_df,
        [
            ("open.csv", "unclosed quote"),
            *((name, "not UTF-8") for name in non_utf8_files),
        ],
    )
    records_df = sections_df.filter(F.col("file_path").isin(*valid_files)).withColumn(
        "record", F.explode("records")
    )
    expected = {
        name: list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for name, text in valid_files.items()
    }
    assert_same_rows(
        records_df.select(
            "file_path", "header", csv_source.split_cells(F.col("record"))
        ),
        [
            (name, header, cells)
            for name, (header, *body) in expected.items()
            for cells in body
        ],
    )
    assert (sections_df.count() > 100) == (segment_bytes == 40)


def test_large_file_sections_are_spread_across_partitions(spark, tmp_path):
    source_dir = write_files(tmp_path, {"a.csv": "H\n" + "1\n" * 2_000})
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        sections_df = read_sections(spark, source_dir, segment_bytes=20)
        assert (
            largest_group_fraction(sections_df, [F.spark_partition_id(), "header"])
            < 0.25
        )


def test_large_cell_is_not_truncated(spark, tmp_path):
    source_dir = write_files(
        tmp_path, {"a.csv": 'H\n"' + 'say ""hi"",\n' * 100_000 + '"\n'}
    )
    cell = csv_source.split_cells(F.col("records")[0])[0]
    for options in ({}, {"segment_bytes": 100_000}):
        assert (
            read_sections(spark, source_dir, **options).select(cell).first()[0]
            == 'say "hi",\n' * 100_000
        )


def test_reports_quoted_text_exceeding_section_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_source, "MAX_SECTION_BYTES", 500)
    source_dir = write_files(tmp_path, {"a.csv": 'H\n"stray\n' + "x\n" * 400 + '"\n'})
    assert_same_rows(
        read_sections(spark, source_dir, segment_bytes=50).select("problem"),
        [("quoted text is too long",)],
    )


def test_list_files_includes_nested_and_hidden_files(spark, tmp_path):
    files = {"_a": "1", ".b/c": "", "d/e/f/g/_h i%20+.csv": "123"}
    assert_same_rows(
        list_files(spark, write_files(tmp_path / "x y%", files)),
        [(name, len(text)) for name, text in files.items()],
    )


def test_read_csv_applies_custom_schema(spark, tmp_path):
    source_dir = write_files(
        tmp_path, {"one.csv": "B,X,A\n ,x,1.25\nNULL,y,NA\n", "two.csv": "A\n1\n"}
    )
    valid_df, unreadable_files_df = read_csv(
        spark, source_dir, StructType.fromDDL("a decimal(3,1), b string")
    )
    assert_same_rows(
        valid_df, [("one.csv", Decimal("1.3"), " "), ("one.csv", None, None)]
    )
    assert_same_rows(unreadable_files_df, [("two.csv", "no column B")])


def test_read_matches_brute_force(tmp_path, store, files):
    expected = []
    for path, table in map_files_to_tables(files).items():
        if brute_force.load_csv(table, files[path])[0] != "unreadable":
            for values, _ in brute_force.read_csv(table, files[path]):
                row = dict(zip(STAGING_COLUMNS[table], values, strict=True))
                expected.append((path, table, *map(row.get, ALL_STAGING_COLUMNS)))
    assert_same_rows(
        read_csv_extracts(write_files(tmp_path / "in", files), store), expected
    )


def test_load_matches_brute_force(tmp_path, store, files):
    load_csv_folder(write_files(tmp_path / "in", files), store)
    assert_loaded_once(store, files)
    assert (
        store.read(FILE_LOG)
        .filter((F.col("status") == "loaded") != F.col("reason").isNull())
        .isEmpty()
    )


def test_interrupted_load_resumes_in_batches_and_rerun_is_noop(
    tmp_path, store, killed_before_publishing
):
    source_dir = write_files(tmp_path / "in", dict(list(EDGE_CASE_FILES.items())[:4]))
    with killed_before_publishing():
        load_csv_folder(source_dir, store)
    assert_loaded_once(store, {})
    write_files(source_dir, EDGE_CASE_FILES)
    assert (
        load_csv_folder(source_dir, store, LoadSettings(files_per_commit=8))
        == len(EDGE_CASE_FILES) - 1
    )
    published_manifest = store.snapshot().manifest
    assert load_csv_folder(source_dir, store) == 0
    assert store.snapshot().manifest == published_manifest
    assert_loaded_once(store, EDGE_CASE_FILES)


def test_retry_recovers_rejected_files_with_corrected_settings(tmp_path, store):
    files = {
        "a/3_ITEM_LOCATION.csv": "ITEM_KEY,STACK\n50,S1\n50,S1\n1,TOO WIDE\n1,\n,S2\n",
        "b/2_ITEM.csv": f"{ITEM_HEADER}\n60,,,,2021/3/4 5:06,,31.12.2021,,,a,b\n",
        "b/5_ITEM_OOG.csv": "ITEM_KEY\nsee note\n",
        "c/5_ITEM_OOG.csv": "ITEM_KEY\nsee note\n12345678901\n",
    }
    source_dir = write_files(tmp_path / "in", files)
    load_csv_folder(source_dir, store, LoadSettings(min_key=10))
    write_files(source_dir, {"a/3_ITEM_LOCATION.csv": "spoilt since"})
    corrected_settings = LoadSettings(
        CellFormat(["yyyy/M/d", "MM.dd.yyyy", "dd.MM.yyyy"], ["", "see note"]),
        min_key=10,
    )
    assert retry_refused_files(source_dir, store, corrected_settings) == 2
    published_manifest = store.snapshot().manifest
    assert (
        retry_refused_files(source_dir, store, corrected_settings) == 0
        and store.snapshot().manifest == published_manifest
    )
    outcomes = [
        ("loaded", 5, 1, 1, 1, 2),
        *[("recovered", 1, 0, 0, 0, 1)] * 2,
        ("too_wide", None, None, None, None, 0),
    ]
    reconciliation_df = reconcile_row_counts(store.snapshot()).drop("table_name")
    assert_same_rows(
        reconciliation_df,
        [(path, *outcome) for path, outcome in zip(files, outcomes, strict=True)],
    )
    assert_same_rows(
        store.read("item").select("arr_ts", "dep_ts"),
        [(at("2021-03-04 05:06"), at("2021-12-31"))],
    )


def test_empty_folder_creates_empty_typed_staging_tables(tmp_path, store):
    assert load_csv_folder(write_files(tmp_path / "in", {}), store) == 0
    assert store.snapshot().schemas().keys() == {
        *STAGING_COLUMNS,
        FILE_LOG,
        WITHDRAWN_FOLDERS,
    }
    assert store.read("yard_area").schema["area"].metadata == {"width": 5}
    assert read_csv_extracts(str(tmp_path / "in"), store).isEmpty()
