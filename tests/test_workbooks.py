"""Tests for workbook decoding, routing and ingestion. The corrupt files used here are synthetic."""

import posixpath

import pytest

from tests import brute_force
from tests.builders import at, make_dictionary_sheet, workbook, write_files
from tests.comparison import assert_same_rows
from yardflow.operators.relational import create_literal_df
from yardflow.sources import workbooks, xlsx
from yardflow.sources.extracts import read_table
from yardflow.sources.files import read_files
from yardflow.staging import dictionary, workbook_load

STYLES = """
<numFmts>
  <numFmt numFmtId="164" formatCode="[$-409]d\\-mmm\\-yy;@"/>
  <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/>
</numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""


def decode_cells(cells, **workbook_parts):
    [[(_, decoded)]] = brute_force.sheets(
        workbook({"S": f"<row>{cells}</row>"}, **workbook_parts)
    )
    return decoded


def make_dictionary(spark, folder, staging_sheets, warehouse_sheets=None):
    sheets_by_workbook = {
        "staging": staging_sheets,
        "warehouse": warehouse_sheets or {"Read me": [["nothing here"]]},
    }
    write_files(
        folder,
        {
            f"{name}.xlsx": workbook(sheets)
            for name, sheets in sheets_by_workbook.items()
        },
    )
    return dictionary.read_dictionary(
        spark, {name: f"{folder}/{name}.xlsx" for name in sheets_by_workbook}
    )


def test_decodes_full_text_for_each_cell_type():
    shared_strings = "<si><t> a &amp; b_x000D_\n</t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    string_cells = '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>'
    other_cells = '<c t="str"><f>A1</f><v>result</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c><v>2.50E1</v></c>'
    expected = [
        " a & b_x000D_\n",
        "two runs",
        "inline",
        "result",
        "1",
        "#N/A",
        "2.50E1",
    ]
    assert decode_cells(string_cells + other_cells, strings=shared_strings) == expected


def test_missing_and_empty_cells_are_null_up_to_last_populated_cell():
    cells = '<c r="B1"><v/></c><c r="C1" t="inlineStr"><is><t/></is></c><c r="AB1"><v>1</v></c><c r="AC1" s="1"/>'
    assert decode_cells(cells) == [None] * 27 + ["1"]


@pytest.mark.parametrize(
    ("style", "serial", "text"),
    [
        (1, "44197.5", "2021-01-01 12:00:00"),
        (2, "44197.99999999", "2021-01-02 00:00:00"),
        (1, "366.95833333", "1900-12-31 23:00:00"),
        (1, "59", "1900-02-28 00:00:00"),
        (1, "61", "1900-03-01 00:00:00"),
        (1, "1E+30", "1E+30"),
        (3, "44197.5", "44197.5"),
        (0, "44197.5", "44197.5"),
    ],
)
def test_only_date_formatted_numbers_are_decoded_as_dates(style, serial, text):
    assert decode_cells(f'<c s="{style}"><v>{serial}</v></c>', styles=STYLES) == [text]


def test_supports_1904_date_system():
    properties = '<workbookPr date1904="1"/>'
    assert decode_cells(
        '<c s="1"><v>1</v></c>', styles=STYLES, properties=properties
    ) == ["1904-01-02 00:00:00"]


def test_multi_block_workbook_decoding_is_all_or_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "ROWS_PER_BLOCK", 2)
    long_sheet = [[number] for number in range(99)]
    files = {
        "sound": workbook({"Long": long_sheet, "B": [["x"]]}),
        "bad": workbook({"Long": long_sheet, "B": "<c>"}),
    }
    blocks_df = workbooks.decode_workbooks(
        read_files(spark, write_files(tmp_path, files)), first_sheet_only=True
    )
    assert_same_rows(
        workbooks.explode_sheet_rows(blocks_df),
        [("sound", 1, "Long", n + 1, [str(n)]) for n in range(99)],
    )
    assert_same_rows(
        workbooks.get_unreadable_workbooks(blocks_df).select("file_path"), [("bad",)]
    )


def test_routing_matches_literal_text_and_selects_last_path_in_sort_order(spark):
    paths = [
        "a/1_DRAFT_ITEM.xlsx",
        "a/2_ITEM.xlsx",
        "a/2_ITEM.xlsx.new",
        "ITEM.xlsx/item.xlsx",
        "ITEMxxlsx",
    ]
    routes_df = workbook_load.route_files(
        create_literal_df(spark, zip(paths), "file_path string"), ["ITEM", "DRAFT_ITEM"]
    )
    unmatched = [
        (folder, table, None, 0)
        for folder in ("ITEM.xlsx", "")
        for table in ("ITEM", "DRAFT_ITEM")
    ]
    assert_same_rows(
        routes_df,
        [("a", "ITEM", paths[2], 3), ("a", "DRAFT_ITEM", paths[0], 1), *unmatched],
    )


def test_column_reconciliation_maps_each_name_to_its_declared_type(spark, tmp_path):
    sheet = [
        *make_dictionary_sheet(A="DATE", B_C="CHAR(1)", D="DATE"),
        ["A", "CHAR(9)"],
    ]
    dictionary_df = make_dictionary(
        spark, tmp_path, {"T": sheet, "NOTES": [["free text"]]}
    )
    rows_by_file = {
        "1_T.xlsx": [["D", None, "B C", "a", "D"]],
        "NOTES.xlsx": [["x"]],
        "b/T.xlsx": [[], ["A"]],
    }
    readable_files = {
        name: workbook({"S": rows}) for name, rows in rows_by_file.items()
    }
    source_dir = write_files(tmp_path / "in", {"c/T.xlsx": b"junk", **readable_files})
    assert_same_rows(
        workbook_load.reconcile_columns(
            read_files(spark, source_dir), dictionary_df
        ).drop("table_name"),
        [
            ("1_T.xlsx", "A", "missing", None, "DATE"),
            ("1_T.xlsx", "B_C", "kept", 1, "CHAR(1)"),
            ("1_T.xlsx", "D", "kept", 2, "DATE"),
            ("1_T.xlsx", "a", "undeclared", None, None),
            ("NOTES.xlsx", "x", "undeclared", None, None),
            *(
                ("b/T.xlsx", name, "missing", None, source_type)
                for name, source_type in sheet[2:5]
            ),
        ],
    )


def test_translates_source_types_to_target_types(spark):
    cases = [
        ("NUMBER (9, 2)", "numeric(9,2)", "decimal(9,2)", None),
        ("NUMBER(9)", "int", "int", None),
        ("NUMBER(010)", "number(010)", "decimal(10,0)", None),
        ("NUMBER", "number", "decimal(38,10)", None),
        ("Date", "datetime", "timestamp_ntz", None),
        ("VARCHAR2 (12 Byte)", "varchar(12 )", "string", 12),
        ("CHAR (1 Byte)", "char(1 )", "string", 1),
        ("VARCHAR2(10 CHAR)", "varchar(10 char)", "string", 10),
        ("NUMBER(39)", "number(39)", None, None),
        ("NUMBER(2,3)", "numeric(2,3)", None, None),
        ("NUMBER(99999999999,0)", "numeric(99999999999,0)", None, None),
        ("VARCHAR2", "varchar", None, None),
        ("DATE\n", "date\n", None, None),
        (None, None, None, None),
    ]
    source_types_df = create_literal_df(
        spark, [case[:1] for case in cases], "source_type string"
    )
    assert_same_rows(dictionary.translate_types(source_types_df), cases)


def test_unreadable_dictionary_raises_error(spark, tmp_path):
    with pytest.raises(ValueError, match="staging dictionary is unreadable"):
        dictionary.read_dictionary(
            spark, {"staging": write_files(tmp_path, {"d.xlsx": b"junk"}) + "/d.xlsx"}
        )


def test_rerunning_create_tables_preserves_existing_data(spark, tmp_path):
    dictionary_df = make_dictionary(
        spark, tmp_path, {"T": make_dictionary_sheet(id="NUMBER(9)")}
    )
    definitions = dictionary.build_table_definitions(dictionary_df)
    staging = dictionary.create_tables(spark, definitions, str(tmp_path / "out"))[
        "staging"
    ]
    with staging.update() as update:
        update.append("T", create_literal_df(spark, [(1,)], "id int"))
    dictionary.create_tables(spark, definitions, str(tmp_path / "out"))
    assert_same_rows(staging.read("T"), [(1,)])
