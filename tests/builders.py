"""Builders for small test inputs. All rows and files are synthetic."""

import io
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from yardflow.entities.visits import CARGO_LISTS
from yardflow.schemas import STAGING_COLUMNS, get_extract_schema
from yardflow.sources.extracts import Extracts

at = datetime.fromisoformat

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(table, rows):
    """Build an Arrow table with an extract's schema from dict rows. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(get_extract_schema(table)))


def make_dataframe(spark, table, rows):
    """Return the result of `make_arrow_table` as a Spark DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table, rows), get_extract_schema(table)
    )


def extracts(spark, **tables):
    """Build all seven extracts. Tables that are not provided are empty."""
    return Extracts(
        **{
            table: make_dataframe(spark, table, tables.get(table, ()))
            for table in STAGING_COLUMNS
        }
    )


def write_extracts(output_dir, **tables):
    """Write all seven extracts as Parquet files and return the directory path."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for table in STAGING_COLUMNS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            f"{output_dir}/{table}.parquet",
        )
    return str(output_dir)


def write_files(output_dir, files):
    """Write {relative path: text or bytes} under `output_dir` and return the directory path."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        path = Path(output_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(output_dir)


def read_sample_files(data_dir, table):
    """Read a sample table that stores one file per row into {path: content}."""
    return {
        row["file_path"]: row["content"]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def make_visit_row(key, came, departed, direction="R", **overrides):
    """Build an item row that qualifies for both marts. `came` and `departed` are arrival and departure times."""
    origin, destination = ("KHA", "CTL") if direction == "R" else ("CTL", "KHA")
    return {
        **{
            "item_key": key,
            "item_no": f"TEST{key}",
            "site_id": "CTL",
            "fel": "F",
            "length": 20,
        },
        **{
            "arr_by": "T",
            "arr_ts": came and at(came),
            "dep_by": "T",
            "dep_ts": departed and at(departed),
        },
        **{
            "place_of_receipt": origin,
            "place_of_delivery": destination,
            "item_type": "GP",
            "hist_flg": "Y",
        },
        **overrides,
    }


def order(key, direction="R", area="A01", **overrides):
    """Build a completed gate order row."""
    places = {"receival_place": "GATE1", "place_of_delivery": "CTL"}
    return {
        "item_key": key,
        "r_d": direction,
        "area": area,
        "fel": "F",
        "hist_flg": "Y",
        **places,
        **overrides,
    }


def make_lift_row(key, stack, exec_ts=None):
    """Build a location history row."""
    return {"item_key": key, "stack": stack, "exec_ts": exec_ts and at(exec_ts)}


def make_yard_area_row(area, stack, region):
    """Build a yard area mapping row."""
    return {"area": area, "stack": stack, "region": region}


def make_five_visit_tables():
    """Build a hand-checkable dataset with a duplicate lift, two cargo classes, a low key and an empty container."""
    return {
        "item": [
            make_visit_row(10000001, "2021-01-10 10:59", "2021-01-10 11:01"),
            make_visit_row(
                10000002,
                "2021-12-31 23:00",
                "2022-01-01 01:00",
                "D",
                length=40,
                item_type="RF",
            ),
            make_visit_row(10000003, "2021-01-15 00:00", "2021-01-15 10:00", length=45),
            make_visit_row(42, "2021-01-20 08:00", "2021-01-20 08:59"),
            make_visit_row(10000005, "2021-01-21 08:00", "2021-01-21 09:00", fel="E"),
        ],
        "pregate_transact": [
            *map(order, (10000001, 10000003, 42)),
            order(10000002, "D"),
            order(10000005, area="B02"),
        ],
        "item_location": [
            make_lift_row(key, "S01")
            for key in (10000001, 10000001, 10000002, 10000003, 42)
        ]
        + [make_lift_row(10000005, "S02")],
        "item_reefer": [{"item_key": 10000002}],
        "item_dangerous": [{"item_key": 10000002}],
        "item_oog": [{"item_key": 10000003}],
        "yard_area": [
            make_yard_area_row("A01", "S01", "R1"),
            make_yard_area_row("B02", "S02", "R2"),
            make_yard_area_row("C03", "S03", "R2"),
        ],
    }


def make_messy_tables(seed):
    """Generate random low-cardinality extracts with many ties, duplicates, nulls and case or whitespace variants.

    One hot key accounts for a third of the location history, and some timestamps fall in a daylight-saving gap.
    """
    rng = random.Random(seed)
    base_times = [
        "2021-03-14 01:30",
        "2021-03-31 23:00",
        "2021-12-31 23:30",
        "2023-11-05 01:00",
        "2023-11-30 23:00",
    ]

    def choose_or_null(*values):
        return None if rng.random() < 0.04 else rng.choice(values)

    def random_code(*codes):
        text = rng.choice(codes)
        return choose_or_null(
            *[text] * 24,
            f"{text}  ",
            text.lower(),
            f" {text}",
            f"{text}\t",
            f"{text}\N{NO-BREAK SPACE}",
            " ",
        )

    def random_key(hot_key_fraction):
        return (
            9999
            if rng.random() < hot_key_fraction
            else choose_or_null(7, -3, 9_000_000_001, *range(10_000_000, 10_000_110))
        )

    def random_ts():
        base_time = at(
            rng.choice(
                base_times * 12
                + ["1900-12-31 23:00", "2020-12-30 12:00", "2024-02-01 00:00"]
            )
        )
        offset = timedelta(
            days=rng.choice([0, 0, 0, 1, 2, 9]), minutes=30 * rng.randrange(8)
        )
        return choose_or_null(
            *[base_time + offset] * 8,
            base_time + offset + timedelta(microseconds=rng.choice([1, 900_000])),
        )

    def random_item_no():
        return random_code(
            *["HOT"] * 20,
            *(f"BOX{index}" for index in range(400)),
            "MUCHTOOLONGANUMBER",
        )

    def make_item_row():
        origin, destination = rng.choice(
            [("KHA", "CTL"), ("CTL", "KHA")] * 4 + [("ELSEWHERE", "CTL")]
        )
        return {
            **{
                "item_key": random_key(0.03),
                "item_no": random_item_no(),
                "site_id": random_code(*["CTL"] * 8, "NRV"),
            },
            **{
                "arr_by": random_code(*"TTTTTTV"),
                "arr_ts": random_ts(),
                "dep_by": random_code(*"TTTTTV"),
                "dep_ts": random_ts(),
            },
            **{
                "fel": random_code(*"FFFFFFE"),
                "length": choose_or_null(20, 20, 40, 40, 45),
                "item_type": random_code("GP", "RF"),
            },
            **{
                "place_of_receipt": random_code(origin),
                "place_of_delivery": random_code(destination),
            },
            **{"hist_flg": random_code(*"YYYYYYN"), "upd_ts": random_ts()},
        }

    def make_gate_order_row():
        return {
            **{
                "item_key": random_key(0.05),
                "item_no": choose_or_null(None, None, random_item_no()),
                "r_d": random_code(*"RRRDDDX"),
            },
            **{
                "area": random_code("A1", "A1", "BC", "C", "OOG 1", "ZZ"),
                "receival_place": random_code("G1", "G2"),
            },
            **{
                "place_of_delivery": choose_or_null("CTL"),
                "fel": random_code(*"FE"),
                "hist_flg": random_code(*"YYYYYYN"),
            },
            "upd_ts": random_ts(),
        }

    def make_location_row():
        stack = choose_or_null(
            None, *[random_code("S1", "S1", "S2", "S2", "S3", "S4", "S999")] * 9
        )
        return {
            "item_key": random_key(0.33),
            "stack": stack,
            "exec_ts": random_ts(),
            "upd_ts": random_ts(),
        }

    def generate_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        updated_rows = [
            {**row, "upd_ts": random_ts()} for row in rng.sample(rows, count // 10)
        ]
        return rows + rng.choices(rows, k=count // 10) + updated_rows

    mapped_areas = [
        ("A1", "S1", "N"),
        ("A1", "S1", "M"),
        ("a1 ", "s1", "n"),
        ("A1", "S2", None),
        ("BC", "S2", "A"),
    ]
    edge_case_areas = [
        ("C", "S3", "AB"),
        ("OOG 1", "S4", "OUT"),
        ("A1", None, "N"),
        (None, "S3", "N"),
        (" ", " ", ""),
    ]
    unused_areas = [("D", "S5", "N")]
    return {
        "item": generate_with_duplicates(make_item_row, 220),
        "pregate_transact": generate_with_duplicates(make_gate_order_row, 220),
        "item_location": generate_with_duplicates(make_location_row, 900),
        **{
            name: generate_with_duplicates(lambda: {"item_key": random_key(0.02)}, 40)
            for name in CARGO_LISTS.values()
        },
        "yard_area": [
            make_yard_area_row(*codes)
            for codes in mapped_areas
            + edge_case_areas
            + unused_areas
            + mapped_areas[:1]
        ],
    }


def _build_sheet_xml(rows):
    def build_cell_xml(row_no, column_index, value):
        address = f"{chr(ord('A') + column_index)}{row_no}"
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_no}">{"".join(build_cell_xml(row_no, *indexed_cell) for indexed_cell in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, start=1)
    )


def workbook(sheets, strings="", styles="", properties=""):
    """Build an .xlsx file as bytes. Each sheet is given as rows of values or as raw row XML."""
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="r{index}" Target="worksheets/s{-index}.xml"/>'
        for index in range(len(sheets))
    )
    workbook_body = f"{properties}<sheets>{sheets_xml}</sheets>"
    parts = {
        "workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{workbook_body}</workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{strings}</sst>",
        "styles.xml": f"<styleSheet {SPREADSHEET_XMLNS}>{styles}</styleSheet>",
    }
    for index, rows in enumerate(sheets.values()):
        rows_xml = rows if isinstance(rows, str) else _build_sheet_xml(rows)
        parts[f"worksheets/s{-index}.xml"] = (
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def make_dictionary_sheet(**types):
    """Build the rows of a data dictionary sheet that declares the given columns and types."""
    return [["A title"], ["Column Name", "Data Type"], *map(list, types.items())]
