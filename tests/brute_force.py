"""Row-by-row Python reference implementations of the file loads, used to verify the Spark jobs."""

import csv
import io
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from yardflow.schemas import (
    NUMBER_WIDTHS,
    REQUIRED_COLUMNS,
    STAGING_COLUMNS,
    TEXT_WIDTHS,
)
from yardflow.sources import xlsx
from yardflow.sources.csv import NULL_VALUES

EXACT_DECIMAL_CONTEXT = Context(prec=2_000, rounding=ROUND_HALF_UP)


def number(text, scale, bound):
    """Parse a number and round it to `scale`. Raises ValueError if it is malformed or outside [-bound, bound)."""
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        raise ValueError(text)
    value = EXACT_DECIMAL_CONTEXT.quantize(Decimal(text), Decimal(10) ** -scale)
    if not -bound <= value < bound:
        raise ValueError(text)
    return value if scale else int(value)


def timestamp(text):
    """Parse a timestamp string into a datetime. Raises ValueError if it is invalid."""
    match = re.fullmatch(
        r" *(?:(\d{4})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/(\d{4}))(?:[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d+))?)?)? *",
        text,
        re.ASCII,
    )
    if not match:
        raise ValueError(text)
    date_parts = match.group(1, 2, 3) if match[1] else match.group(6, 4, 5)
    return datetime(
        *(int(part or 0) for part in date_parts + match.group(7, 8, 9)),
        int((match[10] or "").ljust(6, "0")[:6]),
    )


def read_csv(table, content):
    """Parse a CSV extract into (staging values, extra cells) per record. Raises ValueError if it is unreadable."""
    try:
        lines = io.StringIO(content.removeprefix("\ufeff"), newline="")
        header, *records = filter(None, csv.reader(lines, strict=True))
    except csv.Error as error:
        raise ValueError(error) from error
    column_indices = {
        name: header.index(name.upper()) for name in STAGING_COLUMNS[table]
    }

    def parse_cell(name, text):
        if text is None or name in TEXT_WIDTHS:
            return text
        return (
            number(text, 0, 2**63)
            if name in NUMBER_WIDTHS
            else timestamp(text).replace(microsecond=0)
        )

    rows = []
    for record in records:
        if len(record) > len(header):
            raise ValueError(record)
        cells = [
            None if cell in NULL_VALUES else cell
            for cell in record + [""] * (len(header) - len(record))
        ]
        extra_cells = tuple(
            cell
            for index, cell in enumerate(cells)
            if index not in column_indices.values()
        )
        rows.append(
            (
                tuple(
                    parse_cell(name, cells[index])
                    for name, index in column_indices.items()
                ),
                extra_cells,
            )
        )
    return rows


def load_csv(table, content):
    """Return the load status, input record count and loaded rows for one CSV extract."""
    try:
        records = read_csv(table, content)
    except ValueError:
        return "unreadable", None, []
    rows = [
        dict(zip(STAGING_COLUMNS[table], values, strict=True))
        for values, _ in set(records)
    ]
    valid_rows = [
        row
        for row in rows
        if all(row[name] is not None for name in REQUIRED_COLUMNS.get(table, ()))
    ]
    for name, value in (cell for row in valid_rows for cell in row.items()):
        if isinstance(value, int) and abs(value) >= 10 ** NUMBER_WIDTHS[name]:
            return "too_wide", len(records), []
        if isinstance(value, str) and len(value.rstrip(" ")) > TEXT_WIDTHS[name]:
            return "too_wide", len(records), []
    return "loaded", len(records), [tuple(row.values()) for row in valid_rows]


def sheets(content):
    """Read the rows of every sheet in a workbook. Raises a decoding error if any part is unreadable."""
    workbook = xlsx.Workbook(content)
    return [list(workbook.rows(part)) for _, part in workbook.sheets]


def parse_sheet_cell(text, column_type):
    """Cast a sheet cell to `column_type`. Raises ValueError if its row must be rejected."""
    if column_type == "string" and text:
        text = text.replace("\n", "\r\n").replace("_x000D_", "").replace('"', "")
    if column_type == "timestamp_ntz":
        parsed = timestamp(text or "")
        in_range = (
            datetime(1677, 9, 21, 0, 12, 43, 145225)
            <= parsed
            <= datetime(2262, 4, 11, 23, 47, 16, 854775)
        )
        return parsed if in_range else datetime(1900, 12, 31, 23)
    if text in (None, "null"):
        return None
    if column_type.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", column_type))
        return Decimal(number(text, scale, 10 ** (precision - scale)))
    return text if column_type == "string" else number(text, 0, 2**31)
