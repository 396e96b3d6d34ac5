"""Decode a single .xlsx workbook into text cells. Runs inside Spark tasks."""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

# Exceptions raised when decoding a truncated, encrypted or otherwise malformed workbook.
DECODING_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Built-in number format IDs for dates and times (ECMA-376, part 1, 18.8.30).
DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
FORMAT_LITERALS_PATTERN = r'"[^"]*"|[\\_*].|\[[^\]]*\]'
MAX_COLUMNS = 16_384
MAX_ROWS = 1_048_576

SheetRow = tuple[int, list[str | None]]


def _get_relationship_id(sheet: Element) -> str:
    return {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]


def _parse_rich_text(item: Element) -> str:
    """Concatenate the text of a string item and its rich text runs, excluding phonetic hints."""
    elements = (
        element
        for child in item
        for element in (child if child.tag.endswith("}r") else [child])
    )
    return "".join(
        element.text or "" for element in elements if element.tag.endswith("}t")
    )


def _parse_column_index(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_no <= MAX_COLUMNS:
        raise ValueError(f"no such cell: {cell_ref}")
    return column_no - 1


class Workbook:
    """An open workbook with its ordered sheets and the shared strings and styles needed to decode cells."""

    def __init__(self, content: bytes) -> None:
        self._archive = ZipFile(io.BytesIO(content))
        workbook_xml = fromstring(self._archive.read("xl/workbook.xml"))
        relationships = fromstring(self._archive.read("xl/_rels/workbook.xml.rels"))
        targets = {
            rel.get("Id"): posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )
            for rel in relationships
        }
        sheet_elements = workbook_xml.iterfind("{*}sheets/{*}sheet")
        self.sheets = [
            (sheet.attrib["name"], targets[_get_relationship_id(sheet)].lstrip("/"))
            for sheet in sheet_elements
        ]
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook_xml.iterfind("{*}workbookPr")
        )
        self._strings = [
            _parse_rich_text(item)
            for item in self._optional_part("xl/sharedStrings.xml").iterfind("{*}si")
        ]
        self._date_styles = self._find_date_styles()

    def _optional_part(self, part_name: str) -> Element:
        return (
            fromstring(self._archive.read(part_name))
            if part_name in self._archive.namelist()
            else Element("absent")
        )

    def _find_date_styles(self) -> set[str]:
        styles = self._optional_part("xl/styles.xml")
        is_date_format = {str(format_id): True for format_id in DATE_FORMAT_IDS}
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            tokens = re.sub(
                FORMAT_LITERALS_PATTERN, "", custom_format.get("formatCode", "")
            )
            is_date_format[custom_format.get("numFmtId")] = bool(
                re.search("[dmyhs]", tokens, re.IGNORECASE)
            )
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if is_date_format.get(style.get("numFmtId"))
        }

    def _date_text(self, serial: str) -> str:
        """Format a date serial to the nearest second. Excel's 1900 date system wrongly treats 1900 as a leap year."""
        try:
            days = Decimal(serial)
            epoch = (
                datetime(1904, 1, 1)
                if self._from_1904
                else datetime(1899, 12, 31 if 0 <= days < 60 else 30)
            )
            return str(
                epoch
                + timedelta(
                    seconds=int((days * 86_400).to_integral_value(ROUND_HALF_UP))
                )
            )
        except ArithmeticError:
            return serial

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        for child in cell:
            if child.tag.endswith("}is"):
                return _parse_rich_text(child)
            if child.tag.endswith("}v") and child.text:
                if cell_type == "s":
                    return self._strings[int(child.text)]
                is_date = cell_type == "n" and cell.get("s", "0") in self._date_styles
                return self._date_text(child.text) if is_date else child.text
        return None

    def rows(self, part_name: str) -> Iterator[SheetRow]:
        """Yield (row number, cells) for each non-empty row of a sheet, omitting trailing empty cells."""
        row_no = 0
        for _, element in iterparse(self._archive.open(part_name)):
            if not element.tag.endswith("}row"):
                continue
            row_no, column_index, cell_values = (
                int(element.get("r", row_no + 1)),
                -1,
                {},
            )
            if not 0 < row_no <= MAX_ROWS:
                raise ValueError(f"no such row: {row_no}")
            for cell in element:
                column_index = (
                    _parse_column_index(cell.attrib["r"])
                    if "r" in cell.attrib
                    else column_index + 1
                )
                if text := self._cell_text(cell):
                    cell_values[column_index] = text
            element.clear()
            if cell_values:
                yield row_no, [
                    cell_values.get(index) for index in range(max(cell_values) + 1)
                ]
