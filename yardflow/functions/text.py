"""Column expressions for normalizing business codes and cleaning manually edited text."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Applied to spreadsheet text in order: convert LF to CRLF, remove escaped carriage returns, remove quotes.
TEXT_REPLACEMENTS = (("\n", "\r\n"), ("_x000D_", ""), ('"', ""))

# The sentinel string that represents a missing value in a spreadsheet.
SHEET_NULL = "null"


def code(text: Column | str) -> Column:
    """Uppercase a code and trim trailing spaces to match SQL database comparison semantics."""
    return F.upper(F.rtrim(text))


def normalize_code_or_null(text: Column | str) -> Column:
    """Normalize text with `code`, converting blank values to null."""
    return F.nullif(code(text), F.lit(""))


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces. Case is preserved."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def matches_codes(
    expected_codes: Mapping[str, str],
    normalize: Callable[[Column | str], Column] = code,
) -> Column:
    """Check whether every given column equals its expected code after applying `normalize` to both."""
    return all_of(
        normalize(column) == normalize(F.lit(value))
        for column, value in expected_codes.items()
    )


def sentinel_to_null(text: Column | str) -> Column:
    """Replace the spreadsheet missing-value sentinel with null."""
    return F.nullif(text, F.lit(SHEET_NULL))


def clean_text(text: Column | str) -> Column:
    """Clean a spreadsheet text cell. Not idempotent: a second pass would add extra carriage returns."""
    for old, new in TEXT_REPLACEMENTS:
        text = F.replace(text, F.lit(old), F.lit(new))
    return sentinel_to_null(text)


def column_name(header: Column | str) -> Column:
    """Convert a header to a column name by replacing spaces with underscores."""
    return F.replace(header, F.lit(" "), F.lit("_"))


def file_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)
