"""Strict parsing of numeric and timestamp strings. Invalid input yields null."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, TimestampNTZType

NUMBER = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
UNDERFLOW_PATTERN = r"\A[+-]?[0.]+[eE]|[eE]-0*[1-9]\d{4}"
OVERFLOW_PATTERN = r"[eE]\+?0*[1-9]\d{4}"

DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# The regex for each date format token. Anything else in a format is matched literally.
DATE_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
TIME_OF_DAY_PATTERN = r"\d\d?:\d\d(?::\d\d(?:\.\d+)?)?"


def parse_number(text: Column | str, number_type: DataType) -> Column:
    """Parse a numeric string with optional sign, decimal point and exponent as an integer or decimal type.

    The value is never converted to a float. It is rounded half away from zero to the type's scale and
    becomes null on overflow. Extreme exponents are handled without expanding their digits.
    """
    text = F.trim(text)
    decimal_type = (
        number_type if isinstance(number_type, DecimalType) else DecimalType(38, 0)
    )
    numeric_text = (
        F.when(~text.rlike(NUMBER), None)
        .when(~(text.contains("e") | text.contains("E")), text)
        .when(text.rlike(UNDERFLOW_PATTERN), "0")
        .when(~text.rlike(OVERFLOW_PATTERN), text)
    )
    return numeric_text.try_cast(decimal_type).try_cast(number_type)


def _parse_with_format(text: Column, date_format: str) -> Column:
    tokens = re.split(f"({'|'.join(DATE_FIELD_PATTERNS)})", date_format)
    if sorted(field[0] for field in tokens[1::2]) != sorted("yMd"):
        raise ValueError(f"a date form needs one year, month and day: {date_format}")
    date_pattern = "".join(
        (
            f"(?<{token[0]}>{DATE_FIELD_PATTERNS[token]})"
            if token in DATE_FIELD_PATTERNS
            else re.escape(token)
        )
        for token in tokens
    )
    pattern = rf"\A{date_pattern}(?=(?:[ T]{TIME_OF_DAY_PATTERN})?\z)"
    normalized_text = (
        text
        if date_format == "yyyy-MM-dd"
        else F.regexp_replace(text, pattern, "${y}-${M}-${d}")
    )
    return F.when(text.rlike(pattern), normalized_text).try_cast("timestamp_ntz")


def parse_timestamp(
    text: Column | str, date_formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse a date and optional time to microsecond precision, using the first format that yields a valid date."""
    return F.coalesce(
        *(_parse_with_format(F.trim(text), date_format) for date_format in date_formats)
    )


def parse_as(
    text: Column, data_type: DataType, date_formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse text as the given string, timestamp or numeric type."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text, date_formats)
    return parse_number(text, data_type)
