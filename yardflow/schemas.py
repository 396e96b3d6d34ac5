"""Schemas for the terminal's extracts and the business codes used to filter the marts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Declared widths of the staging columns: digits for numbers, code points for text.
NUMBER_WIDTHS = {"item_key": 9, "length": 9}
TEXT_WIDTHS = {
    "item_no": 12,
    "site_id": 6,
    "arr_by": 1,
    "fel": 1,
    "dep_by": 1,
    "place_of_delivery": 8,
    "place_of_receipt": 8,
    "item_type": 2,
    "hist_flg": 1,
    "stack": 3,
    "r_d": 1,
    "area": 5,
    "receival_place": 5,
    "region": 3,
}

# Staging columns for each extract, in schema order.
STAGING_COLUMNS = {
    "item": (
        "item_key",
        "item_no",
        "site_id",
        "arr_by",
        "arr_ts",
        "fel",
        "dep_ts",
        "dep_by",
        "length",
        "place_of_delivery",
        "place_of_receipt",
        "item_type",
        "hist_flg",
    ),
    "item_location": ("item_key", "stack"),
    "item_reefer": ("item_key",),
    "item_oog": ("item_key",),
    "item_dangerous": ("item_key",),
    "pregate_transact": (
        "item_key",
        "item_no",
        "r_d",
        "area",
        "receival_place",
        "place_of_delivery",
        "fel",
        "hist_flg",
    ),
    "yard_area": ("area", "stack", "region"),
}
ALL_STAGING_COLUMNS = tuple(
    dict.fromkeys(name for names in STAGING_COLUMNS.values() for name in names)
)
VISIT_TIMES = ("arr_ts", "dep_ts")

# Timestamp columns that follow the staging columns in a raw extract.
RECORDING_COLUMNS = {
    "item": ("upd_ts",),
    "item_location": ("exec_ts", "upd_ts"),
    "pregate_transact": ("upd_ts",),
}

# Rows with a null in any of these columns are excluded from staging.
REQUIRED_COLUMNS = {
    "item": ("place_of_delivery", "place_of_receipt"),
    "item_location": ("stack",),
    "pregate_transact": ("receival_place", "place_of_delivery", "r_d", "area"),
}

# Sentinel visit key for lifts of unidentified containers.
PLACEHOLDER_KEY = 9999

# Gate order direction codes and the container type code for general cargo.
RECEIPT = "R"
DELIVERY = "D"
GENERAL_PURPOSE = "GP"


@dataclass(frozen=True)
class BusinessCodes:
    """Filter codes for the marts. The defaults select completed truck moves of full containers."""

    site: str = "CTL"
    counterpart: str = "KHA"
    transport: str = "T"
    load: str = "F"
    status: str = "Y"


DEFAULT_CODES = BusinessCodes()


def get_extract_field(name: str) -> StructField:
    """Return the field for an extract column, with its width (if any) in the metadata."""
    if name in NUMBER_WIDTHS:
        return StructField(name, LongType(), metadata={"width": NUMBER_WIDTHS[name]})
    if name in TEXT_WIDTHS:
        return StructField(name, StringType(), metadata={"width": TEXT_WIDTHS[name]})
    return StructField(name, TimestampNTZType())


def get_field_width(field: StructField) -> int | None:
    """Return a field's declared width, or None if it has none."""
    return field.metadata.get("width")


def build_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema from the given extract columns."""
    return StructType([get_extract_field(name) for name in column_names])


def get_staging_schema(table: str) -> StructType:
    """Return the staging schema for an extract."""
    return build_schema(STAGING_COLUMNS[table])


def get_extract_schema(table: str) -> StructType:
    """Return the raw schema for an extract. Widths are omitted because source data may exceed them."""
    declared_schema = build_schema(
        STAGING_COLUMNS[table] + RECORDING_COLUMNS.get(table, ())
    )
    return StructType(
        [StructField(field.name, field.dataType) for field in declared_schema]
    )
