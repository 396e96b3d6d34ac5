"""Read the seven CSV extract types into typed rows, resolving columns by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.functions.clock import truncate_to_second
from yardflow.functions.text import file_name
from yardflow.schemas import (
    ALL_STAGING_COLUMNS,
    STAGING_COLUMNS,
    VISIT_TIMES,
    build_schema,
)
from yardflow.sources.csv import read_csv_sections
from yardflow.sources.files import list_files
from yardflow.sources.store import TableStore
from yardflow.sources.typed_csv import (
    DEFAULT_FORMAT,
    CellFormat,
    split_by_readability,
    parse_typed_records,
)
from yardflow.staging.quarantine import REJECTED_FILES

# Extract file names mapped to their staging tables.
EXTRACT_FILES = {
    "2_ITEM.csv": "item",
    "3_ITEM_LOCATION.csv": "item_location",
    "4_ITEM_REEFER.csv": "item_reefer",
    "5_ITEM_OOG.csv": "item_oog",
    "6_ITEM_DANGEROUS.csv": "item_dangerous",
    "7_PREGATE_TRANSACT.csv": "pregate_transact",
    "11_YARD_AREA.csv": "yard_area",
}

FIELDS = build_schema(ALL_STAGING_COLUMNS)


def filter_extract_files(files_df: DataFrame) -> DataFrame:
    """Filter to files with a known extract file name and add their `table_name`."""
    table_by_file_name = F.map_from_arrays(
        F.lit(list(EXTRACT_FILES)), F.lit(list(EXTRACT_FILES.values()))
    )
    return files_df.withColumn(
        "table_name", table_by_file_name[file_name("file_path")]
    ).dropna(subset=["table_name"])


def _has_column(name: str) -> Column:
    return F.col("table_name").isin(
        [table for table, columns in STAGING_COLUMNS.items() if name in columns]
    )


def parse_extracts(sections_df: DataFrame, cell_format: CellFormat) -> DataFrame:
    """Apply `parse_typed_records` to all seven extract types in one pass, truncating visit times to seconds."""
    records_df = parse_typed_records(
        filter_extract_files(sections_df),
        FIELDS,
        cell_format,
        {name: _has_column(name) for name in FIELDS.names},
    )
    return records_df.withColumns(
        {name: truncate_to_second(name) for name in VISIT_TIMES}
    )


def read_csv_extracts(
    source: str, log_store: TableStore, cell_format: CellFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the records of all readable extracts under `source` and log the unreadable files to `log_store`."""
    sections_df = read_csv_sections(
        filter_extract_files(list_files(log_store.spark, source)), source
    )
    records_df, unreadable_df = split_by_readability(
        parse_extracts(sections_df, cell_format)
    )
    with log_store.update() as txn:
        txn.replace(REJECTED_FILES, unreadable_df)
    return records_df
