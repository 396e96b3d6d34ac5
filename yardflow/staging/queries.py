"""Staging steps and their reports, run on a folder of Parquet tables.

Steps that write tables use scratch space here. To persist the tables, call the underlying step
directly with your own store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardflow.operators.skew import spread
from yardflow.schemas import VISIT_TIMES
from yardflow.sources.extracts import read_extracts, read_table
from yardflow.sources.scratch import create_scratch_folder
from yardflow.sources.store import TableStore
from yardflow.staging import dictionary, workbook_load


def extract_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ordered column names and source types of every dictionary sheet."""
    return dictionary.extract_dictionary(read_table(spark, data_dir, "data_dictionary"))


def translate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary column's warehouse type, Spark type and width."""
    return dictionary.translate_types(extract_dictionary(spark, data_dir))


def dictionary_create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty typed table for every dictionary sheet, and list the created columns."""
    definitions = dictionary.build_table_definitions(
        read_table(spark, data_dir, "data_dictionary")
    )
    stores = dictionary.create_tables(spark, definitions, create_scratch_folder(spark))
    return dictionary.list_columns(
        spark, {workbook: store.snapshot() for workbook, store in stores.items()}
    )


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source workbook for each dictionary table in every delivery folder."""
    table_names = dictionary.list_staging_sheet_names(
        read_table(spark, data_dir, "data_dictionary")
    )
    return workbook_load.route_files(
        read_table(spark, data_dir, "workbook_files"), table_names
    )


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kept, missing and undeclared columns of each selected workbook."""
    files = spread(read_table(spark, data_dir, "workbook_files"), ["file_path"])
    return workbook_load.reconcile_columns(
        files, read_table(spark, data_dir, "data_dictionary")
    )
