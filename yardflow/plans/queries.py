"""Mart jobs that read a directory of Parquet extracts and write to temporary storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardflow.plans import declared_mart, star_mart, wide_mart
from yardflow.sources.extracts import read_extracts, read_table
from yardflow.sources.scratch import create_scratch_folder
from yardflow.sources.store import TableStore


def wide_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide mart with one move per visit, and return its stored fact table."""
    warehouse = TableStore.temporary(spark)
    wide_mart.build_wide_mart(read_extracts(spark, data_dir), warehouse)
    return warehouse.read(wide_mart.FACT)


def star_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the star mart, and summarise its stored tables by month."""
    staging = TableStore.temporary(spark)
    warehouse = TableStore.temporary(spark)
    star_mart.build_star_mart(read_extracts(spark, data_dir), staging, warehouse)
    return star_mart.build_monthly_summary(staging.snapshot(), warehouse.snapshot())


def dictionary_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star mart into the tables declared in the warehouse data dictionary, and profile their columns."""
    dictionary = read_table(spark, data_dir, "data_dictionary")
    extracts = read_extracts(spark, data_dir)
    warehouse = declared_mart.load_declared_warehouse(
        dictionary, extracts, create_scratch_folder(spark)
    )
    return declared_mart.build_warehouse_report(warehouse.snapshot())
