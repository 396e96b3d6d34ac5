"""The terminal's seven extracts, read from Parquet files or from stored staging tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from yardflow.operators.relational import create_empty_df, project_to_schema
from yardflow.schemas import STAGING_COLUMNS, get_extract_schema


class TableReader(Protocol):
    """Interface for reading tables by name from a store snapshot or a catalog namespace."""

    spark: SparkSession

    def __contains__(self, name: str, /) -> bool: ...

    def read(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Extracts:
    """Source tables: visits, location history, the three cargo lists, gate orders and the yard map.

    None has a primary key: all columns are nullable and duplicate rows are possible.
    """

    item: DataFrame
    item_location: DataFrame
    item_reefer: DataFrame
    item_oog: DataFrame
    item_dangerous: DataFrame
    pregate_transact: DataFrame
    yard_area: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the extracts keyed by table name, in declaration order."""
        return {name: getattr(self, name) for name in STAGING_COLUMNS}

    def replace(self, **tables: DataFrame) -> Extracts:
        """Return a copy with the given tables replaced."""
        return Extracts(**{**self.by_name(), **tables})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (file or folder), applying the declared schema for known extracts."""
    reader = (
        spark.read.schema(get_extract_schema(name))
        if name in STAGING_COLUMNS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    """Read all seven extracts from a folder of Parquet tables."""
    return Extracts(
        **{name: read_table(spark, data_dir, name) for name in STAGING_COLUMNS}
    )


def read_staged_extracts(staging: TableReader) -> Extracts:
    """Read the extracts from staging tables with lowercase or uppercase names.

    Missing tables are treated as empty, and missing columns are filled with nulls.
    """

    def read_extract(name: str) -> DataFrame:
        for table_name in (name, name.upper()):
            if table_name in staging:
                return project_to_schema(
                    staging.read(table_name), get_extract_schema(name)
                )
        return create_empty_df(staging.spark, get_extract_schema(name))

    return Extracts(**{name: read_extract(name) for name in STAGING_COLUMNS})
