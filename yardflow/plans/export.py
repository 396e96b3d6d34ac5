"""Export a stored mart to a relational warehouse."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.plans.star_mart import DIMENSION_KEYS, FACT
from yardflow.sources.database import Database, declare_key, load_database_tables
from yardflow.sources.store import Snapshot
from yardflow.staging.quarantine import data_schemas


def _with_non_nullable_key(df: DataFrame, key: str) -> DataFrame:
    """Make `key` non-nullable, as required for a primary key. A null value fails the load."""
    null_key_error = F.raise_error(f"{key} is null").cast(df.schema[key].dataType)
    non_null_key = F.coalesce(
        key, null_key_error, F.lit(0).cast(df.schema[key].dataType)
    )
    return df.withColumn(key, non_null_key).withMetadata(key, df.schema[key].metadata)


def export_tables(snapshot: Snapshot, database: Database) -> None:
    """Export all data tables in a snapshot to a database, overwriting existing copies in one transaction.

    Star mart tables also get primary and foreign key constraints, so the database enforces them too.
    """
    spark = snapshot.spark
    schemas = data_schemas(snapshot)
    fact_columns = (
        {column.lower(): column for column in schemas[FACT].names}
        if FACT in schemas
        else {}
    )
    keys = {
        name: fact_columns[key]
        for name, key in DIMENSION_KEYS.items()
        if name in schemas and key in fact_columns
    }
    dimensions = {
        name: _with_non_nullable_key(snapshot.read(name), key)
        for name, key in keys.items()
    }
    other_tables = {
        re.sub(r"[^A-Za-z0-9]", "_", name): snapshot.read(name)
        for name in schemas
        if name not in dimensions
    }
    load_database_tables(spark, database, dimensions | other_tables)
    for name, key in keys.items():
        declare_key(spark, database, name, FACT, key)
