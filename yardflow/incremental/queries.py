"""Visit version history, computed from a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardflow.incremental.visits import build_version_history
from yardflow.sources.extracts import read_table


def item_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each visit with its validity interval."""
    return build_version_history(read_table(spark, data_dir, "item"))
