"""Small relational helpers. Aggregations reduce rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardflow.functions.text import all_of


def named(name: str) -> Column:
    """Return the column with this exact name, quoted to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def project_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to `schema`, matching names case-insensitively. Missing columns are null."""
    source_cols = {name.lower(): named(name) for name in df.columns}
    columns = [
        source_cols.get(field.name.lower(), F.lit(None))
        .cast(field.dataType)
        .alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return df.select(columns)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame with the given schema or DDL, without using a Python worker."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with exactly the given schema, including field metadata."""
    return create_literal_df(spark, [], schema)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small metadata DataFrame to the driver, raising ValueError if it exceeds `max_rows`."""
    collected = df.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return collected


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union several tables, adding the source `table_name` as the first column."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from `left`."""
    aliases = {name: f"_right_{name}" for name in on}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], rank_first: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the maximum row by `rank_first` and then the other columns, nulls lowest.

    This is a total ordering, so the result is deterministic regardless of input order or duplicates.
    """
    order_by = [
        *rank_first,
        *(name for name in df.columns if name not in (*keys, *rank_first)),
    ]
    deduplicated = df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("_best"))
    return deduplicated.select(*keys, "_best.*").select(*df.columns)


def sum_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures`, grouping by all other columns. A sum is null if all of its inputs are null."""
    return df.groupBy(df.drop(*measures).columns).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def flag_rows(df: DataFrame, key: str, name: str) -> DataFrame:
    """Select `key` and an always-true flag column called `name`, as input for `count_per_key`."""
    return df.select(key, F.lit(True).alias(name))


def count_per_key(key: str, *flag_dfs: DataFrame) -> DataFrame:
    """Count the true values in each boolean column of `flag_dfs`, per non-null key.

    Uses one union and one aggregation instead of a chain of outer joins.
    """
    df = union_all(flag_dfs).dropna(subset=[key])
    return df.groupBy(key).agg(
        *(F.count_if(name).alias(name) for name in df.columns if name != key)
    )
