"""Exact column statistics for any number of tables, in one scan and one large shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampNTZType

from yardflow.operators.relational import create_literal_df, named, union_all

# Group values in their native type where possible, which is cheaper than casting them to strings.
VALUE_SLOTS = {"text": "string", "number": "bigint", "time": "timestamp_ntz"}


def _cell_struct(column_index: int, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        target_slot = "number"
    else:
        target_slot = "time" if isinstance(field.dataType, TimestampNTZType) else "text"
    slots = [
        (named(field.name) if slot == target_slot else F.lit(None))
        .cast(slot_type)
        .alias(slot)
        for slot, slot_type in VALUE_SLOTS.items()
    ]
    return F.struct(F.lit(column_index).alias("column_no"), *slots)


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, distinct and most-frequent-value counts, with one row per table and column.

    String columns also get a blank count and a maximum length. Empty tables are included in
    the result.
    """
    columns, unpivoted_dfs = [], []
    for name, df in tables.items():
        fields = list(enumerate(df.schema, start=len(columns)))
        columns += [
            (index, name, field.name, isinstance(field.dataType, StringType))
            for index, field in fields
        ]
        unpivoted_dfs.append(
            df.select(
                F.inline(
                    F.array([_cell_struct(index, field) for index, field in fields])
                )
            )
        )
    empty_df = create_literal_df(
        spark, [], "column_no int, " + ", ".join(map(" ".join, VALUE_SLOTS.items()))
    )

    is_null = F.col("text").isNull() & F.col("number").isNull() & F.col("time").isNull()
    counts = {
        "row_count": F.sum("count"),
        "null_count": F.sum(F.when(is_null, F.col("count"))),
        "distinct_count": F.count_if(~is_null),
        "top_count": F.max(F.when(~is_null, F.col("count"))),
        "blank_count": F.sum(F.when(F.rtrim("text") == "", F.col("count"))),
    }
    statistics = (
        union_all([empty_df, *unpivoted_dfs])
        .groupBy("column_no", *VALUE_SLOTS)
        .count()
        .groupBy("column_no")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    return (
        create_literal_df(
            spark,
            columns,
            "column_no int, table_name string, column_name string, is_text boolean",
        )
        .join(statistics, "column_no", "left")
        .fillna(0, list(counts))
        .withColumn("blank_count", F.when(F.col("is_text"), F.col("blank_count")))
        .drop("column_no", "is_text")
    )
