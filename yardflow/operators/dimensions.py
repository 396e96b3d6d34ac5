"""Build and extend the dimension tables of a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.functions.clock import month_key
from yardflow.operators.ordered import sum_before, with_running_aggregates
from yardflow.operators.relational import join_null_safe
from yardflow.operators.skew import BucketSpec


def assign_surrogate_keys(
    members: DataFrame, key: str, existing: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows of string columns and assign consecutive surrogate keys from 1, in sort order.

    Given an `existing` dimension, return only the members missing from it (using null-safe equality),
    with keys that continue from its maximum key.
    """
    columns = members.columns
    new_members, max_key = members.distinct(), 0
    if existing is not None:
        new_members = join_null_safe(new_members, existing, columns, "left_anti")
        max_key = existing.agg(F.max(key)).first()[0] or 0
    first_char_buckets = BucketSpec(F.lit(True), F.ascii(columns[0]))
    ranked = with_running_aggregates(
        new_members, [], columns, first_char_buckets, _earlier=sum_before(F.lit(1))
    )
    return ranked.select((F.zeroifnull("_earlier") + max_key + 1).alias(key), *columns)


def month_calendar(years: DataFrame) -> DataFrame:
    """Return all twelve months, with their `date_id`, for each distinct non-null `year`."""
    return (
        years.select("year")
        .dropna()
        .distinct()
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(month_key("year", "month").alias("date_id"), "year", "month")
    )
