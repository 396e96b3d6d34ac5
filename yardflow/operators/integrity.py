"""Database-style integrity constraints, implemented as queries that return violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from yardflow.operators.relational import union_all
from yardflow.schemas import get_field_width


class IntegrityError(ValueError):
    """Raised when rows violate a constraint that must hold before publishing."""


def require_no_violations(checks: Mapping[str, DataFrame]) -> None:
    """Run named checks in one job, and raise with a violation count and example for each failed check."""
    violations = union_all(
        df.select(F.lit(name).alias("check"), F.to_json(F.struct("*")).alias("example"))
        for name, df in checks.items()
    )
    failed = violations.groupBy("check").agg(F.count("*"), F.min("example")).collect()
    if failed:
        raise IntegrityError(
            "; ".join(
                f"{name}: {count} found, such as {row}"
                for name, count, row in sorted(failed)
            )
        )


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row per null or repeated key, with its numbers of rows and of different rows."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col(key).isNull() | (F.col("row_count") > 1))
        .select(
            key,
            F.when(F.col(key).isNull(), "null_key")
            .otherwise("repeated")
            .alias("problem"),
            "row_count",
            "distinct_rows",
        )
    )


def find_foreign_key_violations(
    child: DataFrame, parent: DataFrame, key: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null child key missing from the parent, with its `row_count`, grouped by `per`."""
    child_keys = (
        child.dropna(subset=[key])
        .groupBy(*per, key)
        .agg(F.count("*").alias("row_count"))
    )
    return child_keys.join(parent.select(key).distinct(), key, "left_anti").select(
        *per, key, "row_count"
    )


def _stored_text(field: StructField) -> Column:
    return F.rtrim(F.col(field.name).cast("string"))


def _actual_width(field: StructField) -> Column:
    text = _stored_text(field)
    return F.length(
        text if isinstance(field.dataType, StringType) else F.ltrim(text, F.lit("-"))
    )


def _get_sized_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if get_field_width(field) is not None]


def width_violation_reason(schema: StructType) -> Column:
    """Return a message for a row's first width violation, or null if it has none. Trailing spaces are ignored."""
    return F.coalesce(
        *(
            F.when(
                _actual_width(field) > get_field_width(field),
                f"{field.name} is wider than {get_field_width(field)}",
            )
            for field in _get_sized_fields(schema)
        )
    )


def find_width_violations(df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per column and value that exceeds the declared width, with its `row_count`."""
    cells = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _stored_text(field).alias("bad_value"),
            F.lit(get_field_width(field)).alias("declared_width"),
            _actual_width(field).alias("actual_width"),
        )
        for field in _get_sized_fields(schema)
    ]
    violations = (
        df.filter(width_violation_reason(schema).isNotNull())
        .select(F.inline(F.array(*cells)))
        .filter(F.col("actual_width") > F.col("declared_width"))
    )
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))
