"""Parse CSV records into a declared schema, resolving columns by name from each file's header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from yardflow.functions.parsing import DATE_FORMATS, parse_as
from yardflow.operators.skew import broadcast_if_small
from yardflow.sources.csv import NULL_VALUES, parse_cell_values, read_csv_sections
from yardflow.sources.files import list_files
from yardflow.sources.scratch import materialize


@dataclass(frozen=True)
class CellFormat:
    """Cell parsing options: the date formats to try, in order, and the values to treat as null."""

    date_forms: Sequence[str] = DATE_FORMATS
    null_marks: Sequence[str] = NULL_VALUES


DEFAULT_FORMAT = CellFormat()


def _resolve_column_positions(
    sections_df: DataFrame, column_names: list[str], required_when: Mapping[str, Column]
) -> DataFrame:
    """Resolve each column's zero-based position once per section: -1 if missing, null if not required."""
    header_names = [name.upper() for name in column_names]
    positions = [
        F.when(
            required_when.get(name, F.lit(True)),
            F.array_position("header", header_name).cast("int") - 1,
        )
        for name, header_name in zip(column_names, header_names, strict=True)
    ]
    missing_columns = F.filter(
        F.lit(header_names), lambda _, index: F.get("_positions", index) < 0
    )
    return sections_df.withColumn("_positions", F.array(positions)).withColumns(
        {
            "_extra_positions": F.array_except(
                F.transform("header", lambda _, index: index), "_positions"
            ),
            "_header_cells": F.size("header"),
            "problem": F.coalesce(
                "problem", F.concat(F.lit("no column "), F.get(missing_columns, 0))
            ),
        }
    )


def parse_typed_records(
    sections_df: DataFrame,
    schema: StructType,
    cell_format: CellFormat,
    required_when: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse each record into the fields of `schema`, matching their upper-case names against the header.

    `required_when` can restrict a field to files matching a condition; elsewhere it is null. `extras`
    holds the values of a file's other columns, and `problem` explains why the file is unreadable. An
    empty section yields a placeholder row with `is_record` false, so every file appears in the output.
    """
    raw_values = {
        name: F.get("_cells", F.get("_positions", index))
        for index, name in enumerate(schema.names)
    }
    parse_errors = [
        F.when(
            raw_values[field.name].isNotNull() & F.col(field.name).isNull(),
            f"{field.name.upper()} doesn't parse",
        )
        for field in schema
        if not isinstance(field.dataType, StringType)
    ]
    field_count_error = F.when(
        F.array_size("_cells") > F.col("_header_cells"),
        "record is longer than the header",
    )
    return (
        _resolve_column_positions(sections_df, schema.names, required_when or {})
        .withColumn("_record", F.explode_outer("records"))
        .withColumn(
            "_cells", parse_cell_values(F.col("_record"), cell_format.null_marks)
        )
        .withColumns(
            {
                field.name: parse_as(
                    raw_values[field.name], field.dataType, cell_format.date_forms
                )
                for field in schema
            }
        )
        .select(
            *sections_df.drop("header", "records", "problem").columns,
            *schema.names,
            F.transform(
                "_extra_positions", lambda position: F.get("_cells", position)
            ).alias("extras"),
            F.col("_record").isNotNull().alias("is_record"),
            F.coalesce("problem", field_count_error, *parse_errors).alias("problem"),
        )
    )


def split_by_readability(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `parse_typed_records` output into rows from error-free files, and unreadable files with a `reason`."""
    parsed_df = materialize(records_df.drop("extras"))
    errors_df = parsed_df.dropna(subset=["problem"])
    unreadable_df = materialize(
        errors_df.groupBy("file_path").agg(F.min("problem").alias("reason"))
    )
    readable_df = parsed_df.filter("is_record").join(
        broadcast_if_small(unreadable_df), "file_path", "left_anti"
    )
    return readable_df.drop("is_record", "problem"), unreadable_df


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    cell_format: CellFormat = DEFAULT_FORMAT,
) -> tuple[DataFrame, DataFrame]:
    """Read all files under a folder using `schema`, returning the typed rows and the unreadable files."""
    return split_by_readability(
        parse_typed_records(
            read_csv_sections(list_files(spark, folder), folder), schema, cell_format
        )
    )
