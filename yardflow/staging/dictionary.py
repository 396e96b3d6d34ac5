"""Parse the data dictionary: workbooks with one sheet per table and one row per column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from yardflow.functions.text import column_name
from yardflow.operators.relational import collect_bounded, create_literal_df, union_all
from yardflow.schemas import get_field_width
from yardflow.sources.files import read_file
from yardflow.sources.scratch import materialize
from yardflow.sources.store import Snapshot, TableStore, Transaction
from yardflow.sources.workbooks import (
    decode_workbooks,
    explode_sheet_rows,
    get_unreadable_workbooks,
)
from yardflow.staging.quarantine import REJECTED_SHEETS, data_schemas

STAGING = "staging"
WAREHOUSE = "warehouse"
HEADER_ROW = 2
MAX_SHEETS = 10_000
MAX_PRECISION = 38

# Rules that map source types to warehouse types, as (match pattern, search pattern, replacement).
# All matching rules are applied in order, each to the output of the previous ones.
TYPE_RULES = (
    (r"number\(\d+,\d+\)", "number", "numeric"),
    (r"\Adate\z", "date", "datetime"),
    (r"(?s)byte.\z", "byte", ""),
    (r"\Anumber\(\d\)\z", ".+", "int"),
    (r"\Avarchar2", r"\Avarchar2", "varchar"),
)

# Warehouse types that have a Spark equivalent.
SPARK_TYPE_MAPPING = {
    "int": "int",
    "datetime": "timestamp_ntz",
    "number": "decimal(38,10)",
}
DECIMAL_TYPE_PATTERN = r"\A(?:numeric\(\d+,\d+\)|number\(\d+\))\z"
TEXT_TYPE_PATTERN = r"\A(?:var)?char\(\d+(?: | char)?\)\z"

COLUMN_LISTING_SCHEMA = (
    "table_name string, ordinal int, column_name string, column_type string, width int"
)


def read_dictionary(spark: SparkSession, workbooks: Mapping[str, str]) -> DataFrame:
    """Read dictionary workbooks ({workbook name: .xlsx path}) into (workbook, sheet_name, row_no, cells) rows."""
    files = union_all(
        read_file(spark, path).withColumn("file_path", F.lit(name))
        for name, path in workbooks.items()
    )
    blocks = materialize(decode_workbooks(files))
    if unreadable := get_unreadable_workbooks(blocks).first():
        raise ValueError(
            f"the {unreadable.file_path} dictionary is unreadable: {unreadable.reason}"
        )
    return (
        explode_sheet_rows(blocks)
        .withColumnRenamed("file_path", "workbook")
        .drop("sheet_no")
    )


def _find_header_index(prefix: str) -> Column:
    matches = F.transform("cells", lambda heading: F.lower(heading).startswith(prefix))
    return F.array_position(matches, True).cast("int") - 1


def extract_dictionary(dictionary: DataFrame) -> DataFrame:
    """Extract each sheet's ordered column names and source types, using its header row to locate them."""
    header_indexes = (
        dictionary.filter(F.col("row_no") == HEADER_ROW)
        .withColumns(
            {
                "names": _find_header_index("column"),
                "types": _find_header_index("data type"),
            }
        )
        .filter((F.col("names") >= 0) & (F.col("types") >= 0))
        .select("workbook", "sheet_name", "names", "types")
    )
    raw_name = F.get("cells", F.col("names"))
    return (
        dictionary.filter(F.col("row_no") > HEADER_ROW)
        .join(header_indexes, ["workbook", "sheet_name"])
        .filter(raw_name.isNotNull())
        .select(
            "workbook",
            F.col("sheet_name").alias("table_name"),
            F.row_number()
            .over(Window.partitionBy("workbook", "sheet_name").orderBy("row_no"))
            .alias("ordinal"),
            column_name(raw_name).alias("column_name"),
            F.get("cells", F.col("types")).alias("source_type"),
        )
    )


def _to_sql_type(source_type: str) -> Column:
    """Apply `TYPE_RULES` with `F.aggregate`. Nested conditionals would triple the expression size with every rule."""

    def apply_rule(acc: Column, rule: Column) -> Column:
        return F.when(
            F.regexp_like(acc, rule[0]), F.regexp_replace(acc, rule[1], rule[2])
        ).otherwise(acc)

    normalized = F.replace(
        F.replace(F.lower(source_type), F.lit(" ("), F.lit("(")),
        F.lit(", "),
        F.lit(","),
    )
    return F.aggregate(F.lit(list(map(list, TYPE_RULES))), normalized, apply_rule)


def translate_types(columns: DataFrame) -> DataFrame:
    """Add each `source_type`'s warehouse `sql_type`, Spark `column_type` (null if unknown) and text `width`."""
    sql_type = F.col("sql_type")
    size = F.regexp_extract(sql_type, r"\((\d+)", 1).try_cast("int")
    scale = F.when(
        sql_type.contains(","), F.regexp_extract(sql_type, r",(\d+)", 1).try_cast("int")
    ).otherwise(0)
    is_decimal = (
        sql_type.rlike(DECIMAL_TYPE_PATTERN)
        & size.between(1, MAX_PRECISION)
        & (scale <= size)
    )
    is_text = sql_type.rlike(TEXT_TYPE_PATTERN) & size.isNotNull()
    column_type = F.when(is_text, "string").when(
        is_decimal, F.format_string("decimal(%d,%d)", size, scale)
    )
    for warehouse_type, spark_type in SPARK_TYPE_MAPPING.items():
        column_type = column_type.when(sql_type == warehouse_type, spark_type)
    translated = columns.withColumn("sql_type", _to_sql_type("source_type"))
    return translated.withColumns(
        {"column_type": column_type, "width": F.when(is_text, size)}
    )


@dataclass(frozen=True)
class TableDefinition:
    """A table declared by a dictionary sheet, with either its schema or the reason it was rejected."""

    workbook: str
    name: str
    schema: StructType | None
    refusal: str | None


def _to_struct_field(column: Row) -> StructField:
    metadata = {} if column.width is None else {"width": column.width}
    return StructField(
        column.column_name, DataType.fromDDL(column.column_type), metadata=metadata
    )


def build_table_definitions(dictionary: DataFrame) -> list[TableDefinition]:
    """Build the dictionary's table definitions, rejecting those with an unknown type or a duplicate column name."""
    untyped_column = F.min(F.when(F.col("column_type").isNull(), F.col("column_name")))
    has_duplicates = F.count("*") > F.size(F.collect_set(F.lower("column_name")))
    sheets = (
        translate_types(extract_dictionary(dictionary))
        .groupBy("workbook", "table_name")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("ordinal", "column_name", "column_type", "width")
                )
            ),
            F.coalesce(
                F.concat(untyped_column, F.lit(" has no known type")),
                F.when(has_duplicates, "a column name is repeated"),
            ),
        )
    )
    return [
        TableDefinition(
            workbook,
            name,
            None if error else StructType(list(map(_to_struct_field, columns))),
            error,
        )
        for workbook, name, columns, error in sorted(
            collect_bounded(sheets, MAX_SHEETS, "dictionary sheets")
        )
    ]


def list_staging_sheet_names(dictionary: DataFrame) -> list[str]:
    """List all sheet names in the staging dictionary, including sheets that do not describe a table."""
    sheets = (
        dictionary.filter(F.col("workbook") == STAGING).select("sheet_name").distinct()
    )
    return sorted(
        row.sheet_name
        for row in collect_bounded(sheets, MAX_SHEETS, "dictionary sheets")
    )


def get_workbook_store(spark: SparkSession, target: str, workbook: str) -> TableStore:
    """Return the store under `target` that holds one dictionary workbook's tables."""
    return TableStore(spark, f"{target}/{quote(workbook, safe='').replace('.', '%2E')}")


def declare_tables(txn: Transaction, definitions: Iterable[TableDefinition]) -> None:
    """Create empty tables from valid definitions and record the rejected ones. Skip tables that already hold data."""
    rejected = []
    for table in definitions:
        if table.refusal:
            rejected.append((table.name, table.refusal))
        elif table.name not in txn or not txn.folders(table.name):
            txn.create(table.name, table.schema)
    txn.replace(
        REJECTED_SHEETS,
        create_literal_df(txn.spark, rejected, "table_name string, reason string"),
    )


def create_tables(
    spark: SparkSession, definitions: list[TableDefinition], target: str
) -> dict[str, TableStore]:
    """Create each workbook's tables in a separate store, and return the stores keyed by workbook."""
    stores = {
        name: get_workbook_store(spark, target, name)
        for name in sorted({table.workbook for table in definitions})
    }
    for workbook, store in stores.items():
        with store.update() as txn:
            declare_tables(
                txn, [table for table in definitions if table.workbook == workbook]
            )
    return stores


def list_columns(spark: SparkSession, snapshots: Mapping[str, Snapshot]) -> DataFrame:
    """Return one row per column of each snapshot's data tables, based on their stored schemas."""
    columns = [
        (
            workbook,
            table,
            ordinal,
            field.name,
            field.dataType.simpleString(),
            get_field_width(field),
        )
        for workbook, snapshot in snapshots.items()
        for table, schema in data_schemas(snapshot).items()
        for ordinal, field in enumerate(schema, start=1)
    ]
    return create_literal_df(
        spark, columns, f"workbook string, {COLUMN_LISTING_SCHEMA}"
    )
