"""Load the star mart into the tables declared in the warehouse data dictionary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from yardflow.functions.parsing import parse_as
from yardflow.operators.relational import create_literal_df, named, union_all
from yardflow.operators.skew import broadcast_if_small
from yardflow.plans.star_mart import (
    DIMENSION_KEYS,
    FACT,
    LOCATIONS,
    MONTHS,
    check_star_keys,
    build_counted_moves,
    reset_delivery_markers,
    build_star_tables,
    store_moves,
)
from yardflow.schemas import DEFAULT_CODES, BusinessCodes, get_field_width
from yardflow.sources.extracts import Extracts, read_staged_extracts
from yardflow.sources.scratch import materialize, scratch_scope
from yardflow.sources.store import Snapshot, TableStore
from yardflow.staging.dictionary import (
    WAREHOUSE,
    TableDefinition,
    declare_tables,
    build_table_definitions,
    get_workbook_store,
)
from yardflow.staging.quarantine import REJECTED_ROWS, data_schemas
from yardflow.staging.workbook_load import ingest_definitions, build_ingest_report

REJECTED_ROW_COLUMNS = "table_name string, cells map<string,string>, reason string"


def _cast_to_field(df: DataFrame, field: StructField) -> Column:
    """Cast the column matching `field` (ignoring case) to the field's type, or return null if it is missing."""
    source_col = (
        F.col(field.name.lower()) if field.name.lower() in df.columns else F.lit(None)
    )
    return parse_as(source_col.cast("string"), field.dataType).alias(field.name)


def _get_matching_fields(df: DataFrame, schema: StructType) -> dict[str, StructField]:
    return {
        field.name.lower(): field
        for field in schema
        if field.name.lower() in df.columns
    }


def _schema_violation_reason(df: DataFrame, schema: StructType) -> Column:
    """Return each row's first schema violation, or null if the row is valid."""
    reasons = [F.lit(None).cast("string")]
    for name, field in _get_matching_fields(df, schema).items():
        cast_failed = F.col(name).isNotNull() & _cast_to_field(df, field).isNull()
        reasons.append(
            F.when(cast_failed, f"{field.name} is no {field.dataType.simpleString()}")
        )
        if (width := get_field_width(field)) is not None:
            reasons.append(
                F.when(
                    F.length(F.col(name).cast("string")) > width,
                    f"{field.name} is wider than {width}",
                )
            )
    return F.coalesce(*reasons)


def widen_schema(df: DataFrame, declared_schema: StructType) -> StructType:
    """Widen a declared schema just enough to store `df` without data loss.

    Increase widths as needed, use the mart's type where a cast would be lossy, and append undeclared columns.
    """
    matching_fields = _get_matching_fields(df, declared_schema)
    source_schema = df.schema.toNullable()
    agg_exprs = [
        F.struct(
            F.count_if(
                ~_cast_to_field(df, field)
                .try_cast(source_schema[name].dataType)
                .eqNullSafe(F.col(name))
            ),
            F.max(F.length(F.col(name).cast("string"))),
        ).alias(name)
        for name, field in matching_fields.items()
    ]
    column_stats = df.agg(F.count("*"), *agg_exprs).first().asDict()
    fields = []
    for field in declared_schema:
        lossy_count, max_length = (
            column_stats[field.name.lower()]
            if field.name.lower() in matching_fields
            else (0, None)
        )
        if lossy_count:
            field = StructField(field.name, source_schema[field.name.lower()].dataType)
        elif (width := get_field_width(field)) is not None:
            field = StructField(
                field.name,
                field.dataType,
                metadata={"width": max(width, max_length or 0)},
            )
        fields.append(field)
    return StructType(
        [
            *fields,
            *(field for field in source_schema if field.name not in matching_fields),
        ]
    )


def _with_rejection_reasons(
    tables: Mapping[str, DataFrame], schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Add a rejection `reason` to each declared table. Location and month rejections cascade to their fact rows."""
    validated = {
        name: tables[name].withColumn(
            "reason", _schema_violation_reason(tables[name], schemas[name])
        )
        for name in schemas
    }
    for dimension, key in DIMENSION_KEYS.items():
        if FACT in validated and dimension in validated:
            rejected_keys = (
                validated[dimension]
                .dropna(subset=["reason"])
                .select(key, F.lit(dimension).alias("fallen"))
            )
            reason = F.coalesce(
                "reason",
                F.concat(F.lit("its row of "), "fallen", F.lit(" is rejected")),
            )
            joined = validated[FACT].join(
                broadcast_if_small(rejected_keys), key, "left"
            )
            validated[FACT] = joined.withColumn("reason", reason).drop("fallen")
    return {name: materialize(df) for name, df in validated.items()}


def load_declared_tables(
    tables: Mapping[str, DataFrame],
    definitions: Sequence[TableDefinition],
    warehouse: TableStore,
) -> None:
    """Create the defined tables and overwrite the three mart tables in a single transaction.

    Columns are matched by name, ignoring case. Declared names, order, types and widths are preserved, and
    invalid rows are quarantined rather than truncated. Mart tables without a usable dictionary sheet are recorded.
    """
    declared = {table.name: table for table in definitions}
    missing = [
        TableDefinition(WAREHOUSE, name, None, "no sheet describes it")
        for name in tables.keys() - declared
    ]
    schemas = {
        name: declared[name].schema
        for name in tables
        if name in declared and declared[name].schema
    }
    validated = _with_rejection_reasons(tables, schemas)
    accepted = {
        name: df.filter(F.col("reason").isNull()).drop("reason")
        for name, df in validated.items()
    }
    tables_to_check = {**tables, FACT: tables[FACT].limit(0), **accepted}
    check_star_keys(
        tables_to_check[FACT], tables_to_check[LOCATIONS], tables_to_check[MONTHS]
    )

    rejected_dfs = [create_literal_df(warehouse.spark, [], REJECTED_ROW_COLUMNS)]
    for name, df in validated.items():
        columns = tables[name].columns
        cells = F.map_from_arrays(
            F.lit(columns),
            F.array([F.col(column).cast("string") for column in columns]),
        )
        invalid_rows = df.dropna(subset=["reason"])
        rejected_dfs.append(
            invalid_rows.select(
                F.lit(name).alias("table_name"), cells.alias("cells"), "reason"
            )
        )
    typed_tables = {
        name: df.select([_cast_to_field(df, field) for field in schemas[name]])
        for name, df in accepted.items()
    }
    with warehouse.update() as transaction:
        transaction.drop([*tables, REJECTED_ROWS])
        declare_tables(transaction, [*definitions, *missing])
        transaction.append_all({**typed_tables, REJECTED_ROWS: union_all(rejected_dfs)})
        reset_delivery_markers(transaction)


def _materialize_mart(moves: DataFrame, extracts: Extracts) -> dict[str, DataFrame]:
    return {
        name: materialize(df)
        for name, df in build_star_tables(moves, extracts.yard_area).items()
    }


@scratch_scope()
def load_declared_warehouse(
    dictionary: DataFrame,
    extracts: Extracts,
    target: str,
    codes: BusinessCodes = DEFAULT_CODES,
) -> TableStore:
    """Build the star mart and load it into `<target>/warehouse`, enforcing the data dictionary's schemas."""
    definitions = [
        table
        for table in build_table_definitions(dictionary)
        if table.workbook == WAREHOUSE
    ]
    warehouse = get_workbook_store(dictionary.sparkSession, target, WAREHOUSE)
    load_declared_tables(
        _materialize_mart(build_counted_moves(extracts, codes), extracts),
        definitions,
        warehouse,
    )
    return warehouse


@scratch_scope()
def workbooks_to_star_mart(
    dictionary: DataFrame,
    source: str,
    target: str,
    codes: BusinessCodes = DEFAULT_CODES,
) -> TableStore:
    """Ingest the workbooks under `source`, load the mart into the declared tables, and return `<target>/warehouse`.

    As in staging, the declared schemas are widened to fit the data, so no mart rows are rejected.
    """
    definitions = build_table_definitions(dictionary)
    staging = ingest_definitions(dictionary.sparkSession, definitions, source, target)
    extracts = read_staged_extracts(staging.snapshot())
    moves = build_counted_moves(extracts, codes)
    store_moves(moves, staging)
    tables = _materialize_mart(moves, extracts)
    declared = {
        table.name: table for table in definitions if table.workbook == WAREHOUSE
    }
    for name, df in tables.items():
        schema = declared[name].schema if name in declared else None
        declared[name] = TableDefinition(
            WAREHOUSE, name, widen_schema(df, schema or StructType()), None
        )
    warehouse = get_workbook_store(staging.spark, target, WAREHOUSE)
    load_declared_tables(tables, list(declared.values()), warehouse)
    return warehouse


def build_warehouse_report(snapshot: Snapshot) -> DataFrame:
    """Extend `build_ingest_report` with rejected row counts and a `total` per numeric column, except the surrogate key."""
    totals = [
        create_literal_df(
            snapshot.spark, [], "table_name string, column_name string, total bigint"
        )
    ]
    for table, schema in data_schemas(snapshot).items():
        numeric_columns = [
            field.name for field in schema if isinstance(field.dataType, NumericType)
        ]
        if sum_columns := [
            name
            for name in numeric_columns
            if name.lower() != DIMENSION_KEYS[LOCATIONS]
        ]:
            sums = F.map_from_arrays(
                F.lit(sum_columns),
                F.array([F.sum(named(name)).cast("long") for name in sum_columns]),
            )
            output_columns = F.lit(table).alias("table_name"), F.explode("sums").alias(
                "column_name", "total"
            )
            totals.append(
                snapshot.read(table).agg(sums.alias("sums")).select(*output_columns)
            )
    rejected_counts = (
        snapshot.read(REJECTED_ROWS)
        .groupBy("table_name")
        .agg(F.count("*").alias("rejected_rows"))
    )
    report = build_ingest_report(snapshot)
    return (
        report.join(rejected_counts, "table_name", "left")
        .join(union_all(totals), ["table_name", "column_name"], "left")
        .fillna({"rejected_rows": 0})
        .select(*report.columns[:-2], "rejected_rows", *report.columns[-2:], "total")
    )
