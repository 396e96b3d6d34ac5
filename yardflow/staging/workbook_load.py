"""Load delivered workbooks into the typed staging tables defined by a data dictionary.

Each workbook is read once. The cells of its declared columns are stored as raw text, so that a
table can be rebuilt from them when a later delivery adds another declared column.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from yardflow.functions.text import clean_text, column_name, file_name, folder_name
from yardflow.operators.profile import profile_tables
from yardflow.operators.relational import union_all
from yardflow.schemas import get_field_width
from yardflow.sources.files import list_files, read_files, with_contents
from yardflow.sources.scratch import materialize, scratch_scope
from yardflow.sources.store import Snapshot, TableStore, Transaction
from yardflow.sources.workbooks import (
    decode_workbooks,
    explode_sheet_rows,
    get_unreadable_workbooks,
)
from yardflow.staging.conform import conform_rows
from yardflow.staging.dictionary import (
    STAGING,
    TableDefinition,
    create_tables,
    declare_tables,
    extract_dictionary,
    list_columns,
    list_staging_sheet_names,
    build_table_definitions,
    get_workbook_store,
)
from yardflow.staging.quarantine import REJECTED_FILES, REJECTED_ROWS, data_schemas

WORKBOOK_SUFFIX = ".xlsx"
REJECTED_ROW_SCHEMA = "table_name string, file_path string, row_no int, cells map<string,string>, reason string"

# Ingest state: the file routes of processed folders, their raw cells, and their column statistics.
FOLDER_LOG = "log/folders"
CELL_LOG = "log/cells"
COLUMN_LOG = "log/columns"
RULES_FINGERPRINT_PREFIX = "ingest rules/"

# The fields a table retains, keyed by position among its declared columns.
RetainedFields = dict[int, StructField]


def read_workbooks(source: str, log_store: TableStore) -> DataFrame:
    """Read every sheet of every file under `source` as text cells. Record unreadable files in `log_store`."""
    blocks = materialize(
        decode_workbooks(read_files(log_store.spark, source).drop("length")).drop(
            "header"
        )
    )
    with log_store.update() as txn:
        txn.replace(REJECTED_FILES, get_unreadable_workbooks(blocks))
    return explode_sheet_rows(blocks)


def route_files(files: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Select the source file for each table in every folder, and count the candidates.

    A file is a candidate if its name contains the table's name followed by `.xlsx`. The path that sorts
    last is selected, so a re-export supersedes the original. `file_path` is null if there is no candidate.
    """
    is_candidate = F.contains(
        file_name("file_path"), F.concat("table_name", F.lit(WORKBOOK_SUFFIX))
    )
    return (
        files.select(
            "file_path",
            F.explode(F.lit(list(table_names)).cast("array<string>")).alias(
                "table_name"
            ),
        )
        .groupBy(folder_name("file_path").alias("folder"), "table_name")
        .agg(
            F.max(F.when(is_candidate, F.col("file_path"))).alias("chosen"),
            F.count_if(is_candidate).alias("matches"),
        )
        .withColumnRenamed("chosen", "file_path")
    )


def _decode_first_sheets(routed_files: DataFrame) -> DataFrame:
    """Decode the first sheet of each (table_name, file_path, content) row into blocks, setting `problem` on failure."""
    blocks = decode_workbooks(
        routed_files.select("table_name", "file_path", "content"), first_sheet_only=True
    )
    return blocks.withColumn(
        "header", F.transform("header", lambda heading: column_name(heading))
    )


def reconcile_columns(files: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compare each selected workbook's header with the dictionary, marking columns as kept, missing or undeclared."""
    declared_columns = (
        extract_dictionary(dictionary.filter(F.col("workbook") == STAGING))
        .groupBy("table_name")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("ordinal", "column_name", "source_type"))
            ).alias("declared")
        )
    )
    routes = materialize(route_files(files, list_staging_sheet_names(dictionary)))
    headers = _decode_first_sheets(files.join(routes, "file_path")).filter(
        F.col("problem").isNull()
    )
    declared_names = F.coalesce("declared.column_name", F.array())
    name = F.col("column_name")
    ordinal = F.nullifzero(
        F.array_position(F.array_intersect(declared_names, "header"), name)
    ).cast("int")
    status = (
        F.when(ordinal.isNotNull(), "kept")
        .when(F.array_contains(declared_names, name), "missing")
        .otherwise("undeclared")
    )
    return (
        headers.select(
            "table_name", "file_path", F.array_compact("header").alias("header")
        )
        .distinct()
        .join(declared_columns, "table_name", "left")
        .withColumn("column_name", F.explode(F.array_union(declared_names, "header")))
        .select(
            "table_name",
            "file_path",
            "column_name",
            status.alias("status"),
            ordinal.alias("ordinal"),
            F.get(
                "declared.source_type",
                F.array_position(declared_names, name).cast("int") - 1,
            ).alias("source_type"),
        )
    )


def _align_cells_to_schema(
    sheets: DataFrame, tables: Sequence[TableDefinition]
) -> DataFrame:
    """Return every sheet row, including the header, with `cells` reordered to match its table's declared columns."""
    table_names = F.lit([table.name for table in tables]).cast("array<string>")
    column_names = F.lit([table.schema.names for table in tables]).cast(
        "array<array<string>>"
    )
    table_no = F.array_position(table_names, F.col("table_name")).cast("int") - 1
    declared_names = F.get(column_names, F.col("table_no"))
    return (
        sheets.withColumn("table_no", table_no)
        .withColumn(
            "positions",
            F.transform(
                declared_names,
                lambda name: F.array_position("header", name).cast("int"),
            ),
        )
        .select(
            "table_no",
            "table_name",
            "file_path",
            "problem",
            "positions",
            F.inline_outer("rows"),
        )
        .withColumn(
            "cells",
            F.transform("positions", lambda position: F.get("cells", position - 1)),
        )
        .drop("positions")
    )


def _compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute header presence and maximum value length for each declared column of tables with a readable file."""
    is_header = F.col("row_no") == 1
    return (
        df.filter(F.col("problem").isNull())
        .select("table_no", "row_no", F.posexplode("cells").alias("position", "cell"))
        .groupBy("table_no", "position")
        .agg(
            F.bool_or(is_header & F.isnotnull("cell")).alias("is_present"),
            F.max(F.when(~is_header, F.length(clean_text("cell")))).alias("longest"),
        )
    )


def _resolve_delivered_fields(
    snapshot: Snapshot, tables: Sequence[TableDefinition]
) -> dict[int, RetainedFields]:
    """Return each table's declared fields that have appeared in a header so far, widened to fit their values.

    Only tables with a readable file are included. Collects one row per declared column to the driver.
    """
    fields_by_table: dict[int, RetainedFields] = {}
    if COLUMN_LOG not in snapshot:
        return fields_by_table
    stats = (
        snapshot.read(COLUMN_LOG)
        .groupBy("table_no", "position")
        .agg(F.max("is_present"), F.max("longest"))
    )
    for table_no, position, is_present, max_length in sorted(stats.collect()):
        field = tables[table_no].schema[position]
        fields = fields_by_table.setdefault(table_no, {})
        if is_present:
            width = get_field_width(field)
            metadata = {} if width is None else {"width": max(width, max_length or 0)}
            fields[position] = StructField(
                field.name, field.dataType, metadata=metadata
            )
    return fields_by_table


def _conform_to_schema(
    df: DataFrame,
    table: TableDefinition,
    fields: RetainedFields,
    keep_missing_dates: bool,
) -> DataFrame:
    """Cast one table's rows to its schema. Rejected rows keep their file path, row number and raw cells by name."""
    cells = {f"cell_{position}": F.get("cells", position) for position in fields}
    data_rows = df.filter(F.col("row_no") > 1).withColumns(cells)
    conformed = conform_rows(
        data_rows, StructType(list(fields.values())), list(cells), keep_missing_dates
    )
    raw_cells = F.when(
        F.col("reason").isNotNull(),
        F.map_from_arrays(F.lit(table.schema.names), "cells"),
    )
    return conformed.select(
        "table_no",
        "table_name",
        "file_path",
        "row_no",
        raw_cells.alias("cells"),
        "reason",
        "typed",
    )


def _split_accepted_and_rejected(
    conformed: Mapping[int, DataFrame], tables: Sequence[TableDefinition]
) -> dict[str, DataFrame]:
    """Materialize all conformed tables in one job, and return the accepted rows per table plus all rejected rows."""
    if not conformed:
        return {}
    combined = union_all(
        df.withColumnRenamed("typed", f"typed_{table_no}")
        for table_no, df in conformed.items()
    )
    combined = materialize(combined, partition_by="table_no")
    accepted = combined.filter(F.col("reason").isNull())
    return {
        **{
            tables[table_no]
            .name: accepted.filter(F.col("table_no") == table_no)
            .select(f"typed_{table_no}.*")
            for table_no in conformed
        },
        REJECTED_ROWS: combined.dropna(subset=["reason"]).select(
            StructType.fromDDL(REJECTED_ROW_SCHEMA).names
        ),
    }


def _append_cells(
    txn: Transaction,
    cells: DataFrame,
    definitions: Sequence[TableDefinition],
    keep_missing_dates: bool,
) -> None:
    """Log new cells and append their rows to the tables. A table that gains a column is rebuilt from the cell log."""
    tables = [table for table in definitions if not table.refusal]
    version = txn.manifest["version"]
    previous_fields = _resolve_delivered_fields(txn, tables)
    txn.append(CELL_LOG, cells.sortWithinPartitions("table_no"), version)
    cells = txn.read(CELL_LOG, [version])
    txn.append(COLUMN_LOG, _compute_column_stats(cells))

    resolved_definitions = {table.name: table for table in definitions}
    conformed = {}
    rebuilt_tables = []
    for table_no, fields in _resolve_delivered_fields(txn, tables).items():
        table, schema = tables[table_no], StructType(list(fields.values()))
        if not fields:
            resolved_definitions[table.name] = replace(
                table, schema=None, refusal="no file has a declared column"
            )
            txn.drop([table.name])
            continue
        same_columns = fields.keys() == previous_fields.get(table_no, {}).keys()
        if previous_fields.get(table_no) and not same_columns:
            rebuilt_tables.append(table.name)
        resolved_definitions[table.name] = replace(table, schema=schema)
        txn.create(table.name, schema, keep_rows=same_columns)
        table_df = (cells if same_columns else txn.read(CELL_LOG)).filter(
            F.col("table_no") == table_no
        )
        conformed[table_no] = _conform_to_schema(
            table_df, table, fields, keep_missing_dates
        )
    if rebuilt_tables:
        txn.replace(
            REJECTED_ROWS,
            txn.read(REJECTED_ROWS).filter(~F.col("table_name").isin(rebuilt_tables)),
        )
    declare_tables(txn, resolved_definitions.values())
    txn.append_all(
        {
            **_split_accepted_and_rejected(conformed, tables),
            REJECTED_FILES: get_unreadable_workbooks(cells),
        }
    )


def _compute_rules_fingerprint(
    definitions: Sequence[TableDefinition], keep_missing_dates: bool
) -> str:
    rules = [
        keep_missing_dates,
        *((table.name, table.refusal or table.schema.json()) for table in definitions),
    ]
    return RULES_FINGERPRINT_PREFIX + hashlib.sha256(repr(rules).encode()).hexdigest()


@scratch_scope()
def load_workbooks(
    source: str,
    definitions: Sequence[TableDefinition],
    staging: TableStore,
    keep_missing_dates: bool = False,
) -> None:
    """Load workbooks from the unprocessed folders under `source` in a single transaction.

    A table retains the declared columns found in at least one of its files, and stays empty if it has
    no file. Unreadable files and rows with an invalid timestamp or number are quarantined. The result does
    not depend on how folders are split across runs. Changing the definitions or options triggers a full reload.
    """
    fingerprint = _compute_rules_fingerprint(definitions, keep_missing_dates)
    snapshot = staging.snapshot()
    is_incremental = snapshot.has_applied(fingerprint)
    files = list_files(staging.spark, source)
    if is_incremental:
        processed_folders = snapshot.read(FOLDER_LOG).select("folder")
        files = files.join(
            processed_folders, folder_name("file_path") == F.col("folder"), "left_anti"
        )
    routes = materialize(
        route_files(files, [table.name for table in definitions if not table.refusal])
    )
    if is_incremental and routes.isEmpty():
        return
    sheets = _decode_first_sheets(
        with_contents(files.join(routes, "file_path"), source)
    )
    with staging.update() as txn:
        if not is_incremental:
            txn.drop(
                [
                    *(table.name for table in definitions),
                    FOLDER_LOG,
                    CELL_LOG,
                    COLUMN_LOG,
                    REJECTED_FILES,
                ]
            )
            txn.create(REJECTED_ROWS, StructType.fromDDL(REJECTED_ROW_SCHEMA))
            txn.forget_applied(RULES_FINGERPRINT_PREFIX)
            txn.mark_applied(fingerprint)
        cells = _align_cells_to_schema(
            sheets, [table for table in definitions if not table.refusal]
        )
        _append_cells(txn, cells, definitions, keep_missing_dates)
        txn.append(FOLDER_LOG, routes)


def ingest_definitions(
    spark: SparkSession,
    definitions: list[TableDefinition],
    source: str,
    target: str,
    keep_missing_dates: bool = False,
) -> TableStore:
    """Load the new folders under `source` into `<target>/staging`, and create the other tables in sibling stores."""
    create_tables(
        spark, [table for table in definitions if table.workbook != STAGING], target
    )
    staging = get_workbook_store(spark, target, STAGING)
    load_workbooks(
        source,
        [table for table in definitions if table.workbook == STAGING],
        staging,
        keep_missing_dates,
    )
    return staging


def ingest_by_dictionary(
    dictionary: DataFrame, source: str, target: str, keep_missing_dates: bool = False
) -> TableStore:
    """Run `ingest_definitions` with schemas derived from `dictionary` at runtime, and return the staging store."""
    definitions = build_table_definitions(dictionary)
    return ingest_definitions(
        dictionary.sparkSession, definitions, source, target, keep_missing_dates
    )


def build_ingest_report(snapshot: Snapshot) -> DataFrame:
    """Report each stored column's type and width, along with its row, non-null and distinct counts."""
    profile = profile_tables(
        snapshot.spark, {name: snapshot.read(name) for name in data_schemas(snapshot)}
    )
    return (
        list_columns(snapshot.spark, {STAGING: snapshot})
        .join(profile, ["table_name", "column_name"])
        .select(
            "table_name",
            "column_name",
            "ordinal",
            "column_type",
            "width",
            F.col("row_count").alias("table_rows"),
            (F.col("row_count") - F.col("null_count")).alias("filled"),
            F.col("distinct_count").alias("distinct_values"),
        )
    )


def build_growth_report(first: Snapshot, latest: Snapshot) -> DataFrame:
    """Extend `build_ingest_report(latest)` with the widths and row counts in `first`, and the count of new files."""
    join_keys = ["table_name", "column_name"]
    baseline = (
        build_ingest_report(first)
        .select(*join_keys, "width", "table_rows")
        .toDF(*join_keys, "first_width", "first_rows")
    )
    new_routes = latest.read(FOLDER_LOG).join(
        first.read(FOLDER_LOG), "folder", "left_anti"
    )
    new_file_counts = new_routes.groupBy("table_name").agg(
        F.count("file_path").alias("new_files")
    )
    report = (
        build_ingest_report(latest)
        .join(baseline, join_keys, "left")
        .join(new_file_counts, "table_name", "left")
    )
    return report.fillna({"new_files": 0})
