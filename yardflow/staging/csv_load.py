"""Load delivered CSV files into staging, each atomically and exactly once.

A log records the outcome of every file. Rejected files can be retried with different settings, and
entire delivery folders can be withdrawn. Every load is a numbered partition of each table, so a
rollback rewrites only the affected loads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardflow.functions.text import all_of, folder_name
from yardflow.operators.integrity import width_violation_reason
from yardflow.operators.skew import broadcast_if_small
from yardflow.schemas import REQUIRED_COLUMNS, STAGING_COLUMNS, get_staging_schema
from yardflow.session import run_concurrently
from yardflow.sources.csv import read_csv_sections
from yardflow.sources.files import list_files
from yardflow.sources.scratch import materialize, scratch_scope
from yardflow.sources.store import Snapshot, TableStore, Transaction
from yardflow.sources.typed_csv import CellFormat
from yardflow.staging.cleaning import has_low_key, has_required_columns, staged_rows
from yardflow.staging.csv_extracts import FIELDS, filter_extract_files, parse_extracts

FILE_LOG = "log/files"
WITHDRAWN_FOLDERS = "log/withdrawn_folders"
FILES_PER_COMMIT = 100_000

# A file's status is one of the following, or 'withdrawn'.
ACCEPTED_STATUSES = ("loaded", "recovered")
REJECTED_STATUSES = ("unreadable", "too_wide")

DROPPED_COUNT_COLUMNS = ("dropped_null", "dropped_low_key", "dropped_repeat")
LOG_SCHEMAS = {
    FILE_LOG: "file_path string, table_name string, status string, reason string, rows_read bigint, "
    + "".join(f"{name} bigint, " for name in DROPPED_COUNT_COLUMNS)
    + "load_no int",
    WITHDRAWN_FOLDERS: "folder string",
}


@dataclass(frozen=True)
class LoadSettings:
    """Load options: cell format, minimum `item_key` to keep, and approximate number of files per commit."""

    cells: CellFormat = CellFormat()
    min_key: int | None = None
    files_per_commit: int = FILES_PER_COMMIT


DEFAULT_SETTINGS = LoadSettings()


def create_staging_tables(staging: TableStore) -> None:
    """Create the log tables and the seven staging tables (with a `file_path` column) if they don't exist."""
    schemas = {
        table: get_staging_schema(table).add("file_path", "string")
        for table in STAGING_COLUMNS
    }
    schemas |= {
        log_table: StructType.fromDDL(ddl) for log_table, ddl in LOG_SCHEMAS.items()
    }
    if missing_tables := schemas.keys() - staging.snapshot().schemas().keys():
        with staging.update() as txn:
            for table in missing_tables:
                txn.create(table, schemas[table])


def _classify_record(min_key: int | None) -> Column:
    """Return 'kept' or the reason a record is dropped. Null for the placeholder row of a file without records."""
    is_complete = all_of(
        (F.col("table_name") != table) | has_required_columns(table)
        for table in REQUIRED_COLUMNS
    )
    record_status = (
        F.when(~is_complete, "dropped_null")
        .when(has_low_key("item", min_key), "dropped_low_key")
        .otherwise("kept")
    )
    return F.when(F.col("is_record"), record_status)


def _summarize_file_outcomes(records_df: DataFrame, accepted_status: str) -> DataFrame:
    record_status = F.col("fate")
    occurrences = F.col("count")
    is_readable = F.col("unreadable").isNull()
    count_exprs = {
        "rows_read": F.when(record_status.isNotNull(), occurrences),
        "dropped_null": F.when(record_status == "dropped_null", occurrences),
        "dropped_low_key": F.when(record_status == "dropped_low_key", occurrences),
        "dropped_repeat": F.when(record_status == "kept", occurrences - 1),
    }
    file_status = (
        F.when(~is_readable, "unreadable")
        .when(F.col("too_wide").isNotNull(), "too_wide")
        .otherwise(accepted_status)
    )
    return (
        records_df.groupBy("file_path", "table_name")
        .agg(
            F.min("problem").alias("unreadable"),
            F.min(
                F.when(record_status == "kept", width_violation_reason(FIELDS))
            ).alias("too_wide"),
            *(
                F.sum(expr.otherwise(0)).alias(name)
                for name, expr in count_exprs.items()
            ),
        )
        .select(
            "file_path",
            "table_name",
            file_status.alias("status"),
            F.coalesce("unreadable", "too_wide").alias("reason"),
            *(F.when(is_readable, F.col(name)).alias(name) for name in count_exprs),
        )
    )


def _read_file_batch(
    source: str, files_df: DataFrame, settings: LoadSettings, accepted_status: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the rows of accepted files, keyed by table, and the outcome of every file."""
    parsed_df = parse_extracts(read_csv_sections(files_df, source), settings.cells)
    deduplicated_df = (
        parsed_df.groupBy(parsed_df.columns)
        .count()
        .withColumn("fate", _classify_record(settings.min_key))
    )
    records_df = materialize(deduplicated_df.drop("extras"), partition_by="table_name")
    outcomes_df = materialize(_summarize_file_outcomes(records_df, accepted_status))
    rejected_df = broadcast_if_small(
        outcomes_df.filter(F.col("status").isin(*REJECTED_STATUSES))
    )
    accepted_df = records_df.filter(F.col("fate") == "kept").join(
        rejected_df, "file_path", "left_anti"
    )
    tables = {
        table: accepted_df.filter(F.col("table_name") == table).select(
            *columns, "file_path"
        )
        for table, columns in STAGING_COLUMNS.items()
    }
    return tables, outcomes_df


def _split_into_batches(
    files_df: DataFrame, file_count: int, settings: LoadSettings
) -> Iterator[DataFrame]:
    """Split files into batches by folder hash, so each folder stays in one batch."""
    num_batches = -(-file_count // settings.files_per_commit)
    return (
        files_df.filter(
            F.pmod(F.hash(folder_name("file_path")), num_batches) == batch_index
        )
        for batch_index in range(num_batches)
    )


def _join_on_folder(df: DataFrame, folders: DataFrame, how: str) -> DataFrame:
    return df.join(folders, folder_name("file_path") == F.col("folder"), how)


@scratch_scope()
def load_new_files(
    source: str,
    files_df: DataFrame,
    staging: TableStore,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> int:
    """Load the extracts in `files_df` that are neither logged nor withdrawn, and return their count.

    Each batch of files is committed separately, so an interrupted backfill keeps its progress.
    Files that are already in the log are not read again.
    """
    snapshot = staging.snapshot()
    unlogged_df = filter_extract_files(files_df).join(
        snapshot.read(FILE_LOG), "file_path", "left_anti"
    )
    pending_df = materialize(
        _join_on_folder(unlogged_df, snapshot.read(WITHDRAWN_FOLDERS), "left_anti")
    )
    file_count = pending_df.count()
    for batch_df in _split_into_batches(pending_df, file_count, settings):
        with scratch_scope(), staging.update() as txn:
            tables, outcomes_df = _read_file_batch(source, batch_df, settings, "loaded")
            load_no = txn.manifest["version"]
            txn.append_all(
                {**tables, FILE_LOG: outcomes_df.withColumn("load_no", F.lit(load_no))},
                load_no,
            )
    return file_count


@scratch_scope()
def load_csv_folder(
    source: str, staging: TableStore, settings: LoadSettings = DEFAULT_SETTINGS
) -> int:
    """Read, clean, validate and append every new extract file under `source`.

    A file is rejected, and the reason logged, if it is unreadable or if a row that would be kept
    exceeds a column width limit. Safe to rerun after an interruption or when new files arrive.
    """
    create_staging_tables(staging)
    return load_new_files(source, list_files(staging.spark, source), staging, settings)


def _upsert_file_log(update: Transaction, entries_df: DataFrame) -> None:
    """Upsert entries into the file log, keyed on `file_path`."""
    unchanged_df = update.read(FILE_LOG).join(entries_df, "file_path", "left_anti")
    update.replace(FILE_LOG, unchanged_df.unionByName(entries_df))


@scratch_scope()
def retry_refused_files(
    source: str, staging: TableStore, settings: LoadSettings = DEFAULT_SETTINGS
) -> int:
    """Retry only the rejected files, after correction or with different settings, and return the number recovered.

    A file that is rejected again has its reason updated. If no outcome changes, nothing is written.
    """
    rejected_df = staging.read(FILE_LOG).filter(
        F.col("status").isin(*REJECTED_STATUSES)
    )
    recovered_count = 0
    files_df = materialize(
        list_files(staging.spark, source).join(rejected_df, "file_path", "left_semi")
    )
    for batch_df in _split_into_batches(files_df, files_df.count(), settings):
        with scratch_scope():
            tables, outcomes_df = _read_file_batch(
                source, batch_df, settings, "recovered"
            )
            if outcomes_df.join(
                rejected_df, ["file_path", "status", "reason"], "left_anti"
            ).isEmpty():
                continue
            with staging.update() as txn:
                txn.append_all(tables, txn.manifest["version"])
                _upsert_file_log(
                    txn,
                    outcomes_df.withColumn("load_no", F.lit(txn.manifest["version"])),
                )
            recovered_count += outcomes_df.filter(
                F.col("status") == "recovered"
            ).count()
    return recovered_count


def _roll_back_folders(
    update: Transaction, folders: DataFrame, load: tuple[str, int]
) -> None:
    table, load_no = load
    update.replace_parts(
        table,
        _join_on_folder(update.read(table, [load_no]), folders, "left_anti"),
        load_no,
        [load_no],
    )


@scratch_scope()
def withdraw_folders(folders: DataFrame, staging: TableStore) -> None:
    """Delete the rows of each delivery `folder` from staging and exclude the folder from future loads.

    No source files are read, and identical rows from other folders are retained. The rows, file log and
    list of withdrawn folders are updated atomically. Withdrawing a folder again is a no-op.
    """
    create_staging_tables(staging)
    new_folders_df = materialize(
        folders.select("folder").dropna().subtract(staging.read(WITHDRAWN_FOLDERS))
    )
    if new_folders_df.isEmpty():
        return
    with staging.update() as txn:
        folder_lookup_df = broadcast_if_small(new_folders_df)
        entries_df = _join_on_folder(txn.read(FILE_LOG), folder_lookup_df, "left_semi")
        affected_loads = (
            entries_df.filter(F.col("status").isin(*ACCEPTED_STATUSES))
            .select("table_name", "load_no")
            .distinct()
            .collect()
        )
        run_concurrently(
            staging.spark,
            partial(_roll_back_folders, txn, folder_lookup_df),
            affected_loads,
        )
        _upsert_file_log(txn, entries_df.withColumn("status", F.lit("withdrawn")))
        txn.append(WITHDRAWN_FOLDERS, new_folders_df)


def _read_log_with_row_counts(staging: Snapshot) -> DataFrame:
    row_counts_df = (
        staged_rows(staging).groupBy("file_path").agg(F.count("*").alias("rows_stored"))
    )
    return (
        staging.read(FILE_LOG)
        .drop("reason", "load_no")
        .join(row_counts_df, "file_path", "left")
        .fillna({"rows_stored": 0})
    )


def build_load_report(staging: Snapshot) -> DataFrame:
    """Report each logged file's status, number of rows read and actual row count in staging."""
    return _read_log_with_row_counts(staging).drop(*DROPPED_COUNT_COLUMNS)


def reconcile_row_counts(staging: Snapshot) -> DataFrame:
    """Report rows read, dropped (by reason) and stored per file. Read and dropped counts are null unless accepted."""
    count_exprs = {
        name: F.when(F.col("status").isin(*ACCEPTED_STATUSES), F.col(name))
        for name in ("rows_read", *DROPPED_COUNT_COLUMNS)
    }
    return _read_log_with_row_counts(staging).withColumns(count_exprs)
