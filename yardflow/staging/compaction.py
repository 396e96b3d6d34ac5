"""Compact the small loads of the CSV staging tables into fewer, larger loads.

Every load, including every streaming micro-batch, adds a directory to each table, and reads slow down as
these accumulate. Withdrawals rely on the file log to find the load containing each file's rows, so its
load numbers are remapped in the same update that rewrites the rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.operators.relational import create_literal_df, union_tables
from yardflow.schemas import STAGING_COLUMNS
from yardflow.session import run_concurrently
from yardflow.sources.store import Snapshot, TableStore
from yardflow.staging.csv_load import ACCEPTED_STATUSES, DROPPED_COUNT_COLUMNS, FILE_LOG

# A withdrawal rewrites entire loads, so this also caps the cost of withdrawing one small delivery.
ROWS_PER_LOAD = 200_000_000
ROWS_PER_FILE = 5_000_000


def _count_rows_by_load(log_df: DataFrame) -> dict[int, Counter]:
    """Return row counts by load and table. The collected result has no more entries than the store's manifest."""
    retained_rows = F.col("rows_read") - sum(map(F.col, DROPPED_COUNT_COLUMNS))
    stored_rows = F.sum(
        F.when(F.col("status").isin(*ACCEPTED_STATUSES), retained_rows).otherwise(0)
    )
    counts_by_load = defaultdict(Counter)
    for load_no, table, row_count in (
        log_df.groupBy("load_no", "table_name").agg(stored_rows).collect()
    ):
        counts_by_load[load_no][table] = row_count
    return counts_by_load


def find_compaction_groups(
    load_sizes: Mapping[int, int], limit: int
) -> list[list[int]]:
    """Return groups of two or more consecutive loads whose combined row count is at most `limit`."""
    groups, group_rows = [[]], 0
    for load_no, row_count in sorted(load_sizes.items()):
        if group_rows + row_count > limit:
            groups.append([])
            group_rows = 0
        groups[-1].append(load_no)
        group_rows += row_count
    return [group for group in groups if len(group) > 1]


def compact_loads(staging: TableStore, rows_per_load: int = ROWS_PER_LOAD) -> None:
    """Compact consecutive loads, up to `rows_per_load` rows across all tables, without shuffling their rows.

    Row data and file statuses are preserved, and loads that are already large are not rewritten. An
    interrupted compaction commits no changes, and nothing is written if there is nothing to compact.
    """
    log_df = staging.read(FILE_LOG)
    counts_by_load = _count_rows_by_load(log_df)
    groups = find_compaction_groups(
        {
            load_no: table_counts.total()
            for load_no, table_counts in counts_by_load.items()
        },
        rows_per_load,
    )
    if not groups:
        return
    load_mapping = [(load_no, group[-1]) for group in groups for load_no in group]
    joined_df = log_df.join(
        create_literal_df(staging.spark, load_mapping, "load_no int, merged_into int"),
        "load_no",
        "left",
    )
    updated_log_df = joined_df.withColumn(
        "load_no", F.coalesce("merged_into", "load_no")
    ).select(log_df.columns)
    with staging.update() as update:

        def compact_group(job: tuple[str, list[int]]) -> None:
            table, group = job
            num_files = (
                1
                + sum(counts_by_load[load_no][table] for load_no in group)
                // ROWS_PER_FILE
            )
            update.replace_parts(
                table, update.read(table, group).coalesce(num_files), group[-1], group
            )

        run_concurrently(staging.spark, compact_group, product(STAGING_COLUMNS, groups))
        update.replace(FILE_LOG, updated_log_df.hint("rebalance"))


def build_compaction_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Report each table's load and row counts in two staging snapshots, and whether its checksums match."""

    def compute_table_stats(snapshot: Snapshot, label: str) -> DataFrame:
        checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
        return union_tables(
            {
                table: snapshot.read(table).agg(
                    F.lit(len(snapshot.folders(table))).alias(f"loads_{label}"),
                    F.count("*").alias(f"rows_{label}"),
                    checksum.alias(label),
                )
                for table in STAGING_COLUMNS
            }
        )

    comparison_df = compute_table_stats(before, "before").join(
        compute_table_stats(after, "after"), "table_name"
    )
    return comparison_df.withColumn(
        "same_rows", F.col("before").eqNullSafe(F.col("after"))
    ).drop("before", "after")
