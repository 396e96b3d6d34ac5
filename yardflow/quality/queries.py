"""Data quality reports for a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardflow.entities.visits import count_rows_per_visit
from yardflow.marts.wide import wide_moves
from yardflow.operators import integrity
from yardflow.operators.profile import profile_tables
from yardflow.operators.relational import union_tables
from yardflow.quality import audits
from yardflow.quality.extracts import (
    find_code_variants,
    find_orphaned_values,
    find_oversized_values,
    compute_recording_delays,
)
from yardflow.quality.sampling import sample_extracts
from yardflow.sources.extracts import read_extracts, read_table, read_staged_extracts
from yardflow.sources.store import TableStore


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values, widths and skew for every column of the seven extracts."""
    return profile_tables(spark, read_extracts(spark, data_dir).by_name())


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null visit keys in the item extract and the wide mart's moves."""
    extracts = read_extracts(spark, data_dir)
    tables = {"item": extracts.item, "wide_moves": wide_moves(extracts)}
    return union_tables(
        {
            name: integrity.find_primary_key_violations(df, "item_key")
            for name, df in tables.items()
        }
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visit keys, areas and stacks that are referenced in the extracts but missing from their parent tables."""
    return find_orphaned_values(read_extracts(spark, data_dir))


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that are too long or too large for the declared staging types."""
    return find_oversized_values(read_extracts(spark, data_dir))


def match_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the business code variants accepted by each mart's matching rule."""
    return find_code_variants(
        read_table(spark, data_dir, "item"),
        read_table(spark, data_dir, "pregate_transact"),
    )


def late_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lift recording delays by month."""
    return compute_recording_delays(read_table(spark, data_dir, "item_location"))


def location_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wide mart locations with a key collision or an oversized key or area."""
    return audits.find_location_key_conflicts(read_extracts(spark, data_dir))


def wide_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each visit is included in the wide mart, or why it is excluded."""
    return audits.find_wide_exclusion_reasons(read_extracts(spark, data_dir))


def star_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each visit's star mart fan-out from duplicate rows, cargo tags, gate orders and history rows."""
    return audits.compute_star_fanout(read_extracts(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly visit counts between the wide and star marts."""
    return audits.mart_reconciliation(read_extracts(spark, data_dir))


def sample_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a deterministic 5% sample of visits across all extracts, and count the stored rows per visit."""
    sample_store = TableStore.temporary(spark)
    sample_extracts(read_extracts(spark, data_dir), sample_store)
    return count_rows_per_visit(read_staged_extracts(sample_store.snapshot()))
