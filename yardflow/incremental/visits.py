"""Upserts into the current visits table, and SCD Type 2 version history of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.entities.visits import latest_rows
from yardflow.incremental.keyed import KEYS_PER_PARTITION, merge_by_key
from yardflow.operators.ordered import collapse_runs
from yardflow.operators.skew import plan_time_buckets
from yardflow.sources.store import TableStore

CURRENT_VISITS_TABLE = "item_current"
REJECTED_VISITS_TABLE = "rejected/item_current"


def upsert_visits(
    delivery_df: DataFrame,
    delivery_id: str,
    store: TableStore,
    keys_per_partition: int = KEYS_PER_PARTITION,
) -> None:
    """Upsert item rows into the current visits table, rewriting only the affected partitions.

    An existing row is replaced only by a higher-ranked one, so the upsert is idempotent and independent
    of delivery order. Rows with a null key go to the rejected rows table, once per `delivery_id`.
    """
    delivery_marker = f"{CURRENT_VISITS_TABLE}:{delivery_id}"
    with store.update() as txn:
        merge_by_key(
            txn,
            CURRENT_VISITS_TABLE,
            delivery_df.dropna(subset=["item_key"]),
            latest_rows,
            keys_per_partition,
        )
        if not txn.has_applied(delivery_marker):
            txn.append(
                REJECTED_VISITS_TABLE, delivery_df.filter(F.col("item_key").isNull())
            )
            txn.mark_applied(delivery_marker)


def build_version_history(item_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per visit version, valid from its `upd_ts` until the next version.

    Consecutive rows with identical values collapse into one version; reverting to earlier values starts a new one.
    Rows with the same key and timestamp are deduplicated by keeping the one with the greatest values.
    """
    values_struct = F.struct(
        [column for column in item_df.columns if column not in ("item_key", "upd_ts")]
    )
    deduplicated_df = (
        item_df.dropna(subset=["item_key", "upd_ts"])
        .groupBy("item_key", "upd_ts")
        .agg(F.max(values_struct).alias("values"))
    )
    versions_df = collapse_runs(
        deduplicated_df,
        "item_key",
        ["upd_ts"],
        "values",
        plan_time_buckets(item_df, "item_key", "upd_ts"),
    )
    return versions_df.select(
        "item_key",
        "values.*",
        F.col("run_no").cast("int").alias("version_no"),
        F.col("upd_ts").alias("valid_from"),
        F.col("run_end").alias("valid_to"),
        F.col("run_end").isNull().alias("is_current"),
    )
