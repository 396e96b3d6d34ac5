"""Range partitioning by visit key. Keys are sequential, so visits from the same period fall into few ranges."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.operators.skew import broadcast_if_small
from yardflow.sources.scratch import materialize, scratch_scope
from yardflow.sources.store import Transaction, get_affected_partitions

# Sized so that each range of keys up to nine digits has its own partition. Larger keys wrap around.
KEYS_PER_PARTITION = 2**14
NUM_KEY_PARTITIONS = 2**16

# Filtering on more ranges than this costs more than it saves, so the closest ranges are merged.
MAX_FILTER_RANGES = 32


def key_partition(keys_per_partition: int = KEYS_PER_PARTITION) -> Column:
    """Map a row's `item_key` to one of a fixed number of partitions."""
    return F.pmod(
        F.floor(F.col("item_key") / keys_per_partition), F.lit(NUM_KEY_PARTITIONS)
    )


def build_key_range_filter(df: DataFrame) -> Column:
    """Build a range predicate covering every `item_key` in `df`, which lets Parquet skip row groups."""
    # Also group by bit length, since a large outlier key can wrap into the same partition as normal keys.
    key_groups = df.dropna(subset=["item_key"]).groupBy(
        key_partition(), F.length(F.bin("item_key"))
    )
    key_ranges = key_groups.agg(
        F.min("item_key").alias("low"), F.max("item_key").alias("high")
    ).collect()
    if not key_ranges:
        return F.lit(False)
    lower_bounds, upper_bounds = (
        sorted(key_range[bound] for key_range in key_ranges)
        for bound in ("low", "high")
    )
    gaps = sorted(
        (high - low, high, low)
        for high, low in zip(upper_bounds, lower_bounds[1:], strict=False)
        if high < low
    )
    widest_gaps = sorted(gap[1:] for gap in gaps[: MAX_FILTER_RANGES - 1])
    bounds = [
        lower_bounds[0],
        *(bound for gap in widest_gaps for bound in gap),
        upper_bounds[-1],
    ]
    return reduce(
        operator.or_, map(F.col("item_key").between, bounds[::2], bounds[1::2])
    )


@scratch_scope()
def merge_by_key(
    txn: Transaction,
    table: str,
    changes_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    keys_per_partition: int = KEYS_PER_PARTITION,
    reduced: bool = False,
) -> None:
    """Upsert changes by applying `combine` to the existing and incoming rows of each changed key.

    Only partitions containing changed keys are rewritten; their other rows are copied unchanged. `combine`
    must accept its own output. A table stored with a different `keys_per_partition` is repartitioned.
    Changes are pre-aggregated unless `reduced` is set, meaning they are cheap to read and have few rows per key.
    """
    partition_expr = key_partition(keys_per_partition)
    layout_prefix = f"{table}/keys per part/"
    if table not in txn or not txn.has_applied(f"{layout_prefix}{keys_per_partition}"):
        txn.replace(
            table,
            combine(
                txn.read(table).unionByName(changes_df) if table in txn else changes_df
            ),
            partition_expr,
        )
        txn.forget_applied(layout_prefix)
        txn.mark_applied(f"{layout_prefix}{keys_per_partition}")
        return
    changes_df = changes_df if reduced else materialize(combine(changes_df))
    partitions = get_affected_partitions(changes_df, partition_expr)
    changed_keys_df = broadcast_if_small(changes_df.select("item_key"))
    existing_df = txn.read(table, partitions)
    merged_df = combine(
        existing_df.join(changed_keys_df, "item_key", "left_semi").unionByName(
            changes_df
        )
    )
    txn.replace_parts(
        table,
        existing_df.join(changed_keys_df, "item_key", "left_anti").unionByName(
            merged_df
        ),
        partition_expr,
        partitions,
    )
