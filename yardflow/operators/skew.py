"""Mitigate data skew by distributing hot keys across tasks.

A placeholder visit or a home site can account for a third of a table. These helpers detect such
keys and split their rows across tasks. They affect only partitioning, never the rows in a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.functions.clock import SECONDS_PER_DAY, time_bucket

# Row count above which a key is hot, and the maximum number of hot keys to split (most frequent first).
HEAVY_ROWS = 2_000
MAX_HEAVY_KEYS = 2_000

# Expected number of sampled rows for a key at the hot-key threshold.
MIN_HOT_KEY_SAMPLE_ROWS = 100

# Approximate maximum and minimum rows per task, and the minimum number of splits for a hot key.
TASK_ROWS = 1_000_000
SMALL_TASK_ROWS = 20_000
MIN_SPLITS = 64

COPIES_PER_BLOCK = 10_000
MAX_BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of one column, with their estimated row counts."""

    key: str
    row_counts: dict[object, int]

    def __bool__(self) -> bool:
        return bool(self.row_counts)

    @property
    def most_rows(self) -> int:
        """The estimated row count of the most frequent key."""
        return max(self.row_counts.values(), default=0)

    def matches(self) -> Column:
        """Return a filter that matches the hot keys and supports predicate pushdown."""
        is_hot = F.col(self.key).isin(
            [value for value in self.row_counts if value is not None]
        )
        return is_hot | F.col(self.key).isNull() if None in self.row_counts else is_hot


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Return the most frequent keys, estimating row counts from a sample of the key column only.

    At most `MAX_HEAVY_KEYS` are collected. An omitted key has at most about `HEAVY_ROWS` rows
    or less than 1 / `MAX_HEAVY_KEYS` of the table, and is processed without splitting.
    """
    fraction = min(1.0, MIN_HOT_KEY_SAMPLE_ROWS / HEAVY_ROWS)
    estimate = F.round(F.count("*") / fraction).cast("long").alias("_rows")
    counts = (
        rows.select(key).sample(fraction=fraction, seed=0).groupBy(key).agg(estimate)
    )
    hot_key_counts = counts.filter(F.col("_rows") > HEAVY_ROWS).orderBy(F.desc("_rows"))
    return HotKeys(key, dict(hot_key_counts.limit(MAX_HEAVY_KEYS).collect()))


@dataclass(frozen=True)
class BucketSpec:
    """Range bucketing for ordered groups: `split` selects whole groups, and `index` increases with sort order."""

    split: Column
    index: Column


def _get_max_bucket_rows(rows: DataFrame, key: str, time: str, seconds: int) -> int:
    """Estimate the largest bucket's row count, discounting tied timestamps, which smaller buckets can't split."""
    splittable_rows = F.least(
        F.count(time), 2 * F.approx_count_distinct(time, 0.1)
    ).alias("partable")
    return (
        rows.groupBy(key, time_bucket(time, seconds))
        .agg(splittable_rows)
        .agg(F.max("partable"))
        .first()[0]
        or 0
    )


def plan_time_buckets(
    rows: DataFrame, key: str, time: str, hot_keys: HotKeys | None = None
) -> BucketSpec | None:
    """Plan time buckets for hot keys, starting at one day and narrowing until the largest bucket fits a task.

    The result applies to any DataFrame with the same two columns, so `rows` should be the raw table,
    which is cheaper to scan than a derived one. Returns None if no key needs splitting. Pass
    `hot_keys` to reuse existing key counts.
    """
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return None
    is_hot = hot_keys.matches()
    seconds = SECONDS_PER_DAY
    target_rows = min(TASK_ROWS, max(SMALL_TASK_ROWS, hot_keys.most_rows // MIN_SPLITS))
    while hot_keys.most_rows > 2 * target_rows and seconds > 1:
        max_bucket_rows = _get_max_bucket_rows(rows.filter(is_hot), key, time, seconds)
        if max_bucket_rows <= 2 * target_rows:
            break
        seconds = max(1, seconds * target_rows // max_bucket_rows)
    return BucketSpec(is_hot, time_bucket(time, seconds))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a lookup with few rows per key, salting `hot_keys` to distribute them across tasks.

    Only lookup rows for hot keys are replicated. The salt is derived from a row's values and input
    partition, so exact duplicates are also distributed and a retried task produces the same salts.
    `how` can be any join type that doesn't keep unmatched lookup rows.
    """
    if not hot_keys or (how == "inner" and hot_keys.row_counts.keys() == {None}):
        return rows.join(lookup, list(on), how)
    num_salts = max(MIN_SPLITS, hot_keys.most_rows // TASK_ROWS)
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *rows.columns), F.lit(num_salts)
    ).cast("int")
    max_salt = F.when(hot_keys.matches(), num_salts - 1).otherwise(0)
    salted = rows.withColumn("_salt", F.when(hot_keys.matches(), salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a narrow lookup table and broadcast it if it is small, to avoid shuffling the other side.

    Larger lookups fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table, broadcasting it if it is small and otherwise salting the hot keys of `rows`.

    Both sides can be read twice, so they should be materialized tables.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(on), how)
    rows, lookup = (df.withColumn("_key", F.xxhash64(*on)) for df in (rows, lookup))
    return salted_join(
        rows, lookup, [*on, "_key"], find_hot_keys(rows, "_key"), how
    ).drop("_key")


def spread(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions before work that is expensive relative to the input size.

    The explicit partition count prevents adaptive query execution from coalescing small partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the positive count in `count_col`, then drop that column.

    Jobs shuffle a count instead of duplicate rows and expand it at the end. Only rows with very large
    counts are shuffled here: they are split into blocks so that many tasks can expand them in parallel.
    """
    count = F.col(count_col)
    is_large = F.col(count_col) > COPIES_PER_BLOCK
    block_offsets = F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_BLOCK))
    blocks = rows.filter(is_large).withColumn("_done", F.explode(block_offsets))
    repartitioned = spread(blocks, blocks.columns).withColumn(
        count_col, F.least(count - F.col("_done"), F.lit(COPIES_PER_BLOCK))
    )
    combined = rows.filter(~is_large).unionByName(repartitioned.drop("_done"))
    return combined.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), count.cast("int")))
    ).drop(count_col, "_copy")
