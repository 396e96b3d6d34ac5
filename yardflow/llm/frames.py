"""DataFrame helpers for seeded sampling, holdout folds, top words and cumulative offsets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardflow.operators.relational import create_literal_df
from yardflow.sources.scratch import materialize

HASH_RANGE = 1 << 62


def seeded_hash(key: str, seed: int) -> Column:
    """Return a pseudorandom hash in [0, `HASH_RANGE`) that depends only on the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 2)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def seeded_sample(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Sample about `sample_size` rows, or all rows if there are fewer, using a hash filter on `key` applied at the scan."""
    row_count = df.count()
    return (
        df
        if row_count <= sample_size
        else df.filter(seeded_hash(key, seed) < HASH_RANGE * sample_size // row_count)
    )


def collect_sample(sample: DataFrame, key: str, max_rows: int) -> pa.Table:
    """Collect at most `max_rows` rows of a sample in a pseudorandom order that is independent of partitioning."""
    return sample.orderBy(F.hash(key), *sample.columns).limit(max_rows).toArrow()


def collect_top_words(word_counts: DataFrame, top_k: int) -> pa.Table:
    """Collect the `top_k` rows by `uses` from a materialized table (word, uses, ...), breaking ties by ascending word.

    A power-of-two histogram first gives a lower bound on qualifying counts, so tasks emit only viable candidates.
    """
    histogram = (
        word_counts.groupBy(F.length(F.bin("uses")))
        .agg(F.min("uses"), F.count("*"))
        .collect()
    )
    min_uses, total_words = 0, 0
    for _, min_uses, num_words in sorted(histogram, reverse=True):
        if (total_words := total_words + num_words) >= top_k:
            break
    return (
        word_counts.filter(F.col("uses") >= min_uses)
        .orderBy(F.desc("uses"), "word")
        .limit(top_k)
        .toArrow()
    )


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> DataFrame:
    """Add `offset`, the cumulative `size` of all preceding rows when sorted by `order_by`.

    Rows are range-partitioned, and only one total per partition is collected to the driver. Spark
    evaluates `df` twice to find the range boundaries, so it should be cheap to compute.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(sorted(partitioned.groupBy("_range").agg(F.sum(size)).collect()))
    start_offsets = create_literal_df(
        df.sparkSession,
        zip(totals, accumulate([0, *totals.values()])),
        "_range int, _start long",
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("_start") + F.sum(size).over(running_window) - size
    return (
        partitioned.join(F.broadcast(start_offsets), "_range")
        .withColumn("offset", offset)
        .drop("_range", "_start")
    )
