"""Count the distinct owners that overlap each interval, using a sweep line instead of a self-join.

An overlap self-join is quadratic in the number of concurrent intervals. Instead, the number of
intervals overlapping (start, end) is the difference of two running totals: those that start before
its end, minus those that end at or before its start. An owner with several overlapping intervals is
overcounted once for each gap between them that lies inside (start, end), so those gaps are subtracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.operators.ordered import min_after, sum_before, with_running_aggregates
from yardflow.operators.skew import plan_time_buckets
from yardflow.sources.scratch import materialize


def _sweep(intervals: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Scan each group's start and end events in time order, with end events first on ties.

    For each weight, compute the event's contribution to its interval's count: the negated total of
    ended intervals at a start event, and the total of started intervals at an end event. `rank` is
    the number of query intervals (those with `asks` set) started so far.
    """
    with_gaps = with_running_aggregates(
        intervals,
        ["owner", "group"],
        ["start"],
        plan_time_buckets(intervals, "owner", "start"),
        resumed=min_after(F.col("start")),
    )
    is_start = F.col("is_start")
    events = with_gaps.withColumn(
        "is_start", F.explode(F.lit([True, False]))
    ).withColumn("time", F.when(is_start, F.col("start")).otherwise(F.col("end")))
    running_totals = with_running_aggregates(
        events,
        ["group"],
        ["time", "is_start", "owner"],
        plan_time_buckets(
            intervals.select("group", F.col("start").alias("time")), "group", "time"
        ),
        rank=sum_before((is_start & F.col("asks")).cast("int")),
        **{
            f"_started_{name}": sum_before(F.when(is_start, F.col(name)))
            for name in weight_cols
        },
        **{
            f"_ended_{name}": sum_before(F.when(~is_start, F.col(name)))
            for name in weight_cols
        },
    )
    terms = {
        f"_term_{name}": F.when(
            is_start, -F.zeroifnull(f"_ended_{name}") - F.col(name)
        ).otherwise(F.col(f"_started_{name}"))
        for name in weight_cols
    }
    return (
        running_totals.filter(
            F.col("asks") | (~is_start & F.col("resumed").isNotNull())
        )
        .withColumns({**terms, "rank": F.zeroifnull("rank")})
        .select(*intervals.columns, "is_start", "resumed", "rank", *terms)
    )


def _tree_nodes(rank: Column, level_bits: Column, bit: int) -> Column:
    """Return the nodes of a binary tree over the ranks at which `rank` branches left (0) or right (1).

    Only levels within the bit length of `level_bits` are relevant. Each node ID encodes the node's
    level and the bits of the rank above that level.
    """
    levels = F.filter(
        F.sequence(F.lit(0), F.length(F.bin(level_bits)) - 1),
        lambda level: F.getbit(rank, level) == bit,
    )
    return F.explode(
        F.transform(
            levels,
            lambda level: F.call_function("shiftright", rank, level + 1) * 64 + level,
        )
    )


def _count_enclosed_gaps(
    queries: DataFrame, gaps: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Return the negated weight of the gaps strictly inside each query interval, as rows of partial sums.

    A gap starts after a query starts if and only if its rank is greater, in which case there is exactly
    one tree node where the query branches left and the gap right. Within a node, only the end times need
    comparing, which is another running total. Each row expands to a logarithmic number of nodes.
    """
    rank = F.col("rank")
    query_events = queries.select(
        "group",
        "owner",
        "start",
        F.col("end").alias("time"),
        _tree_nodes(rank, rank.bitwiseXOR(F.col("end_rank")), 0).alias("node"),
    ).withColumn("is_gap", F.lit(False))
    gap_events = gaps.select(
        "group",
        *weight_cols,
        F.col("resumed").alias("time"),
        _tree_nodes(rank, rank, 1).alias("node"),
    ).withColumn("is_gap", F.lit(True))
    node_events = materialize(
        query_events.unionByName(gap_events, allowMissingColumns=True).withColumn(
            "node_hash", F.xxhash64("group", "node")
        )
    )
    totals = with_running_aggregates(
        node_events,
        ["group", "node"],
        ["time", "is_gap"],
        plan_time_buckets(node_events, "node_hash", "time"),
        **{name: sum_before(-F.col(name)) for name in weight_cols},
    )
    return (
        totals.filter(~F.col("is_gap"))
        .dropna(subset=weight_cols)
        .select("group", "owner", "start", *weight_cols)
    )


def count_overlapping_owners(
    intervals: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """For each interval with `asks` set, sum each weight over the other owners that overlap it in its group.

    `intervals` must have non-null `group`, `owner`, `start`, `end` and `asks` columns, and integer
    `weight_cols` that are constant per owner. Intervals must have positive length and must not overlap
    within an owner. Intervals that only touch don't count as overlapping. The sums replace the weight columns.
    """
    other_cols = [name for name in intervals.columns if name not in weight_cols]
    events = materialize(_sweep(materialize(intervals), weight_cols))
    queries = (
        events.filter("asks")
        .groupBy(other_cols)
        .agg(
            F.min("rank").alias("rank"),
            F.max("rank").alias("end_rank"),
            *(F.sum(f"_term_{name}").alias(name) for name in weight_cols),
        )
    )
    gaps = events.filter(~F.col("is_start") & F.col("resumed").isNotNull())
    key_cols = ["group", "owner", "start"]
    return (
        queries.unionByName(
            _count_enclosed_gaps(queries, gaps, weight_cols), allowMissingColumns=True
        )
        .groupBy(key_cols)
        .agg(
            *(F.max(name).alias(name) for name in other_cols if name not in key_cols),
            *(F.sum(name).alias(name) for name in weight_cols),
        )
        .select(intervals.columns)
    )
