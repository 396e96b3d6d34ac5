"""Lifts, stack transfers and stack stays derived from the position history.

Unidentified lifts are recorded against a placeholder visit, so the table is heavily skewed toward one key.
All per-key, time-ordered operations here split hot keys into time buckets. Callers that have
already detected the history's hot keys can pass them as `hot_keys` to avoid a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.functions.text import code, normalize_code_or_null, strip_text
from yardflow.operators.ordered import (
    collapse_runs,
    join_asof_forward,
    max_before,
    with_running_aggregates,
)
from yardflow.operators.skew import HotKeys, plan_time_buckets


def get_yard_map(yard_area_df: DataFrame) -> DataFrame:
    """Return the distinct (area, stack, region) rows of the yard map, with normalized codes."""
    return yard_area_df.select(
        [code(column).alias(column) for column in ("area", "stack", "region")]
    ).distinct()


def get_positions(history_df: DataFrame) -> DataFrame:
    """Return history rows with a non-null key and timestamp. A null `stack` means the container is not in a stack."""
    return history_df.dropna(subset=["item_key", "exec_ts"]).select(
        "item_key", "exec_ts", normalize_code_or_null("stack").alias("stack")
    )


def get_lifts(history_df: DataFrame) -> DataFrame:
    """Return the distinct (item_key, exec_ts, stack) events in which a container was placed in a stack."""
    return get_positions(history_df).dropna(subset=["stack"]).distinct()


def get_lifts_with_origin(
    history_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return each lift with `from_ts` and `from_stack` taken from the previous lift for the same key."""
    order_by = ["exec_ts", "stack"]
    time_buckets = plan_time_buckets(history_df, "item_key", "exec_ts", hot_keys)
    lagged_df = with_running_aggregates(
        get_lifts(history_df),
        ["item_key"],
        order_by,
        time_buckets,
        previous=max_before(F.struct(*order_by)),
    )
    return lagged_df.select(
        "item_key",
        *order_by,
        F.col("previous.exec_ts").alias("from_ts"),
        F.col("previous.stack").alias("from_stack"),
    )


def get_transfers(history_df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Return the lifts that moved a container from one stack to another."""
    return (
        get_lifts_with_origin(history_df, hot_keys)
        .filter(F.col("from_stack") != F.col("stack"))
        .withColumnsRenamed({"exec_ts": "to_ts", "stack": "to_stack"})
    )


def stack_stays(history_df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Return the intervals each container spent in a single stack, numbered per key.

    A stay ends at the next row with a different or null stack; `to_ts` is null for an ongoing stay.
    Rows with a null stack sort last among rows with the same timestamp.
    """
    positions_df = (
        get_positions(history_df)
        .distinct()
        .withColumn("leaves", F.col("stack").isNull())
    )
    time_buckets = plan_time_buckets(history_df, "item_key", "exec_ts", hot_keys)
    return collapse_runs(
        positions_df, "item_key", ["exec_ts", "leaves", "stack"], "stack", time_buckets
    ).select(
        "item_key",
        F.col("run_no").alias("stay_no"),
        "stack",
        F.col("exec_ts").alias("from_ts"),
        F.col("run_end").alias("to_ts"),
        F.col("run_rows").alias("lifts"),
    )


def with_next_stack(events_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add `stack` and `stack_ts` from the first placement of each event's `item_key` after its `exec_ts`."""
    placements_df = history_df.dropna(subset=["stack"]).select(
        "item_key", "exec_ts", strip_text("stack").alias("stack")
    )
    timeline_df = history_df.select("item_key", "exec_ts").union(
        events_df.select("item_key", "exec_ts")
    )
    time_buckets = plan_time_buckets(timeline_df, "item_key", "exec_ts")
    return join_asof_forward(
        events_df, placements_df, "item_key", "exec_ts", "stack", time_buckets
    ).select(
        *events_df.columns, "found.stack", F.col("found.exec_ts").alias("stack_ts")
    )
