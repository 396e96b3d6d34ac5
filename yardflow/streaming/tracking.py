"""Following each container live: its current position, and its bursts of handling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardflow.entities.history import get_positions
from yardflow.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    interval_literal,
    time_bucket,
)
from yardflow.incremental.keyed import KEYS_PER_PARTITION, merge_by_key
from yardflow.operators.ordered import max_before, with_running_aggregates
from yardflow.operators.skew import BucketSpec, find_hot_keys, plan_time_buckets
from yardflow.sources.scratch import materialize
from yardflow.sources.store import Transaction
from yardflow.streaming.runner import StreamTarget

CURRENT_POSITION = "current_position"
HANDLING_SESSIONS = "handling_sessions"
SESSION_GAP = 30 * SECONDS_PER_MINUTE

# State table of lifts already counted in sessions, and the time span of each of its partitions.
COUNTED_LIFTS = "state/session_lifts"
LIFT_PARTITION_SECONDS = 30 * SECONDS_PER_DAY


def _get_latest_positions(positions: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("last_ts", F.col("stack").isNull().alias("has_left"), "stack")
    )
    return positions.groupBy("item_key").agg(
        latest["stack"].alias("stack"),
        latest["last_ts"].alias("last_ts"),
        F.min("first_ts").alias("first_ts"),
    )


def stream_current_position(
    history: DataFrame, target: StreamTarget, keys_per_part: int = KEYS_PER_PARTITION
) -> StreamingQuery:
    """Upsert each container's latest position. A late-arriving row never overwrites a newer one.

    On a timestamp tie, a null stack (the container has left the stacks) takes precedence.
    No state is needed beyond the target table.
    """

    def process_batch(positions: DataFrame, txn: Transaction) -> None:
        merge_by_key(
            txn, CURRENT_POSITION, positions, _get_latest_positions, keys_per_part
        )

    event_ts = F.col("exec_ts")
    positions = get_positions(history).select(
        "item_key", "stack", event_ts.alias("last_ts"), event_ts.alias("first_ts")
    )
    return target.maintain(CURRENT_POSITION, positions, process_batch)


def _preaggregate_lifts(new_lifts: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate lifts per container and `gap`-second bucket, since these always share a session."""
    return (
        new_lifts.groupBy("item_key", time_bucket("exec_ts", gap).alias("slot"))
        .agg(
            F.min("exec_ts").alias("session_start"),
            F.max("exec_ts").alias("session_end"),
            F.count("*").alias("lifts"),
            F.collect_set("stack").alias("stack_codes"),
        )
        .drop("slot")
    )


def _to_initial_sessions(new_lifts: DataFrame, gap: int) -> DataFrame:
    """Convert lifts to single-lift sessions, pre-aggregating only hot keys, where the shuffle is worth the cost."""
    single_lift_sessions = new_lifts.select(
        "item_key",
        F.col("exec_ts").alias("session_start"),
        F.col("exec_ts").alias("session_end"),
        F.lit(1).cast("long").alias("lifts"),
        F.array("stack").alias("stack_codes"),
    )
    hot_keys = find_hot_keys(new_lifts, "item_key")
    if not hot_keys:
        return single_lift_sessions
    return single_lift_sessions.filter(~hot_keys.matches()).unionByName(
        materialize(_preaggregate_lifts(new_lifts.filter(hot_keys.matches()), gap))
    )


def _merge_sessions_by_bucket(
    sessions: DataFrame, gap: int, buckets: BucketSpec | None
) -> DataFrame:
    key_cols = ["item_key"]
    order_cols = ["session_start", "session_end"]
    with_prev_end = with_running_aggregates(
        sessions, key_cols, order_cols, buckets, reach=max_before(F.col("session_end"))
    )
    is_new_session = F.col("reach").isNull() | (
        F.col("session_start") > F.col("reach") + interval_literal(gap)
    )
    flagged = with_prev_end.withColumn("continues", ~is_new_session).drop("reach")
    # On a timestamp tie, the row that starts the session must also sort first in the second pass.
    new_session_start = F.when(~F.col("continues"), F.col("session_start"))
    flagged = materialize(flagged) if buckets else flagged
    order_cols = [*order_cols, "continues"]
    return (
        with_running_aggregates(
            flagged, key_cols, order_cols, buckets, opened=max_before(new_session_start)
        )
        .groupBy("item_key", F.coalesce(new_session_start, "opened").alias("session"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("lifts").alias("lifts"),
            F.array_sort(
                F.array_distinct(F.flatten(F.collect_set("stack_codes")))
            ).alias("stack_codes"),
        )
        .drop("session")
    )


def _merge_sessions(sessions: DataFrame, gap: int) -> DataFrame:
    """Merge each container's sessions that are at most `gap` seconds apart.

    Regular keys need one shuffle. Hot keys are processed in parallel time buckets, which takes three shuffles.
    """
    buckets = plan_time_buckets(sessions, "item_key", "session_start")
    if buckets is None:
        return _merge_sessions_by_bucket(sessions, gap, None)
    regular = sessions.filter(~buckets.split)
    skewed = sessions.filter(buckets.split)
    return _merge_sessions_by_bucket(regular, gap, None).unionByName(
        _merge_sessions_by_bucket(skewed, gap, buckets)
    )


def stream_handling_sessions(
    history: DataFrame,
    target: StreamTarget,
    gap: int = SESSION_GAP,
    keys_per_part: int = KEYS_PER_PARTITION,
) -> StreamingQuery:
    """Sessionize each container's lifts with an inactivity gap of at most `gap` seconds.

    Spark's session windows emit a session only after the watermark closes it. Merging new lifts into
    the stored sessions instead keeps open sessions visible and lets a late lift bridge two sessions.
    Lifts are stored alongside the sessions, and each batch is deduplicated against the matching time partitions.
    """

    def process_batch(lifts: DataFrame, txn: Transaction) -> None:
        new_sessions = _to_initial_sessions(
            txn.append_unseen(
                COUNTED_LIFTS, lifts, time_bucket("exec_ts", LIFT_PARTITION_SECONDS)
            ),
            gap,
        )
        merge_by_key(
            txn,
            HANDLING_SESSIONS,
            new_sessions,
            partial(_merge_sessions, gap=gap),
            keys_per_part,
            reduced=True,
        )

    return target.maintain(
        HANDLING_SESSIONS, get_positions(history).dropna(), process_batch
    )


def count_session_stacks(sessions: DataFrame) -> DataFrame:
    """Replace each stored session's `stack_codes` array with a `stacks` count."""
    return sessions.withColumn("stacks", F.size("stack_codes").cast("long")).drop(
        "stack_codes"
    )
