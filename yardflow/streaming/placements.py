"""Match the stream of receipt orders with the stream of lifts.

A stream-stream outer join requires a watermark and produces every order-lift pair. Instead, both
streams append to one timeline table, and each micro-batch recomputes only the orders it can affect.
The timeline is the only state: it stores raw events, and those needed are deduplicated on read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardflow.entities.history import get_positions
from yardflow.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    interval_literal,
    time_bucket,
)
from yardflow.functions.text import code
from yardflow.operators.ordered import min_after, sum_before, with_running_aggregates
from yardflow.operators.relational import keep_max_per_key
from yardflow.operators.skew import join_lookup, plan_time_buckets
from yardflow.schemas import RECEIPT
from yardflow.sources.scratch import materialize
from yardflow.sources.store import Transaction, get_affected_partitions
from yardflow.streaming.runner import StreamTarget

ORDER_PLACEMENTS = "order_placements"
TIMELINE = "state/order_timeline"
PLACEMENT_WINDOW_SECONDS = 2 * SECONDS_PER_HOUR

# Tie-break order for equal timestamps, which makes both bounds of an order's window inclusive.
ORDER_OPENS, LIFT, ORDER_CLOSES = range(3)


def _assign_time_buckets(timeline: DataFrame) -> DataFrame:
    """Assign each order to its time bucket, and each lift to the two buckets whose orders it can match."""
    bucket = time_bucket("exec_ts", PLACEMENT_WINDOW_SECONDS)
    buckets = F.when(F.col("stack").isNull(), F.array(bucket)).otherwise(
        F.array(bucket - 1, bucket)
    )
    return timeline.withColumn("slot", F.explode(buckets))


def _placements(bucketed_events: DataFrame) -> DataFrame:
    """Compute each order's first lift and lift count (the running count at window end minus that at window start)."""
    exec_ts = F.col("exec_ts")
    is_lift = F.col("stack").isNotNull()
    event_types = F.when(is_lift, F.lit([LIFT])).otherwise(
        F.lit([ORDER_OPENS, ORDER_CLOSES])
    )
    event_ts = F.when(
        F.col("step") == ORDER_CLOSES,
        exec_ts + interval_literal(PLACEMENT_WINDOW_SECONDS),
    ).otherwise(exec_ts)
    events = materialize(
        bucketed_events.withColumn("step", F.explode(event_types)).withColumn(
            "moment", event_ts
        )
    )
    running_aggregates = with_running_aggregates(
        events,
        ["item_key", "slot"],
        ["moment", "step"],
        plan_time_buckets(events, "item_key", "moment"),
        seen=sum_before(is_lift.cast("int")),
        upcoming=min_after(
            F.when(
                is_lift,
                F.struct(
                    exec_ts.alias("first_lift_ts"), F.col("stack").alias("first_stack")
                ),
            )
        ),
    )
    lift_count = F.max("seen") - F.min(F.zeroifnull("seen"))
    return (
        running_aggregates.filter(~is_lift)
        .groupBy("item_key", "slot", exec_ts.alias("order_ts"))
        .agg(
            lift_count.alias("lifts"),
            F.when(lift_count > 0, F.min("upcoming")).alias("first"),
        )
        .select("item_key", "order_ts", "lifts", "first.*")
    )


def _get_affected_events(timeline: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the distinct orders with a new event in their time bucket or the next, plus the lifts in both buckets."""
    bucket = time_bucket("exec_ts", PLACEMENT_WINDOW_SECONDS)
    is_lift = F.col("stack").isNotNull()
    window_buckets = F.explode(F.array(F.col("own"), F.col("own") + 1))
    changed_buckets = new_events.select("item_key", bucket.alias("slot")).distinct()
    order_buckets = (
        timeline.filter(~is_lift).select("item_key", bucket.alias("own")).distinct()
    )
    required_buckets = (
        order_buckets.withColumn("slot", window_buckets)
        .join(changed_buckets, ["item_key", "slot"], "left_semi")
        .withColumn("slot", window_buckets)
        .groupBy("item_key", "slot")
        .agg(F.bool_or(F.col("slot") == F.col("own")).alias("is_due"))
    )
    events = join_lookup(
        timeline.withColumn("slot", bucket),
        materialize(required_buckets),
        ["item_key", "slot"],
    )
    return events.filter(is_lift | F.col("is_due")).select(timeline.columns).distinct()


def _upsert_placements(
    new_events: DataFrame, update: Transaction, part_seconds: int
) -> None:
    """Recompute and upsert affected orders. Lift counts never decrease, so the row with the higher count is kept."""
    update.append(TIMELINE, new_events, time_bucket("exec_ts", part_seconds))
    exec_ts = F.col("exec_ts")
    margin = interval_literal(2 * PLACEMENT_WINDOW_SECONDS)
    time_bounds = new_events.select(
        F.explode(F.array(exec_ts - margin, exec_ts + margin)).alias("time")
    )
    pruned_timeline = update.read(
        TIMELINE,
        get_affected_partitions(time_bounds, time_bucket("time", part_seconds)),
    )
    recomputed = _placements(
        _assign_time_buckets(_get_affected_events(pruned_timeline, new_events))
    )
    update.merge(
        ORDER_PLACEMENTS,
        materialize(recomputed),
        time_bucket("order_ts", part_seconds),
        lambda df: keep_max_per_key(df, ["item_key", "order_ts"], rank_first=["lifts"]),
    )


def stream_order_placements(
    orders: DataFrame,
    history: DataFrame,
    target: StreamTarget,
    days_per_partition: int = 30,
) -> StreamingQuery:
    """Maintain the count of lifts in the two hours after each receipt order (0 if there are none).

    A micro-batch reads only the timeline partitions near its own events, so use a small
    `days_per_partition` for a busy terminal. The value must not change for the lifetime of the store.
    """
    receipts = (
        orders.filter(code("r_d") == RECEIPT)
        .select("item_key", F.col("upd_ts").alias("exec_ts"))
        .dropna()
    )
    timeline = (
        get_positions(history).dropna().unionByName(receipts, allowMissingColumns=True)
    )
    return target.maintain(
        ORDER_PLACEMENTS,
        timeline,
        partial(_upsert_placements, part_seconds=days_per_partition * SECONDS_PER_DAY),
    )
