"""Streaming gate throughput and yard workload counts, by event time.

Each batch's new rows are counted per window and added to the stored counts, regardless of the window's age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardflow.entities.history import get_positions, get_yard_map
from yardflow.functions.clock import month_number_of
from yardflow.functions.text import code, matches_codes
from yardflow.operators.relational import sum_measures
from yardflow.operators.skew import broadcast_if_small
from yardflow.schemas import DEFAULT_CODES, DELIVERY, RECEIPT, BusinessCodes
from yardflow.sources.scratch import materialize
from yardflow.sources.store import Transaction
from yardflow.streaming.runner import StreamTarget, deduplicate_stream

GATE_THROUGHPUT = "gate_throughput"
AREA_WORKLOAD = "area_workload"


def _merge_window_counts(
    txn: Transaction, table_name: str, counts: DataFrame, measures: Sequence[str]
) -> None:
    counts_by_start = counts.select(
        F.col("window.start").alias("window_start"), *counts.drop("window").columns
    )
    txn.merge(
        table_name,
        materialize(counts_by_start),
        month_number_of("window_start"),
        lambda df: sum_measures(df, measures),
    )


def stream_gate_throughput(
    orders: DataFrame, target: StreamTarget, codes: BusinessCodes = DEFAULT_CODES
) -> StreamingQuery:
    """Count deduplicated completed gate orders (total and full-container) per clock hour, gate and direction."""

    def process_batch(new_orders: DataFrame, txn: Transaction) -> None:
        gate_and_direction = [
            code(name).alias(name) for name in ("receival_place", "r_d")
        ]
        counts = new_orders.groupBy(
            F.window("upd_ts", "1 hour"), *gate_and_direction
        ).agg(
            F.count("*").alias("order_count"),
            F.count_if(matches_codes({"fel": codes.load})).alias("full_count"),
        )
        _merge_window_counts(
            txn, GATE_THROUGHPUT, counts, ["order_count", "full_count"]
        )

    completed = orders.filter(
        matches_codes({"hist_flg": codes.status}) & code("r_d").isin(RECEIPT, DELIVERY)
    )
    return target.maintain(
        GATE_THROUGHPUT,
        deduplicate_stream(completed.dropna(subset=["upd_ts"])),
        process_batch,
    )


def stream_area_workload(
    history: DataFrame, yard_area: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Count lifts per yard area over 24-hour windows that slide every six hours."""
    areas = broadcast_if_small(
        get_yard_map(yard_area).select("stack", "area").dropna().distinct()
    )

    def process_batch(new_lifts: DataFrame, txn: Transaction) -> None:
        windows = new_lifts.join(areas, "stack").groupBy(
            F.window("exec_ts", "24 hours", "6 hours"), "area"
        )
        _merge_window_counts(
            txn, AREA_WORKLOAD, windows.agg(F.count("*").alias("lifts")), ["lifts"]
        )

    return target.maintain(
        AREA_WORKLOAD,
        deduplicate_stream(get_positions(history).dropna()),
        process_batch,
    )
