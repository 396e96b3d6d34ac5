"""The star mart: gate moves per stack, location and month dimensions, and a long-format fact table.

Codes are trimmed and compared case-sensitively. Nothing is deduplicated: a visit has one move for
every combination of its item rows, cargo tags, gate orders and history rows. This fan-out is
tracked as a row weight, `copies`, and is exploded only when individual moves are needed.
"""

from __future__ import annotations

from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.entities.history import with_next_stack
from yardflow.entities.visits import get_cargo_count_inputs
from yardflow.functions.clock import month_key_of, seconds_between, year_and_month
from yardflow.functions.text import matches_codes, strip_text
from yardflow.operators.dimensions import assign_surrogate_keys, month_calendar
from yardflow.operators.relational import (
    sum_measures,
    count_per_key,
    join_null_safe,
    flag_rows,
)
from yardflow.operators.skew import (
    HotKeys,
    broadcast_if_small,
    find_hot_keys,
    repeat_rows,
    salted_join,
)
from yardflow.schemas import DEFAULT_CODES, DELIVERY, RECEIPT, BusinessCodes
from yardflow.sources.extracts import Extracts
from yardflow.sources.scratch import materialize

# The cargo class tag for each cargo list, and the default for visits in none of them.
CARGO_TAGS = {"item_reefer": "R", "item_dangerous": "D", "item_oog": "O"}
GENERAL_TAG = "G"

LOCATION_COLUMNS = ("stack", "area", "region")
MOVE_COLUMNS = (
    "item_key",
    "item_no",
    "length",
    "area",
    "stack",
    "r_d",
    "duration",
    "exec_ts",
    "item_type",
)
MOVE_ATTRIBUTES = ("r_d", "length", "item_type")
FACT_MEASURES = ("quantity", "sum_duration")


class Grain(Enum):
    """The time grain of the fact table."""

    MONTH = "month"
    TIMESTAMP = "timestamp"


class GateEvents(NamedTuple):
    """Gate events before stack assignment, weighted by `copies`, and their hot keys."""

    rows: DataFrame
    heavy: HotKeys


def filter_qualifying_items(item: DataFrame, codes: BusinessCodes) -> DataFrame:
    """Filter to the item rows in scope for the mart: by default, completed truck arrivals of full containers."""
    required_codes = {
        "site_id": codes.site,
        "arr_by": codes.transport,
        "hist_flg": codes.status,
        "fel": codes.load,
    }
    return item.filter(matches_codes(required_codes, strip_text)).select(
        "item_key", "item_no", "length", "arr_ts", "dep_ts"
    )


def select_gate_orders(orders: DataFrame) -> DataFrame:
    """Select (item_key, r_d, area) for every receipt and delivery order, regardless of status."""
    stripped = orders.select(
        "item_key", strip_text("r_d").alias("r_d"), strip_text("area").alias("area")
    )
    return stripped.filter(F.col("r_d").isin(RECEIPT, DELIVERY))


def _event_time() -> Column:
    return F.when(F.col("r_d") == RECEIPT, F.col("arr_ts")).otherwise(F.col("dep_ts"))


def _count_cargo_tags(visits: DataFrame, extracts: Extracts) -> DataFrame:
    """Count the `tags` that apply to each item row, per item key and cargo class."""
    counts = count_per_key(
        "item_key",
        flag_rows(visits, "item_key", "item_rows"),
        *get_cargo_count_inputs(extracts),
    )
    tag_counts = {
        tag: F.col("item_rows") * F.col(table) for table, tag in CARGO_TAGS.items()
    }
    tag_counts[GENERAL_TAG] = (F.greatest(*CARGO_TAGS) == 0).cast("long")
    tag_structs = F.array(
        [
            F.struct(F.lit(tag).alias("item_type"), count.alias("tags"))
            for tag, count in tag_counts.items()
        ]
    )
    return (
        counts.filter(F.col("item_rows") > 0)
        .select("item_key", F.inline(tag_structs))
        .filter(F.col("tags") > 0)
    )


def classify_cargo(
    extracts: Extracts, codes: BusinessCodes = DEFAULT_CODES
) -> DataFrame:
    """Return each qualifying item row once per cargo tag, or once as general cargo if it has none.

    A cargo list row yields one tag per qualifying row with its key, so duplicate item rows fan out quadratically.
    """
    visits = filter_qualifying_items(extracts.item, codes)
    hot_keys = find_hot_keys(extracts.item, "item_key")
    classified = salted_join(
        visits, _count_cargo_tags(visits, extracts), ["item_key"], hot_keys, "left"
    )
    return repeat_rows(classified.fillna({"item_type": GENERAL_TAG, "tags": 1}), "tags")


def build_gate_events(
    extracts: Extracts, codes: BusinessCodes = DEFAULT_CODES
) -> GateEvents:
    """Join classified visits to their gate orders. Event time is arrival for receipts and departure for deliveries."""
    visits = filter_qualifying_items(extracts.item, codes)
    orders = (
        select_gate_orders(extracts.pregate_transact)
        .groupBy("item_key", "r_d", "area")
        .count()
    )
    hot_keys = find_hot_keys(extracts.item, "item_key")
    events = salted_join(
        visits,
        orders.join(_count_cargo_tags(visits, extracts), "item_key"),
        ["item_key"],
        hot_keys,
    ).select(
        "item_key",
        "item_no",
        "length",
        "area",
        "r_d",
        "item_type",
        seconds_between("arr_ts", "dep_ts").alias("duration"),
        _event_time().alias("exec_ts"),
        (F.col("count") * F.col("tags")).alias("copies"),
    )
    return GateEvents(events, hot_keys)


def _count_rows_per_stack(history: DataFrame) -> DataFrame:
    return history.groupBy("item_key", strip_text("stack").alias("stack")).agg(
        F.count("*").alias("history_rows")
    )


def _fan_out_events(events: GateEvents, stack_counts: DataFrame) -> DataFrame:
    moves = salted_join(events.rows, stack_counts, ["item_key"], events.heavy)
    return moves.withColumn("copies", F.col("copies") * F.col("history_rows")).drop(
        "history_rows"
    )


def moves_at_every_stack(events: GateEvents, history: DataFrame) -> DataFrame:
    """Join each event to the stack of every history row with its key, returning moves weighted by `copies`."""
    return _fan_out_events(events, _count_rows_per_stack(history)).select(
        *MOVE_COLUMNS, "copies"
    )


def moves_at_next_stack(events: GateEvents, history: DataFrame) -> DataFrame:
    """Assign each event to its container's next stack, if any, returning moves weighted by `copies`."""
    distinct_events = materialize(sum_measures(events.rows, ["copies"]))
    return with_next_stack(distinct_events, history).select(*MOVE_COLUMNS, "copies")


def star_moves(extracts: Extracts, codes: BusinessCodes = DEFAULT_CODES) -> DataFrame:
    """Build receipt and delivery events with cargo class, stack and dwell seconds, one per history row."""
    return repeat_rows(
        moves_at_every_stack(
            build_gate_events(extracts, codes), extracts.item_location
        ),
        "copies",
    )


def get_move_months(
    extracts: Extracts, codes: BusinessCodes = DEFAULT_CODES
) -> DataFrame:
    """Return the distinct (item_key, r_d, year, month) of moves with an event time, without building the moves."""
    months = (
        filter_qualifying_items(extracts.item, codes)
        .withColumn("r_d", F.explode(F.lit([RECEIPT, DELIVERY])))
        .select("item_key", "r_d", *year_and_month(_event_time()))
        .dropna()
        .distinct()
    )
    orders = select_gate_orders(extracts.pregate_transact).select(
        "item_key",
        (F.col("r_d") == RECEIPT).alias("receipts"),
        (F.col("r_d") == DELIVERY).alias("deliveries"),
    )
    counts = count_per_key(
        "item_key",
        orders,
        flag_rows(extracts.item_location, "item_key", "history_rows"),
    )
    order_count = F.when(F.col("r_d") == RECEIPT, F.col("receipts")).otherwise(
        F.col("deliveries")
    )
    return (
        months.join(counts, "item_key")
        .filter((order_count > 0) & (F.col("history_rows") > 0))
        .select(months.columns)
    )


def build_month_dimension(
    extracts: Extracts, codes: BusinessCodes = DEFAULT_CODES
) -> DataFrame:
    """Build the month dimension: all twelve months of each year with a move, even one with no matching location."""
    return month_calendar(get_move_months(extracts, codes))


def build_location_dimension(
    yard_area: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build the location dimension, assigning a `loc_id` to every mapped (stack, area, region) not in `existing`."""
    members = yard_area.select(
        [strip_text(name).alias(name) for name in LOCATION_COLUMNS]
    )
    return assign_surrogate_keys(members, "loc_id", existing)


def _aggregate_fact_rows(located_moves: DataFrame, grain: Grain) -> DataFrame:
    timestamp_cols = ["exec_ts"] if grain is Grain.TIMESTAMP else []
    return (
        located_moves.filter(F.col("exec_ts").isNotNull())
        .groupBy(
            *timestamp_cols,
            month_key_of("exec_ts").alias("date_id"),
            "loc_id",
            *MOVE_ATTRIBUTES,
        )
        .agg(
            F.sum("copies").alias("quantity"),
            F.sum(F.col("copies") * F.col("duration")).alias("sum_duration"),
        )
    )


def build_fact_from_moves(
    moves: DataFrame, locations: DataFrame, grain: Grain = Grain.MONTH
) -> DataFrame:
    """Aggregate weighted moves by time, location, direction, length and cargo class.

    Locations are looked up with a null-safe join on area and stack. Moves with no event time or no
    matching location are dropped, and an (area, stack) pair mapped to two regions counts in both.
    """
    return _aggregate_fact_rows(
        join_null_safe(moves, broadcast_if_small(locations), ["area", "stack"]), grain
    )


def build_star_fact(
    events: GateEvents,
    history: DataFrame,
    locations: DataFrame,
    grain: Grain = Grain.MONTH,
) -> DataFrame:
    """Build the fact table without generating moves that match no location.

    Equivalent to `build_fact_from_moves` over `moves_at_every_stack`. The measures are additive
    over `history`, so they can be computed incrementally, one history batch at a time.
    """
    location_lookup = broadcast_if_small(
        locations.withColumnRenamed("area", "mapped_area")
    )
    stack_counts = join_null_safe(
        _count_rows_per_stack(history), location_lookup, ["stack"]
    )
    return _aggregate_fact_rows(
        _fan_out_events(events, stack_counts).filter(
            F.col("area").eqNullSafe(F.col("mapped_area"))
        ),
        grain,
    )


def with_locations(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Join the location dimension to add stack, area and region columns after `loc_id`."""
    insert_idx = fact.columns.index("loc_id") + 1
    enriched = fact.join(broadcast_if_small(locations), "loc_id")
    return enriched.select(
        *fact.columns[:insert_idx], *LOCATION_COLUMNS, *fact.columns[insert_idx:]
    )
