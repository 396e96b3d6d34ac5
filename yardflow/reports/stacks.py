"""Reports on yard stack utilization and container transfers between stacks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardflow.entities.history import (
    get_lifts,
    get_lifts_with_origin,
    stack_stays,
    get_transfers,
    with_next_stack,
    get_yard_map,
)
from yardflow.entities.visits import with_cargo_flags
from yardflow.functions.clock import (
    timestamp_literal,
    months_spanned,
    seconds_between,
    year_and_month,
)
from yardflow.functions.text import normalize_code_or_null, matches_codes
from yardflow.operators.graph import page_rank
from yardflow.operators.intervals import count_overlapping_owners
from yardflow.operators.ordered import max_before, with_running_aggregates
from yardflow.operators.relational import union_all
from yardflow.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    repeat_rows,
    salted_join,
    plan_time_buckets,
)
from yardflow.schemas import DEFAULT_CODES, PLACEHOLDER_KEY
from yardflow.sources.extracts import Extracts
from yardflow.sources.scratch import materialize


def busiest_stacks(
    history: DataFrame, yard_area: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top stacks by lift count per region and month. A stack in two regions is ranked in both."""
    monthly_lifts = (
        get_lifts(history)
        .groupBy(*year_and_month("exec_ts"), "stack")
        .agg(F.count("*").alias("lifts"), F.count_distinct("item_key").alias("visits"))
    )
    rank_window = Window.partitionBy("year", "month", "region").orderBy(
        F.desc("lifts"), "stack"
    )
    return (
        monthly_lifts.join(
            get_yard_map(yard_area).select("stack", "region").dropna().distinct(),
            "stack",
        )
        .select(
            "year",
            "month",
            "region",
            F.row_number().over(rank_window).alias("place"),
            "stack",
            "lifts",
            "visits",
        )
        .filter(F.col("place") <= top_n)
    )


def idle_stacks(history: DataFrame, yard_area: DataFrame) -> DataFrame:
    """Return the lift count and longest idle period for every stack in the yard map, including unused ones."""
    buckets = plan_time_buckets(
        history.withColumn("stack", normalize_code_or_null("stack")).dropna(
            subset=["stack"]
        ),
        "stack",
        "exec_ts",
    )
    lift_gaps = with_running_aggregates(
        get_lifts(history),
        ["stack"],
        ["exec_ts"],
        buckets,
        since=max_before(F.col("exec_ts")),
    )
    longest_gap_first = F.struct(F.col("since") - F.col("exec_ts"), "since", "exec_ts")
    usage = lift_gaps.groupBy("stack").agg(
        F.count("*").alias("lifts"),
        F.min("exec_ts").alias("first_ts"),
        F.max("exec_ts").alias("last_ts"),
        F.min(F.when(F.col("since") < F.col("exec_ts"), longest_gap_first)).alias(
            "idle"
        ),
    )
    mapped_stacks = (
        yard_area.select(normalize_code_or_null("stack").alias("stack"))
        .dropna()
        .distinct()
    )
    return mapped_stacks.join(usage, "stack", "left").select(
        "stack",
        F.zeroifnull("lifts").alias("lifts"),
        "first_ts",
        "last_ts",
        F.col("idle.since").alias("idle_from"),
        seconds_between("idle.since", "idle.exec_ts").alias("idle_seconds"),
    )


def stack_occupancy(
    visits: DataFrame,
    history: DataFrame,
    period_end: datetime,
    placeholder_key: int = PLACEHOLDER_KEY,
) -> DataFrame:
    """Compute the time-weighted average container count per stack and month, up to `period_end`.

    This measures occupancy, whereas lift counts measure activity. A stay with no end in the history
    ends at its visit's departure, falling back to `period_end`. Time from the latter (open stays) is
    also reported separately, since some of those containers left without a recorded departure.
    `placeholder_key` represents many untraceable containers, so its lifts only count toward
    `unidentified_lifts`.
    """
    cutoff_ts = timestamp_literal(period_end)
    is_placeholder = F.col("item_key") == placeholder_key
    hot_keys = find_hot_keys(history.filter(~is_placeholder), "item_key")
    stays = stack_stays(history.filter(~is_placeholder), hot_keys)
    known_end = F.coalesce("to_ts", "dep_ts")
    month_from, month_to = (
        F.add_months("month_start", offset).cast("timestamp_ntz") for offset in (0, 1)
    )
    monthly_stays = (
        salted_join(
            stays, visits.select("item_key", "dep_ts"), ["item_key"], hot_keys, "left"
        )
        .withColumns(
            {"is_open": known_end.isNull(), "to_ts": F.least(known_end, cutoff_ts)}
        )
        .filter(F.col("to_ts") > F.col("from_ts"))
        .withColumn("month_start", F.explode(months_spanned("from_ts", "to_ts")))
        .filter(F.col("to_ts") > month_from)
        .withColumn(
            "seconds",
            seconds_between(
                F.greatest("from_ts", month_from), F.least("to_ts", month_to)
            ),
        )
    )
    unidentified_lifts = get_lifts(
        history.filter(is_placeholder & (F.col("exec_ts") < cutoff_ts))
    )
    agg_exprs = {
        "stays": F.count("seconds"),
        "box_seconds": F.sum(F.zeroifnull("seconds")),
        "open_box_seconds": F.sum(
            F.when(F.col("is_open"), F.col("seconds")).otherwise(0)
        ),
        "unidentified_lifts": F.count_if(is_placeholder),
    }
    return (
        union_all(
            [
                monthly_stays,
                unidentified_lifts.withColumn(
                    "month_start", F.trunc(F.to_date("exec_ts"), "month")
                ),
            ]
        )
        .groupBy("stack", "month_start")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn(
            "mean_boxes",
            F.try_divide(
                "box_seconds", seconds_between(month_from, F.least(month_to, cutoff_ts))
            ),
        )
        .select("stack", *year_and_month("month_start"), *agg_exprs, "mean_boxes")
    )


def stack_flows(history: DataFrame) -> DataFrame:
    """Count transfers per source and destination stack, with each pair's share of the source's outbound total."""
    return (
        get_transfers(history)
        .groupBy("from_stack", "to_stack")
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("item_key").alias("visits"),
        )
        .withColumn(
            "share",
            F.col("transfers")
            / F.sum("transfers").over(Window.partitionBy("from_stack")),
        )
    )


def stack_flow_rank(history: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score stacks by PageRank over the transfer graph. Stacks where transfers converge score highest."""
    lift_counts = get_lifts_with_origin(history).groupBy(
        F.col("from_stack").alias("node"), F.col("stack").alias("neighbour")
    )
    lift_counts = materialize(lift_counts.agg(F.count("*").alias("weight")))
    is_transfer = F.col("node") != F.col("neighbour")
    edges = lift_counts.filter(is_transfer)
    inbound = lift_counts.groupBy(F.col("neighbour").alias("stack")).agg(
        F.sum(F.when(is_transfer, F.col("weight"))).alias("transfers_in")
    )
    outbound = edges.groupBy(F.col("node").alias("stack")).agg(
        F.sum("weight").alias("transfers_out")
    )
    scores = page_rank(inbound.select(F.col("stack").alias("node")), edges, damping)
    return (
        scores.withColumnRenamed("node", "stack")
        .join(inbound, "stack")
        .join(outbound, "stack", "left")
        .fillna(0)
    )


def rehandle_rates(visits: DataFrame, history: DataFrame) -> DataFrame:
    """Compute rehandles (stack-to-stack transfers) per visit, by departure month and container type."""
    closed_visits = visits.filter(F.col("dep_ts") >= F.col("arr_ts")).select(
        "item_key", "arr_ts", "dep_ts", "item_type"
    )
    closed_visits = materialize(closed_visits)
    hot_keys = find_hot_keys(history, "item_key")
    transfers = get_transfers(history, hot_keys).select("item_key", "from_ts", "to_ts")
    rehandled_visits = (
        salted_join(transfers, closed_visits, ["item_key"], hot_keys)
        .filter(
            (F.col("from_ts") >= F.col("arr_ts")) & (F.col("to_ts") <= F.col("dep_ts"))
        )
        .groupBy(closed_visits.columns)
        .agg(F.count("*").alias("shifts"))
    )
    return (
        closed_visits.withColumn("shifts", F.lit(0))
        .unionByName(rehandled_visits)
        .groupBy(*year_and_month("dep_ts"), "item_type")
        .agg(
            F.count_if(F.col("shifts") == 0).alias("visits"),
            F.count_if(F.col("shifts") > 0).alias("rehandled_visits"),
            F.sum("shifts").alias("rehandles"),
            F.max("shifts").alias("max_rehandles"),
        )
        .withColumn("rate", F.col("rehandles") / F.col("visits"))
    )


def next_stacks(item: DataFrame, history: DataFrame) -> DataFrame:
    """For each item row, look up the container's first stack after arrival and after departure."""
    visit_cols = ["item_key", "arr_ts", "dep_ts"]
    event_structs = [
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_ts").alias("exec_ts"))
        for side in ("arr", "dep")
    ]
    events = (
        item.groupBy(visit_cols).count().select("*", F.inline(F.array(event_structs)))
    )
    pivot_exprs = [
        F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{side}_{name}")
        for side in ("arr", "dep")
        for name in ("stack", "stack_ts")
    ]
    return repeat_rows(
        with_next_stack(materialize(events), history)
        .groupBy(*visit_cols, "count")
        .agg(*pivot_exprs),
        "count",
    )


def misplaced_containers(
    extracts: Extracts, status: str = DEFAULT_CODES.status
) -> DataFrame:
    """Return completed gate orders whose container was stacked, but never in the area on the order."""
    area = normalize_code_or_null("area").alias("area")
    stack = normalize_code_or_null("stack").alias("stack")
    yard_map = broadcast_if_small(extracts.yard_area.select(area, stack).distinct())
    distinct_areas = F.array_sort(F.array_distinct(F.flatten(F.collect_set("areas"))))
    actual_locations = (
        extracts.item_location.select("item_key", stack)
        .dropna()
        .distinct()
        .join(
            yard_map.groupBy("stack").agg(
                F.sort_array(F.collect_set("area")).alias("areas")
            ),
            "stack",
            "left",
        )
        .groupBy("item_key")
        .agg(F.count("*").alias("stacks"), distinct_areas.alias("actual_areas"))
    )
    orders = (
        extracts.pregate_transact.filter(matches_codes({"hist_flg": status}))
        .select("item_key", area)
        .dropna()
    )
    return (
        orders.distinct()
        .join(actual_locations, "item_key")
        .filter(~F.array_contains("actual_areas", F.col("area")))
        .join(
            yard_map.select("area", F.lit(True).alias("mapped")).distinct(),
            "area",
            "left",
        )
        .select(
            "item_key",
            "area",
            "stacks",
            "actual_areas",
            F.isnotnull("mapped").alias("area_known"),
        )
    )


def dangerous_cargo_neighbours(extracts: Extracts) -> DataFrame:
    """For each completed dangerous cargo stay, count other containers with overlapping stays in the same stack."""
    column_mapping = {
        "item_key": "owner",
        "stack": "group",
        "from_ts": "start",
        "to_ts": "end",
    }
    weights = {
        "neighbours": F.lit(1),
        "dangerous_neighbours": F.col("is_d"),
        "reefer_neighbours": F.col("is_r"),
    }
    hot_keys = find_hot_keys(extracts.item_location, "item_key")
    stays = (
        stack_stays(extracts.item_location, hot_keys)
        .filter(F.col("to_ts") > F.col("from_ts"))
        .drop("lifts")
    )
    intervals = (
        with_cargo_flags(stays, extracts, hot_keys)
        .withColumns({**weights, "asks": F.col("is_d") == 1})
        .select(*stays.columns, *weights, "asks")
    )
    overlap_counts = count_overlapping_owners(
        intervals.withColumnsRenamed(column_mapping), list(weights)
    )
    return overlap_counts.toDF(*intervals.columns).drop("asks")
