"""Yard inventory reports: daily balances, peak occupancy, aging, storage days and position snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardflow.entities.history import get_positions
from yardflow.functions.cargo import teu
from yardflow.functions.clock import (
    SECONDS_PER_DAY,
    timestamp_literal,
    month_start,
    months_spanned,
    seconds_between,
    year_and_month,
)
from yardflow.operators.ordered import sum_before, with_running_aggregates
from yardflow.operators.skew import plan_time_buckets
from yardflow.sources.scratch import materialize

# Age band labels keyed by inclusive upper bound in days. Anything older falls in the open-ended band.
AGE_BANDS = {3: "0-3", 7: "4-7", 14: "8-14", 30: "15-30"}
OPEN_AGE_BAND = "31+"

# Day of the stay on which each storage tariff tier starts. The arrival date is day 1.
STORAGE_TIERS = {"free": 1, "standard": 6, "penalty": 15}


def _is_in_yard(moment: Column) -> Column:
    return (F.col("arr_ts") <= moment) & (
        F.col("dep_ts").isNull() | (F.col("dep_ts") > moment)
    )


def _build_inventory_deltas(visits: DataFrame) -> DataFrame:
    """Return one row per arrival or departure, with signed `boxes` and `teu` deltas for the site's inventory."""
    events = [
        F.struct(
            F.col(ts_col).alias("time"),
            F.lit(sign).alias("boxes"),
            (teu() * sign).alias("teu"),
        )
        for ts_col, sign in (("arr_ts", 1), ("dep_ts", -1))
    ]
    return (
        visits.dropna(subset=["arr_ts"])
        .select("site_id", F.inline(F.array(events)))
        .dropna(subset=["time"])
    )


def compute_daily_inventory(
    visits: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily arrivals, departures and closing inventory per site, including days with no activity.

    Deltas are pre-aggregated by day, so each site's window partition has at most one row per day.
    """
    day_before = F.lit(first_day - timedelta(days=1))
    day_after = F.lit(last_day + timedelta(days=1))
    site_window = Window.partitionBy("site_id").orderBy("changed")
    daily_inventory = (
        _build_inventory_deltas(
            visits.filter(
                F.col("dep_ts").isNull() | (F.col("dep_ts") >= F.col("arr_ts"))
            )
        )
        .groupBy(
            "site_id",
            F.least(F.greatest(F.to_date("time"), day_before), day_after).alias(
                "changed"
            ),
        )
        .agg(
            F.count_if(F.col("boxes") > 0).alias("arrivals"),
            F.count_if(F.col("boxes") < 0).alias("departures"),
            *(F.sum(name).alias(name) for name in ("boxes", "teu")),
        )
        .withColumns(
            {
                **{name: F.sum(name).over(site_window) for name in ("boxes", "teu")},
                "covers_from": F.when(
                    F.row_number().over(site_window) == 1, day_before
                ).otherwise(F.col("changed")),
                "covers_to": F.coalesce(
                    F.date_sub(F.lead("changed").over(site_window), 1), day_after
                ),
            }
        )
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.datediff("covers_to", "covers_from"))),
        )
        .withColumn("day", F.date_add("covers_from", "offset"))
    )
    is_change_day = F.col("day") == F.col("changed")
    is_on_or_after_change = F.col("day") >= F.col("changed")
    return daily_inventory.filter(F.col("day").between(first_day, last_day)).select(
        "site_id",
        "day",
        *(
            F.when(is_change_day, F.col(name)).otherwise(0).alias(name)
            for name in ("arrivals", "departures")
        ),
        *(
            F.when(is_on_or_after_change, F.col(name)).otherwise(0).alias(name)
            for name in ("boxes", "teu")
        ),
    )


def compute_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Compute each site's peak TEU and its timestamp for every month with at least one arrival.

    Inventory only increases on arrival, so the peak occurs at an arrival or at the start of the month.
    Visits are heavily skewed towards one site, so running totals are computed in time buckets.
    """
    deltas = _build_inventory_deltas(
        visits.filter(F.col("dep_ts").isNull() | (F.col("dep_ts") > F.col("arr_ts")))
    )
    event = F.struct("time", "boxes", "teu", (F.col("boxes") > 0).alias("arrival"))
    month_start_event = (
        event.withField("time", month_start("time"))
        .withField("boxes", F.lit(0))
        .withField("teu", F.lit(0))
    )
    net_deltas = materialize(
        deltas.select("site_id", F.inline(F.array(event, month_start_event)))
        .groupBy("site_id", "time")
        .agg(
            F.sum("boxes").alias("boxes"),
            F.sum("teu").alias("teu"),
            F.bool_or("arrival").alias("arrival"),
        )
    )
    running_inventory = with_running_aggregates(
        net_deltas,
        ["site_id"],
        ["time"],
        plan_time_buckets(net_deltas, "site_id", "time"),
        boxes_before=sum_before(F.col("boxes")),
        teu_before=sum_before(F.col("teu")),
    ).withColumns(
        {
            name: F.zeroifnull(f"{name}_before") + F.col(name)
            for name in ("boxes", "teu")
        }
    )
    peak_aliases = {"teu": "peak_teu", "time": "peak_ts", "boxes": "boxes_at_peak"}
    peak_sort_key = F.struct(
        -F.col("teu"),
        *(F.col(name).alias(alias) for name, alias in peak_aliases.items()),
    )
    return (
        running_inventory.groupBy("site_id", *year_and_month("time"))
        .agg(F.min(peak_sort_key).alias("peak"), F.bool_or("arrival").alias("arrival"))
        .filter("arrival")
        .select(
            "site_id",
            "year",
            "month",
            "peak.peak_teu",
            "peak.peak_ts",
            "peak.boxes_at_peak",
        )
    )


def compute_long_stay_aging(visits: DataFrame, cut_off: datetime) -> DataFrame:
    """Aggregate the containers in the yard at `cut_off` by site, load state and age band (in whole days)."""
    cut_off_ts = timestamp_literal(cut_off)
    age_days = F.floor(seconds_between("arr_ts", cut_off_ts) / SECONDS_PER_DAY)
    band = F.coalesce(
        *(F.when(age_days <= max_days, name) for max_days, name in AGE_BANDS.items()),
        F.lit(OPEN_AGE_BAND),
    )
    return (
        visits.filter(_is_in_yard(cut_off_ts))
        .groupBy("site_id", "fel", band.alias("age_band"))
        .agg(
            F.count("*").alias("boxes"),
            F.sum(teu()).alias("teu"),
            F.min("arr_ts").alias("oldest_arr_ts"),
        )
    )


def compute_storage_days(
    visits: DataFrame, last_day: date, tiers: Mapping[str, int] = STORAGE_TIERS
) -> DataFrame:
    """Compute accrued calendar days of storage by site, load state, month and tariff tier.

    Arrival and departure dates are both inclusive, and containers still in the yard accrue through
    `last_day`. Visits without a departure are reported separately via `is_open`, because a few unclosed
    visits can account for most penalty days. Visits are pre-aggregated by arrival and departure date before
    being exploded into tiers and months, so downstream work is bounded by the date range, not the visit count.
    """
    sorted_tiers = sorted(tiers.items(), key=lambda tier: tier[1])
    tier_starts = [F.date_add("came", first_day - 1) for _, first_day in sorted_tiers]
    tier_ends = [
        *(F.least(F.date_sub(start, 1), "went") for start in tier_starts[1:]),
        F.col("went"),
    ]
    tier_intervals = [
        F.struct(F.lit(name).alias("tier"), start.alias("first"), end.alias("last"))
        for (name, _), start, end in zip(
            sorted_tiers, tier_starts, tier_ends, strict=True
        )
    ]
    accrued_days = (
        F.datediff(
            F.least("last", F.last_day("month_start")),
            F.greatest("first", "month_start"),
        )
        + 1
    )
    return (
        visits.filter(F.coalesce("dep_ts", "arr_ts") >= F.col("arr_ts"))
        .withColumns(
            {
                "came": F.to_date("arr_ts"),
                "went": F.least(F.to_date("dep_ts"), F.lit(last_day)),
            }
        )
        .groupBy(
            "site_id", "fel", "came", "went", F.col("dep_ts").isNull().alias("is_open")
        )
        .agg(F.count("*").alias("boxes"), F.sum(teu()).alias("teu"))
        .select("*", F.inline(F.array(tier_intervals)))
        .filter(F.col("first") <= F.col("last"))
        .withColumn("month_start", F.explode(months_spanned("first", "last")))
        .groupBy("site_id", "fel", *year_and_month("month_start"), "tier", "is_open")
        .agg(
            F.sum("boxes").alias("visits"),
            F.sum(accrued_days * F.col("boxes")).alias("box_days"),
            F.sum(accrued_days * F.col("teu")).alias("teu_days"),
        )
    )


def build_position_snapshots(
    visits: DataFrame, history: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Return the position of every container in the yard as of each snapshot time.

    Only the latest lift per key between consecutive snapshots is needed. The history is reduced to those
    lifts before the shuffle, so each key's window partition has at most two rows per snapshot.
    """
    timestamps = [
        timestamp_literal(snapshot_time)
        for snapshot_time in sorted(set(snapshot_times))
    ]
    in_yard_times = F.filter(F.array(timestamps), _is_in_yard)
    snapshots = visits.select(
        F.explode(in_yard_times).alias("snapshot_ts"),
        "item_key",
        F.lit(True).alias("present"),
    )
    next_snapshot_ts = F.coalesce(
        *(F.when(F.col("exec_ts") <= ts, ts) for ts in timestamps)
    )
    latest_lifts = (
        get_positions(history)
        .withColumn("snapshot_ts", next_snapshot_ts)
        .dropna()
        .groupBy("item_key", "snapshot_ts")
        .agg(F.max(F.struct(F.col("exec_ts").alias("lift_ts"), "stack")).alias("lift"))
    )
    return (
        snapshots.unionByName(latest_lifts, allowMissingColumns=True)
        .withColumn(
            "lift",
            F.max("lift").over(Window.partitionBy("item_key").orderBy("snapshot_ts")),
        )
        .filter("present")
        .select("snapshot_ts", "item_key", "lift.stack", "lift.lift_ts")
    )
