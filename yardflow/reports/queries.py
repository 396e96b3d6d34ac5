"""Operational report queries over a directory of Parquet extracts, with configurable periods and cut-offs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from yardflow.entities import history
from yardflow.entities.visits import get_current_visits
from yardflow.marts.queries import wide_moves
from yardflow.reports import containers, dwell, inventory, sketches, stacks, throughput
from yardflow.sources.extracts import read_extracts, read_table

FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2023, 12, 31)
AGING_CUT_OFF = datetime(2023, 12, 1)

# Exclusive end of each month in the reporting period (00:00 on the first day of the next month).
MONTH_ENDS = tuple(
    datetime(year + month // 12, month % 12 + 1, 1)
    for year in range(FIRST_DAY.year, LAST_DAY.year + 1)
    for month in range(1, 13)
)


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_visits(read_table(spark, data_dir, "item"))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_location")


def throughput_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gate throughput along the date and yard hierarchies."""
    return throughput.throughput_rollup(wide_moves(spark, data_dir))


def throughput_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly TEU per location with prior-month, prior-year and year-to-date values."""
    return throughput.throughput_trend(wide_moves(spark, data_dir))


def cargo_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly throughput for each distinct combination of cargo flags."""
    return throughput.cargo_mix(wide_moves(spark, data_dir))


def gate_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count truck arrivals and departures by weekday and hour, for gate staffing."""
    return throughput.gate_hour_profile(_visits(spark, data_dir))


def visit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every visit row with its month, dwell hours and seconds, TEU and cargo flags."""
    return dwell.compute_visit_measures(read_extracts(spark, data_dir))


def dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of dwell hours by year, location and direction."""
    return dwell.compute_dwell_percentiles(wide_moves(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of dwell seconds by site, load state and year."""
    return dwell.estimate_dwell_quantiles(_visits(spark, data_dir))


def dwell_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with negative or extreme dwell times, which distort the mart totals."""
    return dwell.find_dwell_outliers(_visits(spark, data_dir))


def daily_yard_inventory(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return daily arrivals, departures and closing inventory per site."""
    return inventory.compute_daily_inventory(
        _visits(spark, data_dir), first_day, last_day
    )


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak TEU and its timestamp per site and month."""
    return inventory.compute_peak_occupancy(_visits(spark, data_dir))


def long_stay_aging(
    spark: SparkSession, data_dir: str, cut_off: datetime = AGING_CUT_OFF
) -> DataFrame:
    """Aggregate the containers in the yard at `cut_off` by site, load state and age band."""
    return inventory.compute_long_stay_aging(_visits(spark, data_dir), cut_off)


def storage_day_accrual(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Return free and chargeable storage days by site, load state, month and tier, listing open visits separately."""
    return inventory.compute_storage_days(_visits(spark, data_dir), last_day)


def yard_position_snapshots(
    spark: SparkSession, data_dir: str, snapshot_times: Sequence[datetime] = MONTH_ENDS
) -> DataFrame:
    """Return the position of every container in the yard as of each snapshot time (month ends by default)."""
    return inventory.build_position_snapshots(
        _visits(spark, data_dir), _read_history(spark, data_dir), snapshot_times
    )


def stack_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous interval that a container spent in a single stack."""
    return history.stack_stays(_read_history(spark, data_dir))


def stack_occupancy(
    spark: SparkSession, data_dir: str, period_end: datetime = MONTH_ENDS[-1]
) -> DataFrame:
    """Return the average number of containers per stack and month."""
    return stacks.stack_occupancy(
        _visits(spark, data_dir), _read_history(spark, data_dir), period_end
    )


def stack_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count container transfers by source and destination stack."""
    return stacks.stack_flows(_read_history(spark, data_dir))


def stack_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stack by its centrality in the transfer graph."""
    return stacks.stack_flow_rank(_read_history(spark, data_dir))


def rehandle_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rehandles per visit by month and container type."""
    return stacks.rehandle_rates(
        _visits(spark, data_dir), _read_history(spark, data_dir)
    )


def busiest_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stacks by lift count per region and month."""
    return stacks.busiest_stacks(
        _read_history(spark, data_dir), read_table(spark, data_dir, "yard_area")
    )


def idle_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and the longest gap between lifts for each stack in the yard map."""
    return stacks.idle_stacks(
        _read_history(spark, data_dir), read_table(spark, data_dir, "yard_area")
    )


def next_stack_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's first stack after arrival and after departure (forward as-of join)."""
    return stacks.next_stacks(
        read_table(spark, data_dir, "item"), _read_history(spark, data_dir)
    )


def misplaced_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed gate orders whose container was never stacked in the requested area."""
    return stacks.misplaced_containers(read_extracts(spark, data_dir))


def dangerous_cargo_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other containers in the same stack during each dangerous cargo stay."""
    return stacks.dangerous_cargo_neighbours(read_extracts(spark, data_dir))


def container_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between each container's visits and flag overlapping visits."""
    return containers.compute_container_turnaround(_visits(spark, data_dir))


def gate_number_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count container number entry errors by gate, month and error type."""
    return containers.count_gate_number_errors(
        _visits(spark, data_dir), read_table(spark, data_dir, "pregate_transact")
    )


def container_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visits linked by shared container numbers, including mistyped ones."""
    item, orders = (
        read_table(spark, data_dir, name) for name in ("item", "pregate_transact")
    )
    return containers.find_identity_groups(item, orders)


def approx_distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stack's distinct visit count per month, per year and overall."""
    return sketches.estimate_distinct_visits(_read_history(spark, data_dir))


def frequent_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit keys and stacks that appear in at least 1% of position history rows."""
    return sketches.find_frequent_history_values(_read_history(spark, data_dir))
