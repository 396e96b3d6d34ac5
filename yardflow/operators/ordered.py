"""Running aggregates, run-length encoding, as-of joins and exact ranks over ordered groups of any size.

A standard window sorts an entire group in one task. These operators split a skewed group into range
buckets and aggregate each bucket to one summary row. A small window over the summaries gives each
bucket the aggregates of its preceding and following buckets, so buckets can be scanned in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardflow.operators.skew import BucketSpec
from yardflow.sources.scratch import materialize

VALUES_PER_PIECE = 16_384


class RunningAggregate(NamedTuple):
    """An `aggregate` of `value` over the preceding rows, or over the following rows if `ahead` is set.

    The aggregate must be able to merge its own partial results, as sum, min and max can.
    """

    aggregate: Callable[[str], Column]
    value: Column
    ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows; null for the first row."""
    return RunningAggregate(F.sum, value)


def sum_after(value: Column) -> RunningAggregate:
    """Sum `value` over the following rows; null for the last row."""
    return RunningAggregate(F.sum, value, ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum preceding `value`. Acts like `lag` on a struct that starts with the order columns."""
    return RunningAggregate(F.max, value)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum following `value`. Acts like `lead` on a struct that starts with the order columns."""
    return RunningAggregate(F.min, value, ahead=True)


def _build_running_columns(
    aggs: Mapping[str, RunningAggregate],
    group_by: Sequence[str],
    order_by: Sequence[str],
    leading: Sequence[Column] = (),
) -> dict[str, Column]:
    columns = {}
    for name, agg in aggs.items():
        direction = F.desc if agg.ahead else F.asc
        window = Window.partitionBy(*group_by).orderBy(
            *leading, *map(direction, order_by)
        )
        columns[name] = agg.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
    return columns


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    buckets: BucketSpec | None,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed within `group_by` in ascending `order_by`. Null is a valid group key."""
    rows = rows.withColumns({name: agg.value for name, agg in aggs.items()})
    if buckets is None:
        return rows.withColumns(_build_running_columns(aggs, group_by, order_by))

    bucket_summaries = (
        rows.filter(buckets.split)
        .groupBy(*group_by, buckets.index.alias("_piece"))
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggs.items()))
        .withColumns(
            {
                **_build_running_columns(aggs, group_by, ["_piece"]),
                "_carried": F.lit(True),
            }
        )
    )
    return (
        rows.withColumns(
            {"_piece": F.when(buckets.split, buckets.index), "_carried": F.lit(False)}
        )
        .unionByName(bucket_summaries, allowMissingColumns=True)
        .withColumns(
            _build_running_columns(
                aggs, [*group_by, "_piece"], order_by, leading=[F.desc("_carried")]
            )
        )
        .filter(~F.col("_carried"))
        .drop("_piece", "_carried")
    )


def collapse_runs(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    buckets: BucketSpec | None,
) -> DataFrame:
    """Keep the first row of each run of equal, non-null `value_col` values per key, sorted by `order_by`.

    Adds `run_no`, starting at 1 per key; `run_rows`, the run length; and `run_end`, the first order
    column of the row after the run. A null value ends a run without starting a new one.
    """
    with_previous = with_running_aggregates(
        rows,
        [key],
        order_by,
        buckets,
        _previous=max_before(F.struct(*order_by, F.col(value_col).alias("_value"))),
        _rows_after=sum_after(F.lit(1)),
    )
    changes = with_previous.filter(
        ~F.col("_previous._value").eqNullSafe(F.col(value_col))
    ).fillna({"_rows_after": 0})
    changes = changes.drop("_previous")
    # A bucketed pass reads its input twice, so materialize it to avoid recomputing the first pass.
    runs = with_running_aggregates(
        materialize(changes) if buckets else changes,
        [key],
        order_by,
        buckets,
        _runs_before=sum_before(F.col(value_col).isNotNull().cast("int")),
        _next=min_after(F.struct(*order_by, "_rows_after")),
    )
    return runs.filter(F.col(value_col).isNotNull()).select(
        *rows.columns,
        (F.zeroifnull("_runs_before") + 1).alias("run_no"),
        (F.col("_rows_after") - F.coalesce("_next._rows_after", F.lit(-1))).alias(
            "run_rows"
        ),
        F.col("_next")[order_by[0]].alias("run_end"),
    )


def join_asof_forward(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    value_col: str,
    buckets: BucketSpec | None,
) -> DataFrame:
    """Forward as-of join: add `found`, the (time, value) struct of the key's first strictly later event.

    Ties are broken by the smallest value. `found` is null if there is no later event, or if the probe's
    key or time is null. Probes and events are unioned into one ordered sequence to avoid a range join.
    """
    is_joinable = F.col(key).isNotNull() & F.col(time).isNotNull()
    candidates = (
        events.filter(is_joinable)
        .groupBy(key, time)
        .agg(F.min(value_col).alias(value_col))
        .select(
            key,
            time,
            F.struct(time, value_col).alias("found"),
            F.lit(False).alias("_probe"),
        )
    )
    valid_probes = probes.filter(is_joinable).withColumn("_probe", F.lit(True))
    merged = valid_probes.unionByName(candidates, allowMissingColumns=True)
    joined = with_running_aggregates(
        merged, [key], [time, "_probe"], buckets, found=min_after(F.col("found"))
    )
    return (
        joined.filter("_probe")
        .drop("_probe")
        .unionByName(probes.filter(~is_joinable), allowMissingColumns=True)
    )


def build_cumulative_histogram(
    rows: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Build a per-group cumulative histogram of a non-null integer column, for computing exact quantiles.

    Returns one row per distinct value, with `value_rows`, `rows_below` and `group_rows`. Aggregate it by
    group with `value_at`; unlike Spark's `percentile`, this never holds a group's values in memory.
    """
    histogram = rows.groupBy(*group_by, value_col).agg(F.count("*").alias("value_rows"))
    cumulative = with_running_aggregates(
        histogram,
        group_by,
        [value_col],
        BucketSpec(F.lit(True), F.floor(F.col(value_col) / VALUES_PER_PIECE)),
        rows_below=sum_before(F.col("value_rows")),
        rows_above=sum_after(F.col("value_rows")),
    ).fillna(0, ["rows_below", "rows_above"])
    group_rows = F.col("rows_below") + F.col("value_rows") + F.col("rows_above")
    return cumulative.withColumn("group_rows", group_rows).drop("rows_above")


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate `build_cumulative_histogram` output to the value at a zero-based position in ascending order."""
    return F.max(F.when(F.col("rows_below") <= position, F.col(value_col)))


def interpolated_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate `build_cumulative_histogram` output to an exact percentile, using linear interpolation."""
    position = (F.col("group_rows") - 1) * fraction
    lower = value_at(value_col, F.floor(position))
    upper = value_at(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
