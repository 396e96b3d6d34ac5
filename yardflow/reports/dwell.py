"""Container dwell time reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.entities.visits import CARGO_LISTS, with_cargo_flags
from yardflow.functions.cargo import general_flag, teu
from yardflow.functions.clock import (
    hour_boundaries_between,
    month_key_of,
    seconds_between,
)
from yardflow.operators.ordered import (
    interpolated_percentile,
    build_cumulative_histogram,
    value_at,
)
from yardflow.operators.skew import join_lookup, find_hot_keys
from yardflow.sources.extracts import Extracts
from yardflow.sources.scratch import materialize

PERCENTILES = (50, 90, 99)
SKETCH_ACCURACY = 5_000
IQR_MULTIPLIER = 3


def compute_visit_measures(extracts: Extracts) -> DataFrame:
    """Return every item row with its month, dwell hours and seconds, TEU and cargo flags, without mart filters."""
    items = extracts.item.select(
        "item_key", "arr_ts", "dep_ts", teu().alias("teu"), general_flag().alias("is_g")
    )
    return with_cargo_flags(items, extracts, find_hot_keys(items, "item_key")).select(
        "item_key",
        "arr_ts",
        "dep_ts",
        month_key_of("arr_ts").alias("month_key"),
        hour_boundaries_between("arr_ts", "dep_ts").alias("dwell_hours"),
        seconds_between("arr_ts", "dep_ts").alias("dwell_seconds"),
        "teu",
        *CARGO_LISTS,
        "is_g",
    )


def compute_dwell_percentiles(moves: DataFrame) -> DataFrame:
    """Compute the mean, max and exact percentiles of dwell hours from wide moves, by year, location and direction."""
    group_cols = ["year", "loc_key", "r_d"]
    valid_moves = moves.filter(F.col("exec_time") >= 0).withColumn(
        "year", F.year("arr_ts")
    )
    return (
        build_cumulative_histogram(valid_moves, group_cols, "exec_time")
        .groupBy(group_cols)
        .agg(
            F.sum("value_rows").alias("moves"),
            (
                F.sum(F.col("exec_time") * F.col("value_rows")) / F.sum("value_rows")
            ).alias("mean_hours"),
            F.max("exec_time").alias("max_hours"),
            *(
                interpolated_percentile("exec_time", pct / 100).alias(f"p{pct}_hours")
                for pct in PERCENTILES
            ),
        )
    )


def estimate_dwell_quantiles(
    visits: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate percentiles of dwell seconds by site, load state and departure year, using mergeable sketches.

    Each estimate is an observed dwell time with a relative rank error of at most `1 / accuracy`.
    """
    probabilities = [pct / 100 for pct in PERCENTILES]
    estimates = F.percentile_approx(
        seconds_between("arr_ts", "dep_ts"), probabilities, accuracy
    )
    return (
        visits.filter(F.col("dep_ts") >= F.col("arr_ts"))
        .groupBy("site_id", "fel", F.year("dep_ts").alias("year"))
        .agg(
            F.count("*").alias("visits"),
            *(
                estimates[index].alias(f"p{pct}_seconds")
                for index, pct in enumerate(PERCENTILES)
            ),
        )
    )


def find_dwell_outliers(visits: DataFrame) -> DataFrame:
    """Return visits whose dwell time is negative or exceeds Q3 + 3 * IQR for their load state and container type."""
    group_cols = ["fel", "item_type"]
    dwell = F.col("dwell_seconds")
    dwell_times = visits.select(
        "item_key",
        *group_cols,
        seconds_between("arr_ts", "dep_ts").alias("dwell_seconds"),
    )
    dwell_times = materialize(dwell_times.filter(dwell.isNotNull()))
    q1, q3 = (
        value_at("dwell_seconds", F.ceil(F.col("group_rows") * quartile / 4) - 1)
        for quartile in (1, 3)
    )
    thresholds = (
        build_cumulative_histogram(
            dwell_times.filter(dwell >= 0), group_cols, "dwell_seconds"
        )
        .groupBy(group_cols)
        .agg((q3 + IQR_MULTIPLIER * (q3 - q1)).alias("limit_seconds"))
    )
    # Wrap the group columns in a struct to make the join null-safe.
    join_key = {"group": F.struct(group_cols)}
    return (
        join_lookup(
            dwell_times.withColumns(join_key),
            materialize(thresholds).withColumns(join_key).drop(*group_cols),
            ["group"],
            "left",
        )
        .drop("group")
        .withColumn(
            "problem",
            F.when(dwell < 0, "negative").when(dwell > F.col("limit_seconds"), "long"),
        )
        .dropna(subset=["problem"])
    )
