"""Position history summaries that use mergeable sketches to avoid shuffling raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.entities.history import get_positions
from yardflow.functions.clock import year_and_month
from yardflow.functions.text import code

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_PRECISION = 13


def estimate_distinct_visits(
    history: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate each stack's distinct visit count per month, per year and overall.

    HyperLogLog sketches are built once at monthly grain, then merged for the yearly and overall levels.
    """
    level = (
        F.when(F.grouping("month") == 0, "month")
        .when(F.grouping("year") == 0, "year")
        .otherwise("all")
    )
    return (
        get_positions(history)
        .dropna(subset=["stack"])
        .groupBy("stack", *year_and_month("exec_ts"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("item_key", precision).alias("sketch"),
        )
        .groupingSets(
            [["stack", "year", "month"], ["stack", "year"], ["stack"]],
            "stack",
            "year",
            "month",
        )
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visits"),
        )
        .select("stack", "level", "year", "month", "row_count", "visits")
    )


def find_frequent_history_values(
    history: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Return the visit keys and stacks whose fraction of history rows is at least `min_support`.

    The first pass uses a fixed number of counters to find candidate heavy hitters, which may include false
    positives. The second computes exact counts for the candidates only, so the many rare keys are never shuffled.
    """
    keys = history.select("item_key", code("stack").alias("stack"))
    candidates = dict(
        zip(
            keys.columns,
            keys.freqItems(keys.columns, min_support / 2).first(),
            strict=True,
        )
    )
    candidate_exprs = {
        name: F.when(F.col(name).isin(values), F.col(name))
        for name, values in candidates.items()
    }
    total_rows = history.count()
    return (
        keys.select(
            [expr.cast("string").alias(name) for name, expr in candidate_exprs.items()]
        )
        .unpivot([], None, "column_name", "frequent_value")
        .dropna()
        .groupBy("column_name", "frequent_value")
        .agg(
            F.count("*").alias("estimated_rows"),
            F.lit(total_rows).cast("long").alias("total_rows"),
        )
        .filter(F.col("estimated_rows") / max(total_rows, 1) >= min_support)
    )
