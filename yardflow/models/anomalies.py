"""Anomaly scoring for visits.

Each facet of a visit is scored by its surprisal within its peer group: the negative log2 of the
value's probability. Ten bits correspond to about one visit in a thousand. The anomaly score is the
sum over facets, and the highest-scoring facet tells a reviewer what to investigate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.entities.visits import (
    CARGO_LISTS,
    get_cargo_count_inputs,
    get_current_visits,
)
from yardflow.functions.clock import SECONDS_PER_HOUR, seconds_between
from yardflow.operators.relational import count_per_key, flag_rows
from yardflow.operators.skew import join_lookup
from yardflow.sources.extracts import Extracts
from yardflow.sources.scratch import materialize

# For each facet: the columns that define its peer group, and the columns whose values are scored.
FACETS = {
    "route": (
        ("site_id",),
        ("arr_by", "dep_by", "place_of_receipt", "place_of_delivery"),
    ),
    "cargo": (("item_type",), ("length", "fel", *CARGO_LISTS)),
    "dwell": (("arr_by", "fel", *CARGO_LISTS), ("dwell_band",)),
    "handling": (("arr_by", "dep_by"), ("lift_band", "order_band")),
}

# Small peer groups give noisy estimates, so they are smoothed toward the global frequencies with this pseudo-count.
PRIOR_VISITS = 50


def _log2_bucket(value: Column) -> Column:
    return F.floor(F.log2(value + 1)).cast("string")


def build_visit_features(extracts: Extracts) -> DataFrame:
    """Build one row per visit with its codes, cargo flags and log2 buckets of dwell hours, lifts and orders."""
    activity_counts = count_per_key(
        "item_key",
        flag_rows(
            extracts.item_location.select("item_key", "stack", "exec_ts").distinct(),
            "item_key",
            "lifts",
        ),
        flag_rows(
            extracts.pregate_transact.drop("upd_ts").distinct(),
            "item_key",
            "gate_orders",
        ),
        *get_cargo_count_inputs(extracts),
    )
    hours = F.col("dwell_hours")
    buckets = {
        "dwell_band": F.when(hours.isNull(), "open")
        .when(hours < 0, "negative")
        .otherwise(_log2_bucket(hours)),
        "lift_band": _log2_bucket(F.col("lifts")),
        "order_band": _log2_bucket(F.col("gate_orders")),
    }
    return (
        get_current_visits(extracts.item)
        .join(activity_counts, "item_key", "left")
        .fillna(0, activity_counts.columns)
        .withColumn(
            "dwell_hours", seconds_between("arr_ts", "dep_ts") / SECONDS_PER_HOUR
        )
        .withColumns(
            {
                **buckets,
                **{
                    flag_col: F.col(table) > 0
                    for flag_col, table in CARGO_LISTS.items()
                },
            }
        )
    )


def _hash_facet(facet: str) -> Column:
    """Return a struct with 64-bit hashes of a facet's peer group and value."""
    group_hash, value_hash = (
        F.xxhash64(F.lit(facet), *cols, *map(F.isnull, cols)) for cols in FACETS[facet]
    )
    return F.struct(group_hash.alias("peers"), value_hash.alias("value"))


def _compute_surprisals(observations: DataFrame) -> DataFrame:
    """Compute surprisal in `bits` per observation. Peer counts are leave-one-out, so a visit cannot mask its own anomaly."""
    counts = materialize(
        observations.select(F.inline(F.array(*FACETS)))
        .groupBy("peers", "value")
        .count()
    )
    prior = F.col("with_value") / max(observations.count(), 1)
    probability = (F.col("count") - 1 + PRIOR_VISITS * prior) / (
        F.col("in_group") - 1 + PRIOR_VISITS
    )
    return materialize(
        counts.join(
            counts.groupBy("peers").agg(F.sum("count").alias("in_group")), "peers"
        )
        .join(counts.groupBy("value").agg(F.sum("count").alias("with_value")), "value")
        .select(
            F.struct("peers", "value").alias("observation"),
            F.round(F.abs(F.log2(probability)), 4).alias("bits"),
        )
    )


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Return each visit's surprisal per facet, the sum as `score`, and the top facet as `main_reason`."""
    output_cols = ["item_key", "dwell_hours", "lifts", "gate_orders"]
    scored = observations = materialize(
        features.select(
            *output_cols, *(_hash_facet(facet).alias(facet) for facet in FACETS)
        )
    )
    surprisals = _compute_surprisals(observations)
    for facet in FACETS:
        scored = join_lookup(scored, surprisals.toDF(facet, f"{facet}_bits"), [facet])
    bits = {facet: F.col(f"{facet}_bits") for facet in FACETS}
    top_facet = F.greatest(
        *(
            F.struct(bits[facet].alias("bits"), F.lit(facet).alias("facet"))
            for facet in FACETS
        )
    )
    score = F.round(sum(bits.values()), 4)
    return scored.select(
        *output_cols,
        *bits.values(),
        score.alias("score"),
        top_facet["facet"].alias("main_reason"),
    )
