"""Container-level reports across visits: turnaround, gate number errors and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.functions.clock import seconds_between, year_and_month
from yardflow.functions.text import code, normalize_code_or_null
from yardflow.operators.graph import connected_components, relabel
from yardflow.operators.ordered import max_before, sum_before, with_running_aggregates
from yardflow.operators.relational import union_all
from yardflow.operators.skew import find_hot_keys, salted_join, plan_time_buckets
from yardflow.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2


def compute_container_turnaround(visits: DataFrame) -> DataFrame:
    """Number each container's visits, compute the gap since the previous visit and flag overlaps with earlier ones."""
    valid_visits = visits.filter((F.col("item_no") != "") & F.col("arr_ts").isNotNull())
    valid_visits = materialize(
        valid_visits.select("item_key", "item_no", "arr_ts", "dep_ts")
    )
    sequenced_visits = with_running_aggregates(
        valid_visits,
        ["item_no"],
        ["arr_ts", "item_key"],
        plan_time_buckets(valid_visits, "item_no", "arr_ts"),
        earlier=sum_before(F.lit(1)),
        previous=max_before(F.struct("arr_ts", "item_key", "dep_ts")),
        last_departure=max_before(F.col("dep_ts")),
    )
    is_previous_valid = F.col("previous.dep_ts") >= F.col("previous.arr_ts")
    return sequenced_visits.select(
        "item_key",
        "item_no",
        (F.zeroifnull("earlier") + 1).cast("int").alias("visit_no"),
        F.col("previous.item_key").alias("prev_item_key"),
        F.when(is_previous_valid, seconds_between("previous.dep_ts", "arr_ts")).alias(
            "away_seconds"
        ),
        F.coalesce(F.col("last_departure") > F.col("arr_ts"), F.lit(False)).alias(
            "is_overlap"
        ),
    )


def count_gate_number_errors(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Count container number mismatches between gate orders and their visits, by gate, month and error type.

    Errors are classified as `missing`, `other_container` (matches another known container), `mistyped`
    (edit distance of at most two) or `unknown`. `mistyped_as_other` counts the `other_container` errors that
    are also within two edits. Orders whose visit has no container number cannot be validated and are excluded.
    """
    visit_numbers = materialize(
        visits.filter(F.col("item_no") != "").select("item_key", "item_no")
    )
    gate_entries = orders.distinct().select(
        "item_key",
        code("receival_place").alias("gate"),
        *year_and_month("upd_ts"),
        normalize_code_or_null("item_no").alias("keyed"),
    )
    match_status = (
        F.when(F.col("keyed").isNull(), "missing")
        .when(F.col("keyed") == F.col("item_no"), "correct")
        .when(F.levenshtein("keyed", "item_no", MAX_EDIT_DISTANCE) >= 0, "mistyped")
        .otherwise("unknown")
    )
    mismatched_number = F.when(F.col("keyed") != F.col("item_no"), F.col("keyed"))
    status_counts = (
        salted_join(
            gate_entries, visit_numbers, ["item_key"], find_hot_keys(orders, "item_key")
        )
        .groupBy(
            "gate",
            "year",
            "month",
            match_status.alias("comparison"),
            mismatched_number.alias("item_no"),
        )
        .count()
    )
    known_numbers = visit_numbers.select(
        "item_no", F.lit("other_container").alias("owner")
    ).distinct()
    error_types = ("missing", "mistyped", "other_container", "unknown")
    conditions = {
        name: F.coalesce("owner", "comparison") == name for name in error_types
    }
    conditions["mistyped_as_other"] = F.col("owner").isNotNull() & (
        F.col("comparison") == "mistyped"
    )
    return (
        status_counts.join(known_numbers, "item_no", "left")
        .groupBy("gate", "year", "month")
        .agg(
            F.sum("count").alias("gate_orders"),
            *(
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
        )
        .withColumn("error_rate", sum(map(F.col, error_types)) / F.col("gate_orders"))
    )


def find_identity_groups(item: DataFrame, orders: DataFrame) -> DataFrame:
    """Group visits that are transitively linked by shared container numbers, using connected components.

    A group with more than one number indicates a data entry error at the gate. Each visit is
    represented by its minimum number, so only visits with multiple numbers add edges to the graph.
    """
    all_numbers = union_all(
        df.select("item_key", normalize_code_or_null("item_no").alias("neighbour"))
        for df in (item, orders)
    )
    visit_numbers = materialize(all_numbers.dropna(subset=["item_key"]).distinct())
    visit_nodes = materialize(
        visit_numbers.groupBy("item_key").agg(F.min("neighbour").alias("node"))
    )
    edges = salted_join(
        visit_numbers,
        visit_nodes,
        ["item_key"],
        find_hot_keys(visit_numbers, "item_key"),
    ).drop("item_key")
    components = materialize(connected_components(edges))

    members = materialize(
        relabel(visit_nodes, components, find_hot_keys(visit_nodes, "node"))
    )
    component_sizes = components.groupBy(F.col("label").alias("node")).agg(
        F.count("*").alias("group_numbers")
    )
    groups = (
        members.dropna()
        .groupBy("node")
        .agg(F.min("item_key").alias("group_key"), F.count("*").alias("group_visits"))
        .join(component_sizes, "node", "left")
        .fillna({"group_numbers": 1})
    )
    return (
        salted_join(members, groups, ["node"], find_hot_keys(members, "node"), "left")
        .withColumn("group_key", F.coalesce("group_key", "item_key"))
        .fillna({"group_visits": 1, "group_numbers": 0})
        .drop("node")
    )
