"""Mart audits: exclusion reasons, join fan-out, reconciliation and location key conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardflow.entities.visits import count_rows_per_visit
from yardflow.functions.clock import year_and_month
from yardflow.functions.text import matches_codes
from yardflow.marts import star, wide
from yardflow.operators.relational import count_per_key, flag_rows, union_all
from yardflow.schemas import DEFAULT_CODES, BusinessCodes
from yardflow.session import bounded_tasks
from yardflow.sources.extracts import Extracts
from yardflow.sources.scratch import materialize
from yardflow.staging.cleaning import has_required_columns

# Column widths of the wide mart's location dimension in a warehouse database.
LOCATION_KEY_WIDTH = 6
LOCATION_AREA_WIDTH = 3


def _has_rows(count_column: str) -> Column:
    return F.col(count_column) > 0


def find_wide_exclusion_reasons(
    extracts: Extracts, codes: BusinessCodes = DEFAULT_CODES
) -> DataFrame:
    """Return the first check that excludes each visit from the wide mart, or 'included' if all pass."""
    has_places = has_required_columns("item")
    is_at_site = has_places & matches_codes({"site_id": codes.site})
    is_full = is_at_site & matches_codes({"fel": codes.load})
    orders = wide.select_completed_orders(extracts.pregate_transact, codes)
    match_counts = count_per_key(
        "item_key",
        extracts.item.select(
            "item_key",
            F.lit(True).alias("item_rows"),
            has_places.alias("with_places"),
            is_at_site.alias("at_site"),
            is_full.alias("full"),
            (is_full & wide.on_receipt_route(codes)).alias("received"),
            (is_full & wide.on_delivery_route(codes)).alias("delivered"),
        ),
        orders.select("item_key", F.lit(True).alias("orders"), "receipt", "delivery"),
        flag_rows(
            extracts.item_location.filter(has_required_columns("item_location")),
            "item_key",
            "stacked",
        ),
        wide.find_fulfilled_orders(orders, extracts).select(
            "item_key",
            F.col("receipt").alias("placed_in"),
            F.col("delivery").alias("placed_out"),
        ),
    )
    checks = {
        "missing_place": _has_rows("with_places"),
        "other_site": _has_rows("at_site"),
        "not_full": _has_rows("full"),
        "no_order": _has_rows("orders"),
        "other_route": (_has_rows("received") & _has_rows("receipt"))
        | (_has_rows("delivered") & _has_rows("delivery")),
        "no_history": _has_rows("stacked"),
        "no_yard_match": (_has_rows("received") & _has_rows("placed_in"))
        | (_has_rows("delivered") & _has_rows("placed_out")),
    }
    outcome = F.coalesce(
        *(F.when(~passed, reason) for reason, passed in checks.items()),
        F.lit("included"),
    )
    return match_counts.filter(_has_rows("item_rows")).select(
        "item_key", outcome.alias("outcome")
    )


def compute_star_fanout(
    extracts: Extracts, codes: BusinessCodes = DEFAULT_CODES
) -> DataFrame:
    """Compute the star mart's join fan-out factors and their product for each qualifying visit."""
    visits = star.filter_qualifying_items(extracts.item, codes)
    orders = star.select_gate_orders(extracts.pregate_transact)
    tag_fanout = F.greatest(F.col("item_rows") * F.col("list_rows"), F.lit(1))
    return count_rows_per_visit(
        extracts.replace(item=visits, pregate_transact=orders)
    ).select(
        "item_key",
        "item_rows",
        "list_rows",
        "order_rows",
        "history_rows",
        (
            F.col("item_rows")
            * F.col("order_rows")
            * F.col("history_rows")
            * tag_fanout
        ).alias("move_rows"),
    )


def _compare_entries(wide_entries: DataFrame, star_entries: DataFrame) -> DataFrame:
    key_columns = ["item_key", "r_d", "year", "month"]
    sides = {"wide": wide_entries, "star": star_entries}
    entries = (
        union_all(df.withColumn("side", F.lit(side)) for side, df in sides.items())
        .groupBy(key_columns)
        .agg(*(F.bool_or(F.col("side") == side).alias(side) for side in sides))
        .withColumns(
            {
                f"ever_{side}": F.bool_or(side).over(
                    Window.partitionBy("item_key", "r_d")
                )
                for side in sides
            }
        )
    )

    def count_unmatched(side: str, other_side: str) -> list[Column]:
        is_unmatched = F.col(side) & ~F.col(other_side)
        return [
            F.count_if(is_unmatched & F.col(f"ever_{other_side}")).alias(
                f"{side}_other_month"
            ),
            F.count_if(is_unmatched & ~F.col(f"ever_{other_side}")).alias(
                f"{side}_only"
            ),
        ]

    return entries.groupBy("year", "month", "r_d").agg(
        *(F.count_if(side).alias(f"{side}_visits") for side in sides),
        F.count_if(F.col("wide") & F.col("star")).alias("in_both"),
        *count_unmatched("wide", "star"),
        *count_unmatched("star", "wide"),
    )


def mart_reconciliation(
    extracts: Extracts, codes: BusinessCodes = DEFAULT_CODES
) -> DataFrame:
    """Count visits per month and direction that match in both marts, differ in month, or appear in only one.

    Each mart's entries are materialized first. All steps are keyed by visit, so Spark would otherwise run the
    sorts and aggregations of both marts and the comparison in one task, holding them all in memory at once.
    """
    with bounded_tasks(extracts.item.sparkSession, extracts.by_name().values()):
        wide_entries = (
            wide.wide_moves(extracts, codes)
            .select("item_key", "r_d", *year_and_month("arr_ts"))
            .dropna()
        )
        return materialize(
            _compare_entries(
                materialize(wide_entries),
                materialize(star.get_move_months(extracts, codes)),
            )
        )


def find_location_key_conflicts(extracts: Extracts) -> DataFrame:
    """Find wide mart locations with a key collision or an oversized key or area, with affected visit counts."""
    conflicts = {
        "shared_key": F.count("*").over(Window.partitionBy("loc_key")) > 1,
        "key_too_long": F.length("loc_key") > LOCATION_KEY_WIDTH,
        "area_too_long": F.length("area") > LOCATION_AREA_WIDTH,
    }
    return (
        wide.get_visited_locations(extracts)
        .withColumns(conflicts)
        .filter(F.greatest(*conflicts))
        .select("area", "region", "loc_key", *conflicts, "visits")
    )
