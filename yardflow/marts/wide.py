"""The wide mart: distinct truck moves on the main route, and 26 measures per month and location.

Codes are compared as in a SQL database, ignoring case and trailing spaces. The functions accept
either raw or staged extracts, since they apply the relevant staging rules themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.entities.history import get_yard_map
from yardflow.entities.visits import with_cargo_flags
from yardflow.functions.cargo import general_flag, location_key, teu
from yardflow.functions.clock import (
    hour_boundaries_between,
    truncate_to_second,
    year_and_month,
)
from yardflow.functions.text import code, matches_codes
from yardflow.operators.relational import union_all
from yardflow.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from yardflow.schemas import (
    DEFAULT_CODES,
    DELIVERY,
    RECEIPT,
    REQUIRED_COLUMNS,
    BusinessCodes,
)
from yardflow.sources.extracts import Extracts

FACT_KEYS = ("month", "year", "loc_key")

# The flag column for each cargo class in the fact table. A move can belong to several classes.
CARGO_CLASSES = {"gen": "is_g", "ree": "is_r", "oog": "is_o", "dan": "is_d"}
LENGTHS = (20, 40)

# Measures in published column order. Container count precedes total TEU for receipts and follows it for deliveries.
FACT_MEASURES = (
    "quantity_r_20",
    "quantity_r_40",
    "total_cont_r",
    "total_quantity_r",
    "sum_exec_r",
    "quantity_d_20",
    "quantity_d_40",
    "total_quantity_d",
    "total_cont_d",
    "sum_exec_d",
    *(
        f"quantity_{name}_{direction}_{length}"
        for name in CARGO_CLASSES
        for direction in "rd"
        for length in LENGTHS
    ),
)


def on_receipt_route(codes: BusinessCodes) -> Column:
    """Return whether an item arrived at the site from the counterpart by the configured transport mode."""
    return matches_codes(
        {
            "arr_by": codes.transport,
            "place_of_receipt": codes.counterpart,
            "place_of_delivery": codes.site,
        }
    )


def on_delivery_route(codes: BusinessCodes) -> Column:
    """Return whether an item departed the site for the counterpart by the configured transport mode."""
    return matches_codes(
        {
            "dep_by": codes.transport,
            "place_of_receipt": codes.site,
            "place_of_delivery": codes.counterpart,
        }
    )


def select_valid_orders(
    orders: DataFrame, codes: BusinessCodes = DEFAULT_CODES
) -> DataFrame:
    """Drop gate orders with null required columns, then select key, area and completed receipt/delivery flags."""
    is_completed = matches_codes({"hist_flg": codes.status})
    return orders.dropna(subset=REQUIRED_COLUMNS["pregate_transact"]).select(
        "item_key",
        code("area").alias("area"),
        (is_completed & (code("r_d") == RECEIPT)).alias("receipt"),
        (is_completed & (code("r_d") == DELIVERY)).alias("delivery"),
    )


def select_completed_orders(orders: DataFrame, codes: BusinessCodes) -> DataFrame:
    """Apply `select_valid_orders` to the orders with the configured status."""
    return select_valid_orders(
        orders.filter(matches_codes({"hist_flg": codes.status})), codes
    )


def find_fulfilled_orders(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Return one row per item key and location that appears in both `orders` and the location history.

    Orders and history are mapped to locations, unioned and matched in a single aggregation. Unlike a
    join, this shuffles each input once and partially aggregates even the longest history before the shuffle.
    """
    yard_map = broadcast_if_small(
        get_yard_map(extracts.yard_area).dropna(subset=["area", "stack"])
    )
    history_locations = extracts.item_location.select(
        "item_key", code("stack").alias("stack")
    ).join(yard_map, "stack")
    order_locations = orders.join(yard_map.select("area", "region").distinct(), "area")
    return (
        union_all(
            [
                order_locations.withColumn("ordered", F.lit(True)),
                history_locations.withColumn("stood", F.lit(True)),
            ]
        )
        .filter(F.col("item_key").isNotNull())
        .groupBy("item_key", "area", "region")
        .agg(
            *(
                F.bool_or(name).alias(name)
                for name in ("ordered", "stood", "receipt", "delivery")
            )
        )
        .filter(F.col("ordered") & F.col("stood"))
        .drop("ordered", "stood")
    )


def wide_moves(
    extracts: Extracts,
    codes: BusinessCodes = DEFAULT_CODES,
    fulfilled_orders: DataFrame | None = None,
) -> DataFrame:
    """Build the distinct receipts and deliveries, with dwell hours, yard location and cargo flags.

    A visit with multiple record versions or locations produces multiple moves. Pass a precomputed
    `find_fulfilled_orders` result as `fulfilled_orders` to avoid another scan of the history.
    """
    if fulfilled_orders is None:
        fulfilled_orders = find_fulfilled_orders(
            select_completed_orders(extracts.pregate_transact, codes), extracts
        )
    visits = (
        extracts.item.filter(matches_codes({"site_id": codes.site, "fel": codes.load}))
        .select(
            "item_key",
            "arr_ts",
            "dep_ts",
            "length",
            general_flag().alias("is_g"),
            on_receipt_route(codes).alias("received"),
            on_delivery_route(codes).alias("delivered"),
        )
        .filter(F.col("received") | F.col("delivered"))
    )
    orders_with_flags = with_cargo_flags(fulfilled_orders, extracts)
    directions = F.array(
        F.when(F.col("received") & F.col("receipt"), RECEIPT),
        F.when(F.col("delivered") & F.col("delivery"), DELIVERY),
    )
    return (
        salted_join(
            visits,
            orders_with_flags,
            ["item_key"],
            find_hot_keys(extracts.item, "item_key"),
        )
        .withColumn("r_d", F.explode(directions))
        .dropna(subset=["r_d"])
        .select(
            "item_key",
            "r_d",
            truncate_to_second("arr_ts").alias("arr_ts"),
            truncate_to_second("dep_ts").alias("dep_ts"),
            hour_boundaries_between("arr_ts", "dep_ts").alias("exec_time"),
            "length",
            location_key().alias("loc_key"),
            "area",
            "region",
            "is_r",
            "is_o",
            "is_d",
            "is_g",
        )
        .distinct()
    )


def get_visited_locations(
    extracts: Extracts, fulfilled_orders: DataFrame | None = None
) -> DataFrame:
    """Count the `visits` to every location with a valid, fulfilled gate order."""
    if fulfilled_orders is None:
        fulfilled_orders = find_fulfilled_orders(
            select_valid_orders(extracts.pregate_transact), extracts
        )
    return fulfilled_orders.groupBy(
        location_key().alias("loc_key"), "area", "region"
    ).agg(F.count("*").alias("visits"))


def wide_location(
    extracts: Extracts, fulfilled_orders: DataFrame | None = None
) -> DataFrame:
    """Build the location dimension. It is not filtered by site, route or status, so it covers every fact row."""
    return get_visited_locations(extracts, fulfilled_orders).drop("visits")


def _sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over matching rows. Others add 0, so the sum is null only if every row matches and is null."""
    return F.sum(F.when(condition, value).otherwise(0))


def _direction_conditions() -> dict[str, Column]:
    return {
        direction.lower(): F.col("r_d") == direction
        for direction in (RECEIPT, DELIVERY)
    }


def _direction_size_conditions() -> dict[str, Column]:
    return {
        f"{direction}_{length}": condition & (F.col("length") == length)
        for direction, condition in _direction_conditions().items()
        for length in LENGTHS
    }


def count_by_direction() -> list[Column]:
    """Return aggregate expressions for container counts per direction, regardless of length."""
    return [
        F.count_if(condition).alias(f"total_cont_{direction}")
        for direction, condition in _direction_conditions().items()
    ]


def dwell_by_direction() -> list[Column]:
    """Return aggregate expressions for total dwell hours per direction."""
    return [
        _sum_where(condition, F.col("exec_time")).alias(f"sum_exec_{direction}")
        for direction, condition in _direction_conditions().items()
    ]


def teu_by_size() -> list[Column]:
    """Return aggregate expressions for TEU per direction, by length and in total."""
    teu_col = teu()
    conditions_by_prefix = {
        "quantity": _direction_size_conditions(),
        "total_quantity": _direction_conditions(),
    }
    return [
        _sum_where(condition, teu_col).alias(f"{prefix}_{suffix}")
        for prefix, conditions in conditions_by_prefix.items()
        for suffix, condition in conditions.items()
    ]


def teu_by_cargo_class() -> list[Column]:
    """Return aggregate expressions for TEU per cargo class, direction and length. Classes can overlap."""
    teu_col = teu()
    conditions = _direction_size_conditions()
    return [
        _sum_where(condition, teu_col * F.col(flag_col)).alias(
            f"quantity_{cargo_class}_{suffix}"
        )
        for cargo_class, flag_col in CARGO_CLASSES.items()
        for suffix, condition in conditions.items()
    ]


def wide_fact(moves: DataFrame) -> DataFrame:
    """Aggregate container counts, TEU and dwell hours by location and arrival month, even for deliveries."""
    return (
        moves.groupBy(*year_and_month("arr_ts"), "loc_key")
        .agg(
            *count_by_direction(),
            *dwell_by_direction(),
            *teu_by_size(),
            *teu_by_cargo_class(),
        )
        .select(*FACT_KEYS, *FACT_MEASURES)
    )


def order_by_period(fact: DataFrame) -> DataFrame:
    """Sort a wide fact table by year, month and location key."""
    return fact.orderBy("year", "month", "loc_key")
