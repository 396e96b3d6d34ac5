"""Build, validate and publish the star mart."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardflow.functions.clock import month_key_of
from yardflow.marts import star
from yardflow.operators.dimensions import month_calendar
from yardflow.operators.integrity import (
    find_foreign_key_violations,
    find_primary_key_violations,
    require_no_violations,
)
from yardflow.operators.relational import project_to_schema
from yardflow.operators.skew import broadcast_if_small, repeat_rows
from yardflow.schemas import DEFAULT_CODES, BusinessCodes
from yardflow.sources.extracts import Extracts, TableReader
from yardflow.sources.scratch import materialize, scratch_scope
from yardflow.sources.store import Snapshot, TableStore, Transaction

MOVES = "star_moves"

# Warehouse table names, as declared in the warehouse data dictionary.
LOCATIONS = "d_LOCATION"
MONTHS = "d_DATE"
FACT = "f_TRANSACT"
DIMENSION_KEYS = {LOCATIONS: "loc_id", MONTHS: "date_id"}

# Canonical mart schemas. A data dictionary may declare different types and casing for the stored columns.
MART_COLUMNS = {
    LOCATIONS: "loc_id bigint, stack string, area string, region string",
    MONTHS: "date_id string, year int, month int",
    FACT: "exec_ts timestamp_ntz, date_id string, loc_id bigint, r_d string, length bigint, item_type string, "
    "quantity bigint, sum_duration bigint",
}


def read_mart_table(warehouse: TableReader, name: str) -> DataFrame:
    """Read a mart table with its canonical column names and types, regardless of its declared schema."""
    df = warehouse.read(name)
    mart_schema = StructType.fromDDL(MART_COLUMNS[name])
    stored_columns = {column.lower() for column in df.columns}
    return project_to_schema(
        df, StructType([field for field in mart_schema if field.name in stored_columns])
    )


def get_delivery_marker(delivery_id: str) -> str:
    """Return the marker that records a history delivery as merged into the fact table."""
    return f"{FACT}:{delivery_id}"


def reset_delivery_markers(
    transaction: Transaction, delivery_ids: Iterable[str] = ()
) -> None:
    """Mark only `delivery_ids` as merged after a fact table rebuild, so other deliveries can be merged again."""
    transaction.forget_applied(get_delivery_marker(""))
    for delivery_id in delivery_ids:
        transaction.mark_applied(get_delivery_marker(delivery_id))


def check_star_keys(fact: DataFrame, locations: DataFrame, months: DataFrame) -> None:
    """Raise IntegrityError on null or duplicate dimension keys, or on null or orphaned fact table foreign keys."""
    checks = {}
    for (name, key), dimension in zip(
        DIMENSION_KEYS.items(), (locations, months), strict=True
    ):
        checks[f"primary key of {name}"] = find_primary_key_violations(dimension, key)
        checks[f"foreign key to {name}"] = find_foreign_key_violations(
            fact, dimension, key
        )
    checks["fact rows without a key"] = fact.filter(
        F.col("loc_id").isNull() | F.col("date_id").isNull()
    )
    require_no_violations(checks)


def build_counted_moves(
    extracts: Extracts, codes: BusinessCodes, next_stack_only: bool = False
) -> DataFrame:
    """Build the moves with their `copies` counts, materialized for reuse downstream."""
    assign_stacks = (
        star.moves_at_next_stack if next_stack_only else star.moves_at_every_stack
    )
    return materialize(
        assign_stacks(star.build_gate_events(extracts, codes), extracts.item_location)
    )


def store_moves(moves: DataFrame, staging: TableStore) -> None:
    """Overwrite the staged moves, repeating each row `copies` times."""
    with staging.update() as transaction:
        transaction.replace(MOVES, repeat_rows(moves, "copies"))


def build_star_tables(
    moves: DataFrame, yard_area: DataFrame, grain: star.Grain = star.Grain.MONTH
) -> dict[str, DataFrame]:
    """Build both dimensions and the fact table for the counted moves, keyed by table name."""
    locations = materialize(star.build_location_dimension(yard_area))
    years = moves.select(F.year("exec_ts").alias("year"))
    return {
        LOCATIONS: locations,
        MONTHS: month_calendar(years),
        FACT: star.build_fact_from_moves(moves, locations, grain),
    }


@scratch_scope()
def build_star_mart(
    extracts: Extracts,
    staging: TableStore,
    warehouse: TableStore,
    codes: BusinessCodes = DEFAULT_CODES,
    grain: star.Grain = star.Grain.MONTH,
    next_stack_only: bool = False,
    held_deliveries: Iterable[str] = (),
) -> None:
    """Overwrite the staged moves and the warehouse dimension and fact tables.

    The three warehouse tables are validated after writing and committed atomically. With
    `next_stack_only`, a move is attributed to its next stack rather than every stack in its history.
    Only `held_deliveries`, the deliveries already included in `extracts`, remain marked as merged.
    """
    moves = build_counted_moves(extracts, codes, next_stack_only)
    store_moves(moves, staging)
    with warehouse.update() as transaction:
        transaction.replace_all(build_star_tables(moves, extracts.yard_area, grain))
        check_star_keys(
            transaction.read(FACT),
            transaction.read(LOCATIONS),
            transaction.read(MONTHS),
        )
        reset_delivery_markers(transaction, held_deliveries)


def read_fact_with_locations(warehouse: TableReader) -> DataFrame:
    """Read the fact table with stack, area and region joined from the location dimension."""
    return star.with_locations(
        read_mart_table(warehouse, FACT), read_mart_table(warehouse, LOCATIONS)
    )


def read_fact_with_dimensions(warehouse: TableReader) -> DataFrame:
    """Extend `read_fact_with_locations` with year and month from the month dimension."""
    fact = read_fact_with_locations(warehouse)
    months = read_mart_table(warehouse, MONTHS)
    return fact.join(broadcast_if_small(months), "date_id").select(
        *months.columns, *fact.drop("date_id").columns
    )


def build_monthly_summary(staging: Snapshot, warehouse: Snapshot) -> DataFrame:
    """Return move, fact row and location counts, plus measure totals, for each month in the month dimension."""
    move_counts = (
        staging.read(MOVES)
        .groupBy(month_key_of("exec_ts").alias("date_id"))
        .agg(F.count("*").alias("move_rows"))
    )
    fact_totals = (
        warehouse.read(FACT)
        .groupBy("date_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("loc_id").alias("locations"),
            *(F.sum(name).alias(name) for name in star.FACT_MEASURES),
        )
    )
    return (
        warehouse.read(MONTHS)
        .join(move_counts, "date_id", "left")
        .join(fact_totals, "date_id", "left")
        .fillna(0)
    )
