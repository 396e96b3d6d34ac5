"""Build and publish the wide mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.marts import wide
from yardflow.operators.integrity import (
    find_primary_key_violations,
    require_no_violations,
)
from yardflow.operators.relational import union_all
from yardflow.schemas import DEFAULT_CODES, BusinessCodes
from yardflow.sources.extracts import Extracts, read_staged_extracts
from yardflow.sources.scratch import materialize, scratch_scope
from yardflow.sources.store import TableStore
from yardflow.staging.csv_load import (
    DEFAULT_SETTINGS,
    LoadSettings,
    load_csv_folder,
    withdraw_folders,
)

MOVES = "wide_moves"
LOCATIONS = "wide_location"
FACT = "wide_fact"
REJECTED_MOVES = "rejected/wide_moves"


@scratch_scope()
def build_wide_mart(
    extracts: Extracts,
    warehouse: TableStore,
    codes: BusinessCodes = DEFAULT_CODES,
    strict: bool = False,
) -> None:
    """Atomically overwrite the moves, location and fact tables, enforcing one move per visit.

    If a visit has multiple moves, all of them are quarantined and excluded from the fact table.
    With `strict`, such a visit raises IntegrityError instead and nothing is written.
    """
    fulfilled_orders = materialize(
        wide.find_fulfilled_orders(
            wide.select_valid_orders(extracts.pregate_transact, codes), extracts
        )
    )
    moves = materialize(wide.wide_moves(extracts, codes, fulfilled_orders))
    duplicate_keys = materialize(
        find_primary_key_violations(moves.select("item_key"), "item_key").drop(
            "distinct_rows"
        )
    )
    if strict:
        require_no_violations({f"primary key of {MOVES}": duplicate_keys})
    with warehouse.update() as transaction:
        transaction.replace_all(
            {
                MOVES: moves.join(duplicate_keys, "item_key", "left_anti"),
                REJECTED_MOVES: moves.join(duplicate_keys, "item_key", "left_semi"),
                LOCATIONS: wide.wide_location(extracts, fulfilled_orders),
            }
        )
        transaction.replace(FACT, wide.wide_fact(transaction.read(MOVES)))


def csv_to_wide_mart(
    source: str,
    staging: TableStore,
    warehouse: TableStore,
    codes: BusinessCodes = DEFAULT_CODES,
    strict: bool = False,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> None:
    """Stage the new CSV files under `source`, then rebuild the mart from all staged data."""
    load_csv_folder(source, staging, settings)
    build_wide_mart(read_staged_extracts(staging.snapshot()), warehouse, codes, strict)


def build_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare container and TEU totals of two fact table versions, labelling rows 'removed', 'new', 'updated' or 'same'."""
    versions = {"before": before, "after": after}
    combined = union_all(
        fact.withColumn(version, F.struct(*wide.FACT_MEASURES))
        for version, fact in versions.items()
    )

    def build_total_columns(measure: str, prefix: str) -> list[Column]:
        sums = {
            version: F.col(version)[f"{measure}_r"] + F.col(version)[f"{measure}_d"]
            for version in versions
        }
        return [
            F.zeroifnull(total).alias(f"{prefix}_{version}")
            for version, total in sums.items()
        ]

    change_type = (
        F.when(F.col("after").isNull(), "removed")
        .when(F.col("before").isNull(), "new")
        .when(F.col("before") == F.col("after"), "same")
        .otherwise("updated")
    )
    key_columns = ["year", "month", "loc_key"]
    comparison = combined.groupBy(key_columns).agg(
        *(F.max(version).alias(version) for version in versions)
    )
    total_columns = build_total_columns("total_cont", "boxes") + build_total_columns(
        "total_quantity", "teu"
    )
    return comparison.select(*key_columns, *total_columns, change_type.alias("change"))


def roll_back_deliveries(
    folders: DataFrame,
    staging: TableStore,
    warehouse: TableStore,
    codes: BusinessCodes = DEFAULT_CODES,
) -> DataFrame:
    """Remove each delivery `folder` from staging, rebuild the mart, and return the `build_restatement` report.

    Staging is updated first and the mart is always rebuilt, so an interrupted rollback is safe to retry.
    """
    previous_fact = warehouse.read(FACT)
    withdraw_folders(folders, staging)
    build_wide_mart(read_staged_extracts(staging.snapshot()), warehouse, codes)
    return build_restatement(previous_fact, warehouse.read(FACT))
