"""Publish staging and the star mart as catalog tables, for tools that access tables only by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from yardflow.plans.star_mart import FACT, LOCATIONS, MONTHS, MOVES, build_star_mart
from yardflow.schemas import (
    DEFAULT_CODES,
    STAGING_COLUMNS,
    BusinessCodes,
    get_extract_schema,
)
from yardflow.session import run_concurrently
from yardflow.sources.extracts import read_staged_extracts
from yardflow.sources.metastore import Namespace
from yardflow.sources.store import TableStore


def append_delivery(
    delivery: Mapping[str, DataFrame], delivery_id: str, staging: Namespace
) -> None:
    """Create the seven staging tables if they don't exist, and idempotently append the extracts unchanged."""

    def stage_table(table: str) -> None:
        staging.create(table, get_extract_schema(table))
        if table in delivery:
            staging.append(table, delivery[table], delivery_id)

    if unknown_tables := delivery.keys() - STAGING_COLUMNS.keys():
        raise ValueError(f"no extract is named {sorted(unknown_tables)}")
    run_concurrently(staging.spark, stage_table, STAGING_COLUMNS)


def publish_star_mart(
    delivery: Mapping[str, DataFrame],
    delivery_id: str,
    staging: Namespace,
    warehouse: Namespace,
    codes: BusinessCodes = DEFAULT_CODES,
) -> None:
    """Append a delivery to staging, rebuild the mart from the staging tables, and publish it to the catalog.

    The mart is written and its keys are validated before any catalog entry points to it. Each table
    is then swapped atomically, dimensions first and the fact table last.
    """
    append_delivery(delivery, delivery_id, staging)
    moves_store = TableStore(staging.spark, staging.location)
    mart_store = TableStore(staging.spark, warehouse.location)
    build_star_mart(read_staged_extracts(staging), moves_store, mart_store, codes)
    staging.publish(moves_store.snapshot(), MOVES)
    for table in (LOCATIONS, MONTHS, FACT):
        warehouse.publish(mart_store.snapshot(), table)
