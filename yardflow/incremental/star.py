"""Incremental loading of deliveries into a stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.incremental.keyed import key_partition
from yardflow.marts import star
from yardflow.operators.dimensions import month_calendar
from yardflow.operators.integrity import (
    find_primary_key_violations,
    require_no_violations,
)
from yardflow.operators.relational import sum_measures, project_to_schema
from yardflow.plans.star_mart import (
    FACT,
    LOCATIONS,
    MONTHS,
    check_star_keys,
    get_delivery_marker,
    read_mart_table,
)
from yardflow.schemas import DEFAULT_CODES, BusinessCodes
from yardflow.sources.extracts import Extracts
from yardflow.sources.scratch import materialize, scratch_scope
from yardflow.sources.store import Snapshot, TableStore, get_affected_partitions


def _align_to_stored_schema(df: DataFrame, snapshot: Snapshot, table: str) -> DataFrame:
    """Project mart rows onto the table's stored schema, if any, which a data dictionary may have defined."""
    return project_to_schema(df, snapshot.schemas()[table]) if table in snapshot else df


@scratch_scope()
def extend_locations(yard_area_df: DataFrame, warehouse: TableStore) -> None:
    """Append new yard map locations to the location dimension. Existing locations keep their `loc_id`."""
    snapshot = warehouse.snapshot()
    new_locations_df = materialize(
        star.build_location_dimension(
            yard_area_df,
            read_mart_table(snapshot, LOCATIONS) if LOCATIONS in snapshot else None,
        )
    )
    if LOCATIONS in snapshot and new_locations_df.isEmpty():
        return
    with warehouse.update() as txn:
        txn.append(LOCATIONS, _align_to_stored_schema(new_locations_df, txn, LOCATIONS))
        require_no_violations(
            {
                f"primary key of {LOCATIONS}": find_primary_key_violations(
                    txn.read(LOCATIONS), "loc_id"
                )
            }
        )


class FactMerger:
    """Merges each delivery of position history into the star fact table exactly once.

    The fact is additive over history rows, so each delivery's increment can be computed independently.
    The other six extracts are joined once at initialization and materialized in key range partitions,
    so a delivery reads only the partitions containing its visits.
    """

    def __init__(
        self,
        extracts: Extracts,
        warehouse: TableStore,
        codes: BusinessCodes = DEFAULT_CODES,
    ) -> None:
        extend_locations(extracts.yard_area, warehouse)
        events = star.build_gate_events(extracts, codes)
        partitioned_df = (
            events.rows.drop("item_no")
            .withColumn("key_part", key_partition())
            .hint("rebalance", "key_part")
        )
        self._events = star.GateEvents(
            materialize(partitioned_df, partition_by="key_part"), events.heavy
        )
        self._warehouse = warehouse

    def _events_for(self, history_df: DataFrame) -> star.GateEvents:
        partition_filter = F.col("key_part").isin(
            get_affected_partitions(history_df, key_partition())
        )
        return star.GateEvents(
            self._events.rows.filter(partition_filter), self._events.heavy
        )

    @scratch_scope()
    def merge(self, history_df: DataFrame, delivery_id: str, batch_id: int = 0) -> bool:
        """Merge a delivery and return True, or return False if it was already applied.

        The fact, month dimension and delivery marker are committed atomically, so an interrupted
        merge is safe to retry. Streams identify their micro-batches with `batch_id`.
        """
        delivery_marker = get_delivery_marker(delivery_id)
        if self._warehouse.snapshot().has_applied(delivery_marker, batch_id):
            return False
        year = F.floor(F.col("date_id").cast("int") / 100).cast("int").alias("year")
        with self._warehouse.update() as txn:
            if FACT in txn and "exec_ts" in read_mart_table(txn, FACT).columns:
                raise ValueError("only a fact by month can be merged into")
            locations_df = read_mart_table(txn, LOCATIONS)
            increment_df = materialize(
                star.build_star_fact(
                    self._events_for(history_df), history_df, locations_df
                )
            )
            years_df = increment_df.select(year)
            if MONTHS in txn:
                years_df = years_df.union(read_mart_table(txn, MONTHS).select("year"))
            txn.replace(
                MONTHS, _align_to_stored_schema(month_calendar(years_df), txn, MONTHS)
            )
            check_star_keys(increment_df, locations_df, read_mart_table(txn, MONTHS))
            changes_df = _align_to_stored_schema(increment_df, txn, FACT)
            txn.merge(
                FACT,
                changes_df,
                year,
                lambda df: _align_to_stored_schema(
                    sum_measures(df, star.FACT_MEASURES), txn, FACT
                ),
            )
            txn.mark_applied(delivery_marker, batch_id)
        return True
