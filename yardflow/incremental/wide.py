"""Incremental refresh of the stored wide fact table."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.functions.clock import month_number, month_number_of
from yardflow.incremental.keyed import build_key_range_filter
from yardflow.marts.wide import FACT_KEYS, FACT_MEASURES, wide_fact, wide_moves
from yardflow.operators.relational import join_null_safe, union_all
from yardflow.schemas import DEFAULT_CODES, BusinessCodes
from yardflow.sources.extracts import Extracts
from yardflow.sources.store import TableStore, get_affected_partitions

FACT_BY_MONTH_TABLE = "wide_fact_by_month"


def store_wide_fact(
    extracts: Extracts, warehouse: TableStore, codes: BusinessCodes = DEFAULT_CODES
) -> None:
    """Rebuild the fact table from all moves, partitioned by month to allow incremental refreshes."""
    with warehouse.update() as update:
        update.replace(
            FACT_BY_MONTH_TABLE,
            wide_fact(wide_moves(extracts, codes)),
            month_number("year", "month"),
        )


def _build_arrival_filter(months: list[int]) -> Column:
    """Build a filter for `arr_ts` in `months`, with one range predicate per run of consecutive months."""
    month_indices = {month // 100 * 12 + month % 100 - 1 for month in months if month}
    next_indices = {month_index + 1 for month_index in month_indices}

    def month_start(month_index: int) -> Column:
        return F.make_date(
            F.lit(month_index // 12), F.lit(month_index % 12 + 1), F.lit(1)
        ).cast("timestamp_ntz")

    arrival_ts = F.col("arr_ts")
    bounds = zip(
        sorted(month_indices - next_indices),
        sorted(next_indices - month_indices),
        strict=True,
    )
    predicates = (
        (arrival_ts >= month_start(start)) & (arrival_ts < month_start(end))
        for start, end in bounds
    )
    return reduce(operator.or_, predicates, arrival_ts.isNull() & F.lit(0 in months))


def filter_by_arrival_month(extracts: Extracts, months: list[int]) -> Extracts:
    """Filter visits by arrival month and other keyed extracts by those visits' key ranges. Both filters are pushed down."""
    item_df = extracts.item.filter(_build_arrival_filter(months))
    key_range_filter = build_key_range_filter(item_df)
    filtered_extracts = {
        name: df.filter(key_range_filter)
        for name, df in extracts.by_name().items()
        if "item_key" in df.columns
    }
    return extracts.replace(**filtered_extracts).replace(item=item_df)


def refresh_wide_fact(
    extracts: Extracts,
    new_rows: Iterable[DataFrame],
    warehouse: TableStore,
    codes: BusinessCodes = DEFAULT_CODES,
) -> list[int]:
    """Recompute the arrival-month partitions of visits with new rows and return the months as YYYYMM integers.

    `new_rows` are the rows added to any keyed extracts since the last run; `extracts` includes them.
    Distinct move counts are not additive, so each affected partition is overwritten, which also makes
    the refresh idempotent. If the yard map changes, run a full rebuild with `store_wide_fact` instead.
    """
    changed_keys = union_all(df.select("item_key") for df in new_rows).distinct()
    candidate_items = extracts.item.filter(build_key_range_filter(changed_keys))
    arrivals = (
        candidate_items.select("item_key", month_number_of("arr_ts").alias("month"))
        .dropna()
        .distinct()
    )
    months = sorted(
        get_affected_partitions(
            arrivals.join(changed_keys, "item_key", "left_semi"), arrivals["month"]
        )
    )
    if months:
        fact_df = wide_fact(
            wide_moves(filter_by_arrival_month(extracts, months), codes)
        )
        with warehouse.update() as update:
            update.replace_parts(
                FACT_BY_MONTH_TABLE, fact_df, month_number("year", "month"), months
            )
    return months


def classify_fact_changes(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Label each row of a refreshed fact table as 'new', 'updated' or 'same' relative to a previous snapshot."""
    measures = F.struct(*FACT_MEASURES)
    change_type = (
        F.when(F.col("earlier").isNull(), "new")
        .when(F.col("earlier") == measures, "same")
        .otherwise("updated")
    )
    previous_measures = previous_df.select(*FACT_KEYS, measures.alias("earlier"))
    return join_null_safe(current_df, previous_measures, FACT_KEYS, "left").select(
        *current_df.columns, change_type.alias("change")
    )
