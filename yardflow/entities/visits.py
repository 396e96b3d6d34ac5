"""Container visits. A visit is a single stay of one container at the terminal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.functions.cargo import flag
from yardflow.functions.text import code
from yardflow.operators.relational import count_per_key, keep_max_per_key, flag_rows
from yardflow.operators.skew import HotKeys, salted_join
from yardflow.sources.extracts import Extracts

# Maps each flag column to its cargo list table: refrigerated, out of gauge, dangerous.
CARGO_LISTS = {"is_r": "item_reefer", "is_o": "item_oog", "is_d": "item_dangerous"}

VISIT_CODE_COLUMNS = (
    "item_no",
    "site_id",
    "arr_by",
    "fel",
    "dep_by",
    "place_of_delivery",
    "place_of_receipt",
    "item_type",
    "hist_flg",
)


def latest_rows(item: DataFrame) -> DataFrame:
    """Return the latest row by `upd_ts` for each non-null key, unmodified. The other columns break ties."""
    return keep_max_per_key(
        item.dropna(subset=["item_key"]), ["item_key"], rank_first=["upd_ts"]
    )


def get_current_visits(item: DataFrame) -> DataFrame:
    """Return the latest row for each visit, with normalized codes."""
    return latest_rows(item).withColumns(
        {column: code(column) for column in VISIT_CODE_COLUMNS}
    )


def get_cargo_count_inputs(extracts: Extracts) -> list[DataFrame]:
    """Return one `count_per_key` input per cargo list, with the count column named after the list."""
    return [
        flag_rows(getattr(extracts, table), "item_key", table)
        for table in CARGO_LISTS.values()
    ]


def count_rows_per_visit(extracts: Extracts) -> DataFrame:
    """Count the item, history, gate order and cargo list rows for each key in `item`."""
    counts_df = count_per_key(
        "item_key",
        flag_rows(extracts.item, "item_key", "item_rows"),
        flag_rows(extracts.item_location, "item_key", "history_rows"),
        flag_rows(extracts.pregate_transact, "item_key", "order_rows"),
        *(
            flag_rows(getattr(extracts, table), "item_key", "list_rows")
            for table in CARGO_LISTS.values()
        ),
    )
    return counts_df.filter(F.col("item_rows") > 0)


def with_cargo_flags(
    df: DataFrame, extracts: Extracts, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `is_r`, `is_o` and `is_d`: 1 if the row's key is in that cargo list, otherwise 0.

    The three lists are pre-aggregated to one row per key, so they need a single join and cause no
    fan-out. Pass `hot_keys` if `df` may be skewed on the join key.
    """
    cargo_counts_df = count_per_key("item_key", *get_cargo_count_inputs(extracts))
    return (
        salted_join(df, cargo_counts_df, ["item_key"], hot_keys, "left")
        .withColumns(
            {
                flag_name: flag(F.col(table) > 0)
                for flag_name, table in CARGO_LISTS.items()
            }
        )
        .drop(*CARGO_LISTS.values())
    )
