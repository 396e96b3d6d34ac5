"""Check the raw extracts for orphaned keys, oversized values, code variants and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    interval_literal,
    month_start,
    seconds_between,
    year_and_month,
)
from yardflow.functions.text import code, strip_text
from yardflow.operators import integrity
from yardflow.operators.relational import union_all, union_tables
from yardflow.schemas import (
    DEFAULT_CODES,
    DELIVERY,
    GENERAL_PURPOSE,
    RECEIPT,
    TEXT_WIDTHS,
    BusinessCodes,
    get_staging_schema,
)
from yardflow.sources.extracts import Extracts

# Foreign keys between extracts: (column, parent table, child tables).
FOREIGN_KEYS = (
    (
        "item_key",
        "item",
        (
            "item_location",
            "pregate_transact",
            "item_reefer",
            "item_oog",
            "item_dangerous",
        ),
    ),
    ("area", "yard_area", ("pregate_transact",)),
    ("stack", "yard_area", ("item_location",)),
)


def find_orphaned_values(extracts: Extracts) -> DataFrame:
    """Find visit keys, areas and stacks that are referenced in the extracts but missing from their parent tables."""
    tables, violations = extracts.by_name(), []
    for column, parent, children in FOREIGN_KEYS:
        key_expr = (
            code(column).alias(column) if column in TEXT_WIDTHS else F.col(column)
        )
        child_keys = union_tables(
            {child: tables[child].select(key_expr) for child in children}
        )
        orphans = integrity.find_foreign_key_violations(
            child_keys, tables[parent].select(key_expr), column, per=["table_name"]
        )
        report_columns = {
            "column_name": F.lit(column),
            "missing_value": F.col(column).cast("string"),
        }
        violations.append(
            orphans.withColumns(report_columns).select(
                "table_name", *report_columns, "row_count"
            )
        )
    return union_all(violations)


def find_oversized_values(extracts: Extracts) -> DataFrame:
    """Find values that are too long or too large for the declared staging types."""
    return union_tables(
        {
            table: integrity.find_width_violations(df, get_staging_schema(table))
            for table, df in extracts.by_name().items()
        }
    )


def _count_code_variants(
    df: DataFrame, codes_by_column: dict[str, list[str]]
) -> DataFrame:
    accepted_codes = F.map_from_arrays(
        F.lit(list(codes_by_column)), F.lit(list(codes_by_column.values()))
    )[F.col("column_name")]
    return (
        df.unpivot([], list(codes_by_column), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(
            F.array_contains(accepted_codes, code("raw_value")).alias("sql_match"),
            F.array_contains(accepted_codes, strip_text("raw_value")).alias(
                "strip_match"
            ),
            F.count("*").alias("row_count"),
        )
        .filter(F.col("sql_match") | F.col("strip_match"))
    )


def find_code_variants(
    item: DataFrame, orders: DataFrame, codes: BusinessCodes = DEFAULT_CODES
) -> DataFrame:
    """Find business code variants accepted by the wide mart (`sql_match`) or the star mart (`strip_match`)."""
    places = [codes.site, codes.counterpart]
    item_codes = {
        "site_id": [codes.site],
        "arr_by": [codes.transport],
        "dep_by": [codes.transport],
        "fel": [codes.load],
        "hist_flg": [codes.status],
        "item_type": [GENERAL_PURPOSE],
        "place_of_receipt": places,
        "place_of_delivery": places,
    }
    order_codes = {"r_d": [RECEIPT, DELIVERY], "hist_flg": [codes.status]}
    return union_tables(
        {
            "item": _count_code_variants(item, item_codes),
            "pregate_transact": _count_code_variants(orders, order_codes),
        }
    )


def compute_recording_delays(history: DataFrame) -> DataFrame:
    """Summarise lift recording delays by month, to help size the lookback window for a refresh."""
    delay = F.col("upd_ts") - F.col("exec_ts")
    delay_conditions = {
        "undated": F.col("upd_ts").isNull(),
        "early": delay < interval_literal(0),
        "over_hour": delay > interval_literal(SECONDS_PER_HOUR),
        "over_day": delay > interval_literal(SECONDS_PER_DAY),
        "after_month_end": month_start("upd_ts") > F.col("exec_ts"),
    }
    return (
        history.dropna(subset=["exec_ts"])
        .distinct()
        .groupBy(*year_and_month("exec_ts"))
        .agg(
            F.count("*").alias("lifts"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in delay_conditions.items()
            ),
            F.max(seconds_between("exec_ts", "upd_ts")).alias("max_delay_seconds"),
        )
    )
