"""DuckDB reference queries used in tests to verify the Spark data quality reports."""

from collections.abc import Iterable

from yardflow.entities.sql import YARD_MAP, normalize_code, seconds_between, strip
from yardflow.marts.sql import (
    CARGO_TAGS,
    GATE_ORDERS,
    QUALIFYING_ROWS,
    STAR_MOVES,
    VISITED_LOCATIONS,
    WIDE_MOVES,
)
from yardflow.schemas import (
    NUMBER_WIDTHS,
    STAGING_COLUMNS,
    TEXT_WIDTHS,
    get_extract_schema,
)


def _union(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def _column_profile_sql(table: str, column: str) -> str:
    blank_count = f"count(*) FILTER (trim({column}, ' ') = '')"
    max_length = f"max(length({column}))"
    if column not in TEXT_WIDTHS:
        blank_count = max_length = "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
           ({blank_count})::BIGINT AS blank_count, ({max_length})::INT AS max_length
    FROM {table}
    """


EXTRACT_PROFILE = _union(
    _column_profile_sql(table, column)
    for table in STAGING_COLUMNS
    for column in get_extract_schema(table).names
)

PRIMARY_KEY_VIOLATIONS = _union(f"""
    SELECT '{name}' AS table_name, item_key, if(item_key IS NULL, 'null_key', 'repeated') AS problem,
           count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
    FROM ({query}) whole_row GROUP BY item_key HAVING count(*) > 1 OR item_key IS NULL
    """ for name, query in (("item", "SELECT * FROM item"), ("wide_moves", WIDE_MOVES)))


def _orphaned_values_sql(child: str, column: str, parent: str) -> str:
    key_expr = f"{column}::VARCHAR" if column == "item_key" else normalize_code(column)
    return f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, {key_expr} AS missing_value, count(*) AS row_count
    FROM {child} WHERE {column} IS NOT NULL AND {key_expr} NOT IN (SELECT {key_expr} FROM {parent} WHERE {column} IS NOT NULL)
    GROUP BY missing_value
    """


FOREIGN_KEY_VIOLATIONS = _union(
    [
        *(
            _orphaned_values_sql(child, "item_key", "item")
            for child in STAGING_COLUMNS
            if child not in ("item", "yard_area")
        ),
        _orphaned_values_sql("pregate_transact", "area", "yard_area"),
        _orphaned_values_sql("item_location", "stack", "yard_area"),
    ]
)


def _oversized_values_sql(table: str, column: str, width: int) -> str:
    text_expr = (
        f"abs({column}::HUGEINT)::VARCHAR"
        if column in NUMBER_WIDTHS
        else f"rtrim({column}, ' ')"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, rtrim({column}::VARCHAR, ' ') AS bad_value,
           {width} AS declared_width, length({text_expr})::INT AS actual_width, count(*) AS row_count
    FROM {table} WHERE actual_width > {width} GROUP BY bad_value, actual_width
    """


WIDTH_VIOLATIONS = _union(
    _oversized_values_sql(table, column, width)
    for table, columns in STAGING_COLUMNS.items()
    for column, width in (NUMBER_WIDTHS | TEXT_WIDTHS).items()
    if column in columns
)

CODE_VARIANTS = _union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
           {normalize_code(column)} IN ({codes}) AS sql_match, {strip(column)} IN ({codes}) AS strip_match, count(*) AS row_count
    FROM {table} GROUP BY {column} HAVING sql_match OR strip_match
    """
    for table, column, codes in (
        ("item", "site_id", "'CTL'"),
        ("item", "arr_by", "'T'"),
        ("item", "dep_by", "'T'"),
        ("item", "fel", "'F'"),
        ("item", "hist_flg", "'Y'"),
        ("item", "item_type", "'GP'"),
        ("item", "place_of_receipt", "'CTL', 'KHA'"),
        ("item", "place_of_delivery", "'CTL', 'KHA'"),
        ("pregate_transact", "r_d", "'R', 'D'"),
        ("pregate_transact", "hist_flg", "'Y'"),
    )
)

RECORDING_DELAYS = f"""
SELECT year(exec_ts)::INT AS year, month(exec_ts)::INT AS month, count(*) AS lifts, count(*) - count(upd_ts) AS undated,
       count(*) FILTER (upd_ts < exec_ts) AS early, count(*) FILTER (upd_ts > exec_ts + INTERVAL 1 HOUR) AS over_hour,
       count(*) FILTER (upd_ts > exec_ts + INTERVAL 24 HOUR) AS over_day,
       count(*) FILTER (upd_ts::DATE > last_day(exec_ts)) AS after_month_end,
       max({seconds_between("exec_ts", "upd_ts")}) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM item_location WHERE exec_ts IS NOT NULL) GROUP BY year, month
"""

LOCATION_KEY_CONFLICTS = f"""
SELECT area, region, loc_key, count(*) OVER (PARTITION BY loc_key) > 1 AS shared_key,
       length(loc_key) > 6 AS key_too_long, length(area) > 3 AS area_too_long, visits
FROM ({VISITED_LOCATIONS}) QUALIFY shared_key OR key_too_long OR area_too_long
"""

WIDE_EXCLUSION_REASONS = f"""
WITH with_places AS (SELECT * FROM item WHERE place_of_receipt IS NOT NULL AND place_of_delivery IS NOT NULL),
at_site AS (SELECT * FROM with_places WHERE {normalize_code("site_id")} = 'CTL'),
loaded AS (SELECT * FROM at_site WHERE {normalize_code("fel")} = 'F'),
ordered AS (
    SELECT i.*, {normalize_code("r_d")} AS r_d, {normalize_code("area")} AS area FROM loaded i JOIN pregate_transact o USING (item_key)
    WHERE {normalize_code("o.hist_flg")} = 'Y' AND receival_place IS NOT NULL AND o.place_of_delivery IS NOT NULL
      AND o.r_d IS NOT NULL AND o.area IS NOT NULL
),
on_route AS (
    SELECT * FROM ordered
    WHERE (r_d, {normalize_code("arr_by")}, {normalize_code("place_of_receipt")}, {normalize_code("place_of_delivery")}) = ('R', 'T', 'KHA', 'CTL')
       OR (r_d, {normalize_code("dep_by")}, {normalize_code("place_of_receipt")}, {normalize_code("place_of_delivery")}) = ('D', 'T', 'CTL', 'KHA')
),
stacked AS (
    SELECT item_key, area, {normalize_code("stack")} AS stack FROM on_route JOIN item_location h USING (item_key)
    WHERE h.stack IS NOT NULL
),
mapped AS (SELECT item_key FROM stacked JOIN ({YARD_MAP}) USING (area, stack)),
progress AS (
    SELECT item_key, 1 AS step FROM item UNION ALL SELECT item_key, 2 FROM with_places
    UNION ALL SELECT item_key, 3 FROM at_site UNION ALL SELECT item_key, 4 FROM loaded
    UNION ALL SELECT item_key, 5 FROM ordered UNION ALL SELECT item_key, 6 FROM on_route
    UNION ALL SELECT item_key, 7 FROM stacked UNION ALL SELECT item_key, 8 FROM mapped
)
SELECT item_key, ['missing_place', 'other_site', 'not_full', 'no_order', 'other_route', 'no_history',
                  'no_yard_match', 'included'][max(step)] AS outcome
FROM progress WHERE item_key IS NOT NULL GROUP BY item_key
"""

STAR_FANOUT = f"""
SELECT item_key, count(*) AS item_rows,
       (SELECT count(*) FROM ({CARGO_TAGS}) t WHERE t.item_key = v.item_key) AS list_rows,
       (SELECT count(*) FROM ({GATE_ORDERS}) o WHERE o.item_key = v.item_key) AS order_rows,
       (SELECT count(*) FROM item_location h WHERE h.item_key = v.item_key) AS history_rows,
       (SELECT count(*) FROM ({STAR_MOVES}) m WHERE m.item_key = v.item_key) AS move_rows
FROM ({QUALIFYING_ROWS}) v WHERE item_key IS NOT NULL GROUP BY item_key
"""

MART_RECONCILIATION = f"""
WITH wide AS (
    SELECT DISTINCT item_key, r_d, year(arr_ts)::INT AS year, month(arr_ts)::INT AS month
    FROM ({WIDE_MOVES}) WHERE arr_ts IS NOT NULL
), star AS (
    SELECT DISTINCT item_key, r_d, year(exec_ts)::INT AS year, month(exec_ts)::INT AS month
    FROM ({STAR_MOVES}) WHERE exec_ts IS NOT NULL
), entries AS (
    SELECT year, month, r_d, w.item_key IS NOT NULL AS in_wide, s.item_key IS NOT NULL AS in_star,
           (item_key, r_d) IN (SELECT (item_key, r_d) FROM wide) AS ever_wide,
           (item_key, r_d) IN (SELECT (item_key, r_d) FROM star) AS ever_star
    FROM wide w FULL JOIN star s USING (item_key, r_d, year, month)
)
SELECT year, month, r_d, count(*) FILTER (in_wide) AS wide_visits, count(*) FILTER (in_star) AS star_visits,
       count(*) FILTER (in_wide AND in_star) AS in_both,
       count(*) FILTER (NOT in_star AND ever_star) AS wide_other_month, count(*) FILTER (NOT ever_star) AS wide_only,
       count(*) FILTER (NOT in_wide AND ever_wide) AS star_other_month, count(*) FILTER (NOT ever_wide) AS star_only
FROM entries GROUP BY year, month, r_d
"""
