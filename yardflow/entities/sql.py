"""DuckDB SQL definitions of the entities, used to build the reference queries for tests."""

ITEM_VALUE_COLUMNS = (
    "item_no, site_id, arr_by, arr_ts, fel, dep_ts, dep_by, length, "
    "place_of_delivery, place_of_receipt, item_type, hist_flg"
)
TIEBREAK_ORDER = ", ".join(
    f"{column} DESC NULLS LAST" for column in ITEM_VALUE_COLUMNS.split(", ")
)

TEU = "CASE length WHEN 20 THEN 1 WHEN 40 THEN 2 ELSE 0 END"


def normalize_code(column: str) -> str:
    """Return SQL that uppercases a code and trims trailing spaces."""
    return f"upper(rtrim({column}, ' '))"


def strip(column: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({column}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def in_cargo_list(key: str, cargo_list: str) -> str:
    """Return SQL that evaluates to 1 if the key is in the cargo list, otherwise 0."""
    return f"coalesce({key} IN (SELECT item_key FROM {cargo_list}), false)::INT"


LATEST_ROWS = f"""
SELECT * FROM item WHERE item_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY upd_ts DESC NULLS LAST, {TIEBREAK_ORDER}) = 1
"""

VISITS = f"""
SELECT item_key, {normalize_code("item_no")} AS item_no, {normalize_code("site_id")} AS site_id, {normalize_code("arr_by")} AS arr_by, arr_ts,
       {normalize_code("fel")} AS fel, dep_ts, {normalize_code("dep_by")} AS dep_by, {normalize_code("item_type")} AS item_type, {TEU} AS teu
FROM ({LATEST_ROWS})
"""

YARD_MAP = f"""
SELECT DISTINCT {normalize_code("area")} AS area, {normalize_code("stack")} AS stack, {normalize_code("region")} AS region FROM yard_area
"""

POSITIONS = f"""
SELECT DISTINCT item_key, exec_ts, nullif({normalize_code("stack")}, '') AS stack
FROM item_location WHERE item_key IS NOT NULL AND exec_ts IS NOT NULL
"""

LIFTS = f"SELECT * FROM ({POSITIONS}) WHERE stack IS NOT NULL"

TRANSFERS = f"""
SELECT item_key, lag(stack) OVER (PARTITION BY item_key ORDER BY exec_ts, stack) AS from_stack, stack AS to_stack
FROM ({LIFTS}) QUALIFY from_stack <> to_stack
"""

STACK_STAYS = f"""
WITH steps AS (
    SELECT *, row_number() OVER by_time AS step, lead(exec_ts) OVER by_time AS next_ts,
           stack IS NOT NULL AND stack IS DISTINCT FROM lag(stack) OVER by_time AS starts
    FROM ({POSITIONS}) WINDOW by_time AS (PARTITION BY item_key ORDER BY exec_ts, stack NULLS LAST)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY item_key ORDER BY step)::BIGINT AS stay_no FROM steps
)
SELECT item_key, stay_no, stack, min(exec_ts) AS from_ts, last(next_ts ORDER BY step) AS to_ts, count(*) AS lifts
FROM numbered WHERE stack IS NOT NULL GROUP BY item_key, stay_no, stack
"""
