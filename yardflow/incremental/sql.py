"""DuckDB reference SQL for the version history, used by tests to verify the Spark query."""

from yardflow.entities.sql import TIEBREAK_ORDER, ITEM_VALUE_COLUMNS

VERSION_HISTORY = f"""
WITH saved AS (
    SELECT * FROM item WHERE item_key IS NOT NULL AND upd_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_key, upd_ts ORDER BY {TIEBREAK_ORDER}) = 1
), changes AS (
    SELECT * FROM saved
    QUALIFY ({ITEM_VALUE_COLUMNS}) IS DISTINCT FROM lag(({ITEM_VALUE_COLUMNS})) OVER (PARTITION BY item_key ORDER BY upd_ts)
)
SELECT item_key, {ITEM_VALUE_COLUMNS}, (row_number() OVER by_time)::INT AS version_no, upd_ts AS valid_from,
       lead(upd_ts) OVER by_time AS valid_to, lead(upd_ts) OVER by_time IS NULL AS is_current
FROM changes WINDOW by_time AS (PARTITION BY item_key ORDER BY upd_ts)
"""
