"""DuckDB reference queries used by tests for each stream's expected output once all rows are processed."""

from yardflow.entities.sql import LIFTS, POSITIONS, YARD_MAP, normalize_code

CLEAN_HISTORY = "SELECT DISTINCT * FROM item_location WHERE stack IS NOT NULL"

GATE_THROUGHPUT = f"""
SELECT date_trunc('hour', upd_ts) AS window_start, {normalize_code("o.receival_place")} AS receival_place, {normalize_code("o.r_d")} AS r_d,
       count(*) AS order_count, count(*) FILTER ({normalize_code("fel")} = 'F') AS full_count
FROM (SELECT DISTINCT * FROM pregate_transact) o
WHERE upd_ts IS NOT NULL AND {normalize_code("hist_flg")} = 'Y' AND {normalize_code("o.r_d")} IN ('R', 'D') GROUP BY ALL
"""

AREA_WORKLOAD = f"""
SELECT date_trunc('day', exec_ts) + to_hours(6 * (hour(exec_ts) // 6 - steps_back)) AS window_start, area,
       count(*) AS lifts
FROM (SELECT *, unnest(range(4)) AS steps_back FROM ({LIFTS}))
JOIN (SELECT DISTINCT stack, area FROM ({YARD_MAP}) WHERE area IS NOT NULL) USING (stack) GROUP BY ALL
"""

CURRENT_POSITION = f"""
SELECT item_key, last(stack ORDER BY exec_ts, stack NULLS LAST) AS stack, max(exec_ts) AS last_ts,
       min(exec_ts) AS first_ts
FROM ({POSITIONS}) GROUP BY item_key
"""

HANDLING_SESSIONS = f"""
WITH steps AS (
    SELECT *, exec_ts > lag(exec_ts) OVER (PARTITION BY item_key ORDER BY exec_ts) + INTERVAL 30 MINUTE AS opens
    FROM ({LIFTS})
), numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY item_key ORDER BY exec_ts) AS burst FROM steps)
SELECT item_key, min(exec_ts) AS session_start, max(exec_ts) AS session_end, count(*) AS lifts,
       count(DISTINCT stack) AS stacks
FROM numbered GROUP BY item_key, burst
"""

ORDER_PLACEMENTS = f"""
SELECT o.item_key, order_ts, count(exec_ts) AS lifts, min(exec_ts) AS first_lift_ts,
       first(stack ORDER BY exec_ts, stack) AS first_stack
FROM (
    SELECT DISTINCT item_key, upd_ts AS order_ts FROM pregate_transact
    WHERE {normalize_code("r_d")} = 'R' AND item_key IS NOT NULL AND upd_ts IS NOT NULL
) o
LEFT JOIN ({LIFTS}) l ON l.item_key = o.item_key AND exec_ts BETWEEN order_ts AND order_ts + INTERVAL 2 HOUR
GROUP BY o.item_key, order_ts
"""
