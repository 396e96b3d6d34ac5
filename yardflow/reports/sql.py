"""Brute-force DuckDB SQL reference implementations of the reports, used in tests to verify the Spark queries."""

from yardflow.entities.sql import (
    LIFTS,
    STACK_STAYS,
    TEU,
    TRANSFERS,
    VISITS,
    YARD_MAP,
    normalize_code,
    in_cargo_list,
    seconds_between,
    strip,
)
from yardflow.marts.sql import WIDE_MOVES

DATED_MOVES = f"""
SELECT *, year(arr_ts)::INT AS year, month(arr_ts)::INT AS month, {TEU} AS teu
FROM ({WIDE_MOVES}) WHERE arr_ts IS NOT NULL
"""

THROUGHPUT_ROLLUP = f"""
SELECT ['month', 'year', NULL, 'all'][grouping(year, month) + 1] AS time_level,
       ['area', 'region', NULL, 'all'][grouping(region, area) + 1] AS place_level, year, month, region, area,
       count(*) FILTER (r_d = 'R') AS receipts, count(*) FILTER (r_d = 'D') AS deliveries, sum(teu)::BIGINT AS teu,
       coalesce(sum(exec_time), 0)::BIGINT AS dwell_hours, count(DISTINCT item_key) AS visits
FROM ({DATED_MOVES}) GROUP BY ROLLUP (year, month), ROLLUP (region, area) HAVING count(*) > 0
"""

THROUGHPUT_TREND = f"""
WITH moves AS MATERIALIZED ({DATED_MOVES}), years AS (
    SELECT loc_key, unnest((SELECT list(DISTINCT year) FROM moves)) AS year FROM (SELECT DISTINCT loc_key FROM moves)
), months AS MATERIALIZED (
    SELECT loc_key, year, month, coalesce(sum(teu), 0)::BIGINT AS teu
    FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM years) LEFT JOIN moves USING (loc_key, year, month)
    GROUP BY loc_key, year, month
)
SELECT m.*, p.teu AS prev_month_teu, y.teu AS prev_year_teu,
       (sum(m.teu) OVER (PARTITION BY m.loc_key, m.year ORDER BY m.month))::BIGINT AS ytd_teu,
       (m.teu - y.teu) / nullif(y.teu, 0) AS yoy_growth
FROM months m
LEFT JOIN months p ON p.loc_key = m.loc_key AND p.year * 12 + p.month = m.year * 12 + m.month - 1
LEFT JOIN months y ON y.loc_key = m.loc_key AND y.year = m.year - 1 AND y.month = m.month
"""

CARGO_MIX = f"""
SELECT year, r_d, is_g, is_r, is_o, is_d, count(*) AS boxes, sum(teu)::BIGINT AS teu,
       sum(teu) / nullif(sum(sum(teu)) OVER (PARTITION BY year, r_d), 0) AS teu_share
FROM ({DATED_MOVES}) GROUP BY year, r_d, is_g, is_r, is_o, is_d
"""

GATE_HOUR_PROFILE = f"""
WITH passages AS (
    SELECT site_id, arr_ts AS ts, 1 AS arrival FROM ({VISITS}) WHERE arr_by = 'T' AND arr_ts IS NOT NULL
    UNION ALL
    SELECT site_id, dep_ts, 0 FROM ({VISITS}) WHERE dep_by = 'T' AND dep_ts >= coalesce(arr_ts, dep_ts)
), hours AS (
    SELECT site_id, ts::DATE AS day, isodow(ts) AS weekday, hour(ts) AS hour, sum(arrival) AS came, count(*) AS trucks
    FROM passages GROUP BY ALL
), slots AS (
    SELECT site_id, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour
    FROM (SELECT site_id, unnest(range(168)) AS slot FROM (SELECT DISTINCT site_id FROM passages))
)
SELECT s.*, coalesce(sum(came), 0)::BIGINT AS arrivals, coalesce(sum(trucks - came), 0)::BIGINT AS departures,
       coalesce(max(trucks), 0) AS peak_trucks
FROM slots s LEFT JOIN hours h ON h.site_id IS NOT DISTINCT FROM s.site_id AND h.weekday = s.weekday AND h.hour = s.hour
GROUP BY s.site_id, s.weekday, s.hour
"""

VISIT_MEASURES = f"""
SELECT item_key, arr_ts, dep_ts, printf('%d%02d', year(arr_ts), month(arr_ts)) AS month_key,
       date_diff('hour', date_trunc('hour', arr_ts), date_trunc('hour', dep_ts)) AS dwell_hours,
       {seconds_between("arr_ts", "dep_ts")} AS dwell_seconds, {TEU} AS teu, {in_cargo_list("i.item_key", "item_reefer")} AS is_r,
       {in_cargo_list("i.item_key", "item_oog")} AS is_o, {in_cargo_list("i.item_key", "item_dangerous")} AS is_d,
       coalesce({normalize_code("item_type")} = 'GP', false)::INT AS is_g
FROM item i
"""

DWELL_PERCENTILES = f"""
SELECT year, loc_key, r_d, count(*) AS moves, avg(exec_time) AS mean_hours, max(exec_time) AS max_hours,
       quantile_cont(exec_time, 0.5) AS p50_hours, quantile_cont(exec_time, 0.9) AS p90_hours,
       quantile_cont(exec_time, 0.99) AS p99_hours
FROM ({DATED_MOVES}) WHERE exec_time >= 0 GROUP BY year, loc_key, r_d
"""

DWELL_TIME_OUTLIERS = f"""
WITH dwells AS (SELECT item_key, fel, item_type, {seconds_between("arr_ts", "dep_ts")} AS dwell_seconds FROM ({VISITS})),
quartiles AS (
    SELECT fel, item_type, list(dwell_seconds ORDER BY dwell_seconds) AS ranked,
           ranked[(count(*) + 3) // 4] AS q1, ranked[(3 * count(*) + 3) // 4] AS q3
    FROM dwells WHERE dwell_seconds >= 0 GROUP BY fel, item_type
)
SELECT d.*, q3 + 3 * (q3 - q1) AS limit_seconds, if(dwell_seconds < 0, 'negative', 'long') AS problem
FROM dwells d LEFT JOIN quartiles q ON q.fel IS NOT DISTINCT FROM d.fel AND q.item_type IS NOT DISTINCT FROM d.item_type
WHERE dwell_seconds < 0 OR dwell_seconds > limit_seconds
"""

DAILY_YARD_INVENTORY = f"""
WITH stays AS (SELECT * FROM ({VISITS}) WHERE arr_ts <= coalesce(dep_ts, arr_ts)), days AS (
    SELECT site_id, unnest(generate_series(DATE '2021-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT site_id FROM stays)
), seen AS (
    SELECT d.*, arr_ts::DATE AS came, dep_ts::DATE AS went, came <= day AND (went IS NULL OR went > day) AS present, teu
    FROM days d JOIN stays s ON s.site_id IS NOT DISTINCT FROM d.site_id
)
SELECT site_id, day, count(*) FILTER (came = day) AS arrivals, count(*) FILTER (went = day) AS departures,
       count(*) FILTER (present) AS boxes, sum(if(present, teu, 0))::BIGINT AS teu
FROM seen GROUP BY site_id, day
"""

PEAK_OCCUPANCY = f"""
WITH stays AS (SELECT * FROM ({VISITS}) WHERE arr_ts IS NOT NULL AND (dep_ts IS NULL OR dep_ts > arr_ts)),
changes AS (
    SELECT site_id, arr_ts AS ts, teu, 1 AS boxes, true AS candidate FROM stays
    UNION ALL SELECT site_id, date_trunc('month', arr_ts), 0, 0, true FROM stays
    UNION ALL SELECT site_id, dep_ts, -teu, -1, false FROM stays WHERE dep_ts IS NOT NULL
), stock AS (
    SELECT site_id, year(ts)::INT AS year, month(ts)::INT AS month, (sum(teu) OVER by_time)::BIGINT AS peak_teu,
           ts AS peak_ts, (sum(boxes) OVER by_time)::BIGINT AS boxes_at_peak
    FROM changes WINDOW by_time AS (PARTITION BY site_id ORDER BY ts) QUALIFY candidate
)
SELECT * FROM stock QUALIFY row_number() OVER (PARTITION BY site_id, year, month ORDER BY peak_teu DESC, peak_ts) = 1
"""

LONG_STAY_AGING = f"""
SELECT site_id, fel,
       CASE WHEN age <= 3 THEN '0-3' WHEN age <= 7 THEN '4-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30'
            ELSE '31+' END AS age_band,
       count(*) AS boxes, sum(teu)::BIGINT AS teu, min(arr_ts) AS oldest_arr_ts
FROM (SELECT *, TIMESTAMP '2023-12-01' AS cut_off, {seconds_between("arr_ts", "cut_off")} // 86400 AS age FROM ({VISITS}))
WHERE arr_ts <= cut_off AND (dep_ts IS NULL OR dep_ts > cut_off) GROUP BY ALL
"""

YARD_POSITION_SNAPSHOTS = f"""
WITH present AS (
    SELECT * FROM (
        SELECT *, unnest(generate_series(DATE '2021-02-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS snapshot_ts
        FROM ({VISITS})
    ) WHERE arr_ts <= snapshot_ts AND (dep_ts IS NULL OR dep_ts > snapshot_ts)
)
SELECT snapshot_ts, p.item_key, stack, exec_ts AS lift_ts
FROM present p LEFT JOIN ({LIFTS}) l ON l.item_key = p.item_key AND exec_ts <= snapshot_ts
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, p.item_key ORDER BY exec_ts DESC, stack DESC) = 1
"""

STACK_FLOWS = f"""
SELECT from_stack, to_stack, count(*) AS transfers, count(DISTINCT item_key) AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stack) AS share
FROM ({TRANSFERS}) GROUP BY from_stack, to_stack
"""

REHANDLE_RATES = f"""
WITH steps AS (
    SELECT v.item_key, dep_ts, item_type,
           stack <> lag(stack) OVER (PARTITION BY v.item_key ORDER BY exec_ts, stack) AS shifted
    FROM ({VISITS}) v LEFT JOIN ({LIFTS}) l ON l.item_key = v.item_key AND exec_ts BETWEEN arr_ts AND dep_ts
    WHERE dep_ts >= arr_ts
), per_visit AS (SELECT item_key, dep_ts, item_type, count(*) FILTER (shifted) AS shifts FROM steps GROUP BY ALL)
SELECT year(dep_ts)::INT AS year, month(dep_ts)::INT AS month, item_type, count(*) AS visits,
       count(*) FILTER (shifts > 0) AS rehandled_visits, sum(shifts)::BIGINT AS rehandles,
       max(shifts) AS max_rehandles, avg(shifts) AS rate
FROM per_visit GROUP BY ALL
"""

BUSIEST_STACKS = f"""
SELECT year, month, region,
       (row_number() OVER (PARTITION BY year, month, region ORDER BY lifts DESC, stack))::INT AS place,
       stack, lifts, visits
FROM (
    SELECT year(exec_ts)::INT AS year, month(exec_ts)::INT AS month, region, stack, count(*) AS lifts,
           count(DISTINCT item_key) AS visits
    FROM ({LIFTS}) JOIN (SELECT DISTINCT stack, region FROM ({YARD_MAP}) WHERE region IS NOT NULL) USING (stack)
    GROUP BY ALL
) QUALIFY place <= 3
"""

IDLE_STACKS = f"""
WITH usage AS (
    SELECT stack, count(*) AS lifts, min(exec_ts) AS first_ts, max(exec_ts) AS last_ts FROM ({LIFTS}) GROUP BY stack
), gaps AS (
    SELECT stack, exec_ts AS idle_from, lead(exec_ts) OVER (PARTITION BY stack ORDER BY exec_ts) AS idle_to
    FROM (SELECT DISTINCT stack, exec_ts FROM ({LIFTS})) QUALIFY idle_to IS NOT NULL
), longest AS (
    SELECT * FROM gaps
    QUALIFY row_number() OVER (PARTITION BY stack ORDER BY epoch_us(idle_from) - epoch_us(idle_to), idle_from) = 1
)
SELECT stack, coalesce(lifts, 0) AS lifts, first_ts, last_ts, idle_from,
       {seconds_between("idle_from", "idle_to")} AS idle_seconds
FROM (SELECT DISTINCT stack FROM ({YARD_MAP}) WHERE stack <> '')
LEFT JOIN usage USING (stack) LEFT JOIN longest USING (stack)
"""


def _next_lift_sql(ts_col: str) -> str:
    return f"""(
        SELECT min({{'ts': exec_ts, 'stack': {strip("stack")}}}) FROM item_location h
        WHERE h.item_key = i.item_key AND stack IS NOT NULL AND exec_ts > i.{ts_col}
    )"""


NEXT_STACKS = f"""
SELECT item_key, arr_ts, dep_ts, came.stack AS arr_stack, came.ts AS arr_stack_ts,
       went.stack AS dep_stack, went.ts AS dep_stack_ts
FROM (SELECT *, {_next_lift_sql("arr_ts")} AS came, {_next_lift_sql("dep_ts")} AS went FROM item i)
"""

MISPLACED_CONTAINERS = f"""
WITH yard AS (SELECT * FROM ({YARD_MAP}) WHERE area <> ''), orders AS (
    SELECT DISTINCT item_key, {normalize_code("area")} AS area FROM pregate_transact WHERE {normalize_code("hist_flg")} = 'Y'
), stacked AS (SELECT DISTINCT item_key, {normalize_code("stack")} AS stack FROM item_location)
SELECT item_key, o.area, count(DISTINCT s.stack) AS stacks, list_sort(list_distinct(list(y.area))) AS actual_areas,
       o.area IN (SELECT area FROM yard) AS area_known
FROM orders o JOIN stacked s USING (item_key) LEFT JOIN yard y ON y.stack = s.stack
WHERE o.area <> '' AND s.stack <> ''
GROUP BY item_key, o.area HAVING count(*) FILTER (y.area = o.area) = 0
"""

DANGEROUS_CARGO_NEIGHBOURS = f"""
WITH stays AS MATERIALIZED (
    SELECT *, {in_cargo_list("s.item_key", "item_dangerous")} AS is_d, {in_cargo_list("s.item_key", "item_reefer")} AS is_r
    FROM ({STACK_STAYS}) s WHERE to_ts > from_ts
)
SELECT d.item_key, d.stay_no, d.stack, d.from_ts, d.to_ts, count(DISTINCT n.item_key) AS neighbours,
       count(DISTINCT n.item_key) FILTER (n.is_d = 1) AS dangerous_neighbours,
       count(DISTINCT n.item_key) FILTER (n.is_r = 1) AS reefer_neighbours
FROM stays d
LEFT JOIN stays n ON n.stack = d.stack AND n.item_key <> d.item_key AND n.from_ts < d.to_ts AND d.from_ts < n.to_ts
WHERE d.is_d = 1 GROUP BY ALL
"""

CONTAINER_TURNAROUND = f"""
SELECT item_key, item_no, (row_number() OVER chain)::INT AS visit_no, lag(item_key) OVER chain AS prev_item_key,
       {seconds_between("lag(if(dep_ts >= arr_ts, dep_ts, NULL)) OVER chain", "arr_ts")} AS away_seconds,
       EXISTS (SELECT 1 FROM ({VISITS}) e WHERE e.item_no = v.item_no AND e.dep_ts > v.arr_ts
               AND (e.arr_ts < v.arr_ts OR e.arr_ts = v.arr_ts AND e.item_key < v.item_key)) AS is_overlap
FROM ({VISITS}) v WHERE arr_ts IS NOT NULL AND item_no <> ''
WINDOW chain AS (PARTITION BY item_no ORDER BY arr_ts, item_key)
"""

CONTAINER_IDENTITY_GROUPS = f"""
WITH RECURSIVE ties AS (
    SELECT DISTINCT item_key, nullif({normalize_code("item_no")}, '') AS number
    FROM (SELECT item_key, item_no FROM item UNION ALL SELECT item_key, item_no FROM pregate_transact)
    WHERE item_key IS NOT NULL
), reached AS (
    SELECT item_key, item_key AS other FROM ties
    UNION
    SELECT r.item_key, b.item_key FROM reached r JOIN ties a ON a.item_key = r.other JOIN ties b ON b.number = a.number
), groups AS (SELECT item_key, min(other) AS group_key, count(*) AS group_visits FROM reached GROUP BY item_key)
SELECT item_key, group_key, group_visits, group_numbers
FROM groups JOIN (
    SELECT group_key, count(DISTINCT number) AS group_numbers FROM groups JOIN ties USING (item_key) GROUP BY group_key
) USING (group_key)
"""

STORAGE_DAY_ACCRUAL = f"""
WITH days AS (
    SELECT *, unnest(generate_series(arr_ts::DATE, least(dep_ts::DATE, DATE '2023-12-31'), INTERVAL 1 DAY)) AS day
    FROM ({VISITS}) WHERE arr_ts <= coalesce(dep_ts, arr_ts)
)
SELECT site_id, fel, year(day)::INT AS year, month(day)::INT AS month,
       CASE WHEN day::DATE - arr_ts::DATE < 5 THEN 'free' WHEN day::DATE - arr_ts::DATE < 14 THEN 'standard'
            ELSE 'penalty' END AS tier, dep_ts IS NULL AS is_open,
       count(DISTINCT item_key) AS visits, count(*) AS box_days, sum(teu)::BIGINT AS teu_days
FROM days GROUP BY ALL
"""

STACK_OCCUPANCY = f"""
WITH stays AS (
    SELECT stack, from_ts, least(coalesce(s.to_ts, dep_ts), TIMESTAMP '2024-01-01') AS ends,
           s.to_ts IS NULL AND dep_ts IS NULL AS is_open
    FROM ({STACK_STAYS}) s LEFT JOIN ({VISITS}) USING (item_key) WHERE item_key <> 9999
), months AS (
    SELECT *, unnest(range(date_trunc('month', from_ts), ends, INTERVAL 1 MONTH)) AS opens
    FROM stays WHERE ends > from_ts
), entries AS (
    SELECT stack, opens, is_open, {seconds_between("greatest(from_ts, opens)", "least(ends, opens + INTERVAL 1 MONTH)")} AS held
    FROM months
    UNION ALL
    SELECT stack, date_trunc('month', exec_ts), NULL, NULL
    FROM ({LIFTS}) WHERE item_key = 9999 AND exec_ts < TIMESTAMP '2024-01-01'
)
SELECT stack, year(opens)::INT AS year, month(opens)::INT AS month, count(held) AS stays,
       coalesce(sum(held), 0)::BIGINT AS box_seconds,
       coalesce(sum(held) FILTER (is_open), 0)::BIGINT AS open_box_seconds,
       count(*) - count(held) AS unidentified_lifts,
       box_seconds / {seconds_between("opens", "opens + INTERVAL 1 MONTH")} AS mean_boxes
FROM entries GROUP BY stack, opens
"""


def _to_single_byte_sql(expr: str) -> str:
    """Return SQL that replaces each non-ASCII character with `?`, because DuckDB measures edit distance in bytes."""
    return f"regexp_replace({expr}, '[^[:ascii:]]', '?', 'g')"


GATE_NUMBER_ERRORS = f"""
WITH checked AS (
    SELECT {normalize_code("receival_place")} AS gate, year(upd_ts)::INT AS year, month(upd_ts)::INT AS month,
           nullif({normalize_code("o.item_no")}, '') AS keyed,
           levenshtein({_to_single_byte_sql("keyed")}, {_to_single_byte_sql("v.item_no")}) <= 2 AS is_near,
           CASE WHEN keyed IS NULL THEN 'missing' WHEN keyed = v.item_no THEN 'correct'
                WHEN keyed IN (SELECT item_no FROM ({VISITS})) THEN 'other'
                WHEN is_near THEN 'mistyped' ELSE 'unknown' END AS outcome
    FROM (SELECT DISTINCT * FROM pregate_transact) o JOIN ({VISITS}) v USING (item_key) WHERE v.item_no <> ''
)
SELECT gate, year, month, count(*) AS gate_orders, count(*) FILTER (outcome = 'missing') AS missing,
       count(*) FILTER (outcome = 'mistyped') AS mistyped, count(*) FILTER (outcome = 'other') AS other_container,
       count(*) FILTER (outcome = 'unknown') AS unknown,
       count(*) FILTER (outcome = 'other' AND is_near) AS mistyped_as_other,
       avg((outcome <> 'correct')::INT) AS error_rate
FROM checked GROUP BY gate, year, month
"""
