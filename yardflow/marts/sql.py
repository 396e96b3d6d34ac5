"""DuckDB reference SQL for the marts, written with plain joins. Tests compare the Spark queries against it."""

from yardflow.entities.sql import (
    TEU,
    YARD_MAP,
    normalize_code,
    in_cargo_list,
    seconds_between,
    strip,
)

WIDE_MOVES = f"""
SELECT DISTINCT i.item_key, {normalize_code("o.r_d")} AS r_d,
       date_trunc('second', i.arr_ts) AS arr_ts, date_trunc('second', i.dep_ts) AS dep_ts,
       date_diff('hour', date_trunc('hour', i.arr_ts), date_trunc('hour', i.dep_ts)) AS exec_time, i.length,
       replace(concat(y.region, y.area), ' ', '') AS loc_key, y.area, y.region,
       {in_cargo_list("i.item_key", "item_reefer")} AS is_r, {in_cargo_list("i.item_key", "item_oog")} AS is_o,
       {in_cargo_list("i.item_key", "item_dangerous")} AS is_d, coalesce({normalize_code("i.item_type")} = 'GP', false)::INT AS is_g
FROM item i
JOIN pregate_transact o ON o.item_key = i.item_key
JOIN item_location h ON h.item_key = i.item_key
JOIN ({YARD_MAP}) y ON y.area = {normalize_code("o.area")} AND y.stack = {normalize_code("h.stack")}
WHERE o.receival_place IS NOT NULL AND o.place_of_delivery IS NOT NULL
  AND {normalize_code("i.site_id")} = 'CTL' AND {normalize_code("i.fel")} = 'F' AND {normalize_code("o.hist_flg")} = 'Y'
  AND CASE {normalize_code("o.r_d")}
      WHEN 'R' THEN {normalize_code("i.arr_by")} = 'T'
           AND {normalize_code("i.place_of_receipt")} = 'KHA' AND {normalize_code("i.place_of_delivery")} = 'CTL'
      WHEN 'D' THEN {normalize_code("i.dep_by")} = 'T'
           AND {normalize_code("i.place_of_receipt")} = 'CTL' AND {normalize_code("i.place_of_delivery")} = 'KHA'
      END
"""

VISITED_LOCATIONS = f"""
SELECT replace(concat(y.region, y.area), ' ', '') AS loc_key, y.area, y.region, count(DISTINCT o.item_key) AS visits
FROM pregate_transact o
JOIN item_location h ON h.item_key = o.item_key
JOIN ({YARD_MAP}) y ON y.area = {normalize_code("o.area")} AND y.stack = {normalize_code("h.stack")}
WHERE o.receival_place IS NOT NULL AND o.place_of_delivery IS NOT NULL AND o.r_d IS NOT NULL
GROUP BY y.area, y.region
"""

WIDE_LOCATION = f"SELECT loc_key, area, region FROM ({VISITED_LOCATIONS})"


def _sum_if_sql(name: str, value: str, condition: str) -> str:
    return f"sum(if({condition}, {value}, 0))::BIGINT AS {name}"


def _teu_by_length_sql(prefix: str, condition: str) -> str:
    return ", ".join(
        _sum_if_sql(f"{prefix}_{length}", TEU, f"{condition} AND length = {length}")
        for length in (20, 40)
    )


def build_wide_fact_sql(moves_sql: str) -> str:
    """Build the SQL that aggregates the result of `moves_sql` into the wide fact table."""
    is_receipt, is_delivery = "r_d = 'R'", "r_d = 'D'"
    cargo_measures = ", ".join(
        _teu_by_length_sql(
            f"quantity_{cargo_class}_{direction}",
            f"{condition} AND is_{cargo_class[0]} = 1",
        )
        for cargo_class in ("gen", "ree", "oog", "dan")
        for direction, condition in (("r", is_receipt), ("d", is_delivery))
    )
    return f"""
    SELECT month(arr_ts)::INT AS month, year(arr_ts)::INT AS year, loc_key,
           {_teu_by_length_sql("quantity_r", is_receipt)}, {_sum_if_sql("total_cont_r", "1", is_receipt)},
           {_sum_if_sql("total_quantity_r", TEU, is_receipt)}, {_sum_if_sql("sum_exec_r", "exec_time", is_receipt)},
           {_teu_by_length_sql("quantity_d", is_delivery)}, {_sum_if_sql("total_quantity_d", TEU, is_delivery)},
           {_sum_if_sql("total_cont_d", "1", is_delivery)}, {_sum_if_sql("sum_exec_d", "exec_time", is_delivery)}, {cargo_measures}
    FROM ({moves_sql}) GROUP BY ALL ORDER BY year NULLS FIRST, month, loc_key
    """


WIDE_FACT = build_wide_fact_sql(WIDE_MOVES)

QUALIFYING_ROWS = f"""
SELECT item_key, item_no, length, arr_ts, dep_ts FROM item
WHERE {strip("site_id")} = 'CTL' AND {strip("arr_by")} = 'T' AND {strip("hist_flg")} = 'Y' AND {strip("fel")} = 'F'
"""

CARGO_TAGS = """
SELECT item_key, 'R' AS tag FROM item_reefer
UNION ALL SELECT item_key, 'D' FROM item_dangerous
UNION ALL SELECT item_key, 'O' FROM item_oog
"""

CLASSIFIED_CARGO = f"""
SELECT v.*, coalesce(t.tag, 'G') AS item_type
FROM ({QUALIFYING_ROWS}) v
LEFT JOIN (SELECT item_key, tag FROM ({CARGO_TAGS}) JOIN ({QUALIFYING_ROWS}) USING (item_key)) t USING (item_key)
"""

GATE_ORDERS = f"""
SELECT * FROM (SELECT item_key, {strip("r_d")} AS r_d, {strip("area")} AS area FROM pregate_transact)
WHERE r_d IN ('R', 'D')
"""

GATE_EVENTS = f"""
SELECT item_key, item_no, length, area, r_d, {seconds_between("arr_ts", "dep_ts")} AS duration,
       if(r_d = 'R', arr_ts, dep_ts) AS exec_ts, item_type
FROM ({CLASSIFIED_CARGO}) JOIN ({GATE_ORDERS}) USING (item_key)
"""

STAR_MOVES = f"""
SELECT item_key, item_no, length, area, {strip("h.stack")} AS stack, r_d, duration, e.exec_ts, item_type
FROM ({GATE_EVENTS}) e JOIN item_location h USING (item_key)
"""

MOVES_AT_NEXT_STACK = f"""
SELECT *, (SELECT {strip("h.stack")} FROM item_location h
           WHERE h.item_key = e.item_key AND h.exec_ts > e.exec_ts AND h.stack IS NOT NULL
           ORDER BY h.exec_ts, 1 LIMIT 1) AS stack
FROM ({GATE_EVENTS}) e
"""

STAR_LOCATION = f"""
SELECT row_number() OVER (ORDER BY stack NULLS FIRST, area NULLS FIRST, region NULLS FIRST) AS loc_id, *
FROM (SELECT DISTINCT {strip("stack")} AS stack, {strip("area")} AS area, {strip("region")} AS region FROM yard_area)
"""

STAR_MONTH = f"""
SELECT printf('%d%02d', year, month) AS date_id, year::INT AS year, month::INT AS month
FROM (SELECT year, unnest(range(1, 13)) AS month
      FROM (SELECT DISTINCT year(exec_ts) AS year FROM ({STAR_MOVES}) WHERE exec_ts IS NOT NULL))
"""


def _build_star_fact_sql(moves_sql: str, instant: str = "") -> str:
    return f"""
    SELECT {instant} printf('%d%02d', year(exec_ts), month(exec_ts)) AS date_id, l.*, r_d, length, item_type,
           count(*) AS quantity, sum(duration)::BIGINT AS sum_duration
    FROM ({moves_sql}) m
    JOIN ({STAR_LOCATION}) l ON l.area IS NOT DISTINCT FROM m.area AND l.stack IS NOT DISTINCT FROM m.stack
    WHERE exec_ts IS NOT NULL GROUP BY ALL
    """


STAR_FACT = _build_star_fact_sql(STAR_MOVES)
STAR_FACT_BY_TIMESTAMP = _build_star_fact_sql(STAR_MOVES, instant="exec_ts,")
STAR_FACT_NEXT_STACK = _build_star_fact_sql(MOVES_AT_NEXT_STACK)
