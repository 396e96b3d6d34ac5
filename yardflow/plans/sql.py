"""DuckDB reference queries used in tests to verify the output of the mart jobs."""

from yardflow.marts.sql import (
    STAR_FACT,
    STAR_MONTH,
    STAR_MOVES,
    WIDE_MOVES,
    build_wide_fact_sql,
)

FACT_OF_SINGLE_MOVES = build_wide_fact_sql(
    f"SELECT * FROM ({WIDE_MOVES}) QUALIFY count(*) OVER (PARTITION BY item_key) = 1"
)

STAR_MONTHLY_SUMMARY = f"""
WITH moves AS MATERIALIZED ({STAR_MOVES})
SELECT d.*, (SELECT count(*) FROM moves WHERE year(exec_ts) = d.year AND month(exec_ts) = d.month) AS move_rows,
       count(loc_id) AS fact_rows, count(DISTINCT loc_id) AS locations,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sum_duration), 0)::BIGINT AS sum_duration
FROM ({STAR_MONTH}) d LEFT JOIN ({STAR_FACT}) f ON f.date_id = d.date_id
GROUP BY d.date_id, d.year, d.month
"""
