"""DuckDB reference queries for the staging steps. Tests compare the Spark results against these."""

from yardflow.schemas import (
    NUMBER_WIDTHS,
    REQUIRED_COLUMNS,
    STAGING_COLUMNS,
    TEXT_WIDTHS,
)


def _not_null_predicate(table: str) -> str:
    return (
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS.get(table, ()))
        or "true"
    )


def _cleaned_table_sql(table: str, predicate: str = "true") -> str:
    truncate_timestamps = "REPLACE (date_trunc('second', arr_ts) AS arr_ts, date_trunc('second', dep_ts) AS dep_ts)"
    return f"""
    SELECT {", ".join(STAGING_COLUMNS[table])}
    FROM (SELECT DISTINCT * {truncate_timestamps if table == "item" else ""} FROM {table} WHERE {_not_null_predicate(table)} AND {predicate})
    """


STAGED_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS table_name, * FROM ({_cleaned_table_sql(table)})"
    for table in STAGING_COLUMNS
)


def _low_key_reconciliation_sql(table: str) -> str:
    is_low_key = (
        "false" if table == "yard_area" else "coalesce(item_key < 10000000, false)"
    )
    retained_count = (
        f"(SELECT count(*) FROM ({_cleaned_table_sql(table, 'NOT ' + is_low_key)}))"
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) FILTER (NOT ({_not_null_predicate(table)})) AS dropped_null,
           count(*) FILTER ({_not_null_predicate(table)} AND {is_low_key}) AS dropped_low_key,
           count(*) FILTER ({_not_null_predicate(table)} AND NOT {is_low_key}) - {retained_count} AS dropped_repeat, {retained_count} AS rows_kept
    FROM {table}
    """


LOW_KEY_RECONCILIATION = " UNION ALL ".join(
    map(_low_key_reconciliation_sql, STAGING_COLUMNS)
)

_ITEM_TEXT_COLUMNS = [name for name in STAGING_COLUMNS["item"] if name in TEXT_WIDTHS]
_TOO_WIDE_PREDICATE = " OR ".join(
    [f"length(rtrim({name}, ' ')) > {TEXT_WIDTHS[name]}" for name in _ITEM_TEXT_COLUMNS]
    + [
        f"abs({name}::HUGEINT) >= {10**digits}"
        for name, digits in NUMBER_WIDTHS.items()
    ]
)
_TRIMMED_COLUMNS = ", ".join(
    f"rtrim({name}, ' ') AS {name}" for name in _ITEM_TEXT_COLUMNS
)

VISITS_WITHIN_WIDTH_LIMITS = f"SELECT * REPLACE ({_TRIMMED_COLUMNS}) FROM ({_cleaned_table_sql('item')}) WHERE ({_TOO_WIDE_PREDICATE}) IS NOT TRUE"


def _clean_text_sql(column: str) -> str:
    return f"""nullif(replace(replace(replace({column}, chr(10), chr(13) || chr(10)), '_x000D_', ''), '"', ''), 'null')"""


_CLEANED_CELLS = ", ".join(
    f"{_clean_text_sql(name)} AS {name}" for name in (*_ITEM_TEXT_COLUMNS, "remarks")
)

CLEANED_TEXT = f"SELECT row_id, {_CLEANED_CELLS} FROM item_sheet"

REPAIRED_TIMESTAMPS = r"""
WITH cells AS (
    SELECT row_id, side, cell, regexp_extract(
        regexp_replace(trim(cell, ' '), '^(\d\d?)/(\d\d?)/(\d{4})', '\3/\1/\2'),
        '^(\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?)(?:[ T]([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,6})\d*)?)?)?$',
        ['day', 'hour', 'minute', 'second', 'fraction']
    ) AS part
    FROM (SELECT row_id, unnest(['arr', 'dep']) AS side, unnest([arr_ts, dep_ts]) AS cell FROM item_sheet)
), parsed AS (
    SELECT *, CASE WHEN part.day >= '0001' AND NOT regexp_matches(cell, '^ *\d{4}/') THEN
        try_cast(part.day AS DATE) + to_hours(('0' || part.hour)::INT) + to_minutes(('0' || part.minute)::INT)
        + to_seconds(('0' || part.second)::INT) + to_microseconds(rpad(part.fraction, 6, '0')::INT) END AS ts
    FROM cells
), checked AS (
    SELECT row_id, side,
           CASE WHEN nullif(cell, 'null') IS NULL THEN 'missing' WHEN ts IS NULL THEN 'unparseable'
                WHEN ts BETWEEN '1677-09-21 00:12:43.145225' AND '2262-04-11 23:47:16.854775' THEN 'ok'
                ELSE 'repaired' END AS status,
           if(status = 'repaired', TIMESTAMP '1900-12-31 23:00:00', ts) AS value
    FROM parsed
)
SELECT row_id, a.value AS arr_ts, d.value AS dep_ts, a.status AS arr_status, d.status AS dep_status,
       a.value IS NOT NULL AND d.value IS NOT NULL AS kept
FROM checked a JOIN checked d USING (row_id) WHERE a.side = 'arr' AND d.side = 'dep'
"""


def _cast_number_sql(column: str, scale: int, number_type: str) -> str:
    numeric_text = rf"nullif(regexp_extract({column}, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')"
    return f"try_cast(round(try_cast({numeric_text} AS DECIMAL(38, 20)), {scale}) AS {number_type})"


COERCED_NUMERICS = f"""
SELECT n.*, list_filter([
    if(s.item_key <> 'null' AND n.item_key IS NULL, 'item_key', NULL),
    if(s.length <> 'null' AND n.length IS NULL, 'length', NULL),
    if(s.gross_weight <> 'null' AND n.gross_weight IS NULL, 'gross_weight', NULL)
], lambda name: name IS NOT NULL) AS bad_columns
FROM item_sheet s JOIN (
    SELECT row_id, {_cast_number_sql("item_key", 0, "INT")} AS item_key, {_cast_number_sql("length", 0, "INT")} AS length,
           {_cast_number_sql("gross_weight", 2, "DECIMAL(9, 2)")} AS gross_weight
    FROM item_sheet
) n ON n.row_id = s.row_id
"""

CONFORMED_SHEET = f"""
SELECT row_id, {", ".join(STAGING_COLUMNS["item"])}, gross_weight, remarks
FROM ({CLEANED_TEXT}) JOIN ({REPAIRED_TIMESTAMPS}) USING (row_id) JOIN ({COERCED_NUMERICS}) USING (row_id)
WHERE kept AND len(bad_columns) = 0
"""

DICTIONARY_COLUMNS = """
WITH headings AS (
    SELECT workbook, sheet_name, lower(unnest(cells)) AS heading, generate_subscripts(cells, 1) AS place
    FROM data_dictionary WHERE row_no = 2
), layouts AS (
    SELECT workbook, sheet_name, min(place) FILTER (starts_with(heading, 'column')) AS name_place,
           min(place) FILTER (starts_with(heading, 'data type')) AS type_place
    FROM headings GROUP BY ALL
)
SELECT workbook, sheet_name AS table_name,
       (row_number() OVER (PARTITION BY workbook, sheet_name ORDER BY row_no))::INT AS ordinal,
       replace(cells[name_place], ' ', '_') AS column_name, cells[type_place] AS source_type
FROM data_dictionary JOIN layouts USING (workbook, sheet_name)
WHERE row_no > 2 AND type_place IS NOT NULL AND cells[name_place] IS NOT NULL
"""

TRANSLATED_TYPES = rf"""
WITH rewritten AS (
    SELECT *, replace(replace(lower(source_type), ' (', '('), ', ', ',') AS tidy,
           if(regexp_matches(tidy, 'number\(\d+,\d+\)'), replace(tidy, 'number', 'numeric'), tidy) AS scaled,
           if(scaled = 'date', 'datetime', scaled) AS dated,
           if(dated LIKE '%byte_', replace(dated, 'byte', ''), dated) AS unitless,
           if(regexp_full_match(unitless, 'number\(\d\)'), 'int', unitless) AS narrowed,
           regexp_replace(narrowed, '^varchar2', 'varchar') AS sql_type,
           try_cast(regexp_extract_all(sql_type, '\d+') AS INT[]) || [0] AS sizes
    FROM ({DICTIONARY_COLUMNS})
)
SELECT workbook, table_name, ordinal, column_name, source_type, sql_type,
       CASE WHEN sql_type = 'int' THEN 'int' WHEN sql_type = 'datetime' THEN 'timestamp_ntz'
            WHEN sql_type = 'number' THEN 'decimal(38,10)'
            WHEN regexp_full_match(sql_type, '(var)?char\(\d+( | char)?\)') THEN 'string'
            WHEN regexp_full_match(sql_type, 'numeric\(\d+,\d+\)|number\(\d+\)')
                 AND sizes[1] BETWEEN 1 AND 38 AND sizes[2] <= sizes[1]
            THEN printf('decimal(%d,%d)', sizes[1], sizes[2]) END AS column_type,
       if(column_type = 'string', sizes[1], NULL) AS width
FROM rewritten
"""

CREATED_COLUMNS = f"""
SELECT workbook, table_name, ordinal, column_name, column_type, width FROM ({TRANSLATED_TYPES})
WINDOW sheet AS (PARTITION BY workbook, table_name)
QUALIFY count(column_type) OVER sheet = count(*) OVER sheet
    AND count(DISTINCT lower(column_name)) OVER sheet = count(*) OVER sheet
"""

WIDENED_COLUMNS = f"""
WITH lengths AS (
    SELECT name, length({_clean_text_sql("cell")})::INT AS size
    FROM (SELECT COLUMNS(*)::VARCHAR FROM item_sheet) UNPIVOT (cell FOR name IN (COLUMNS(*)))
)
SELECT ordinal, column_name, t.width AS declared_width, max(size) AS longest, greatest(t.width, max(size)) AS width,
       count(*) FILTER (size > t.width) AS rows_over
FROM ({TRANSLATED_TYPES}) t LEFT JOIN lengths ON name = lower(column_name)
WHERE workbook = 'staging' AND table_name = 'ITEM' AND column_type = 'string'
  AND lower(column_name) IN (SELECT column_name FROM (DESCRIBE item_sheet))
GROUP BY ordinal, column_name, t.width
"""

ROUTED_FILES = """
SELECT regexp_extract(path, '(?s)^(.*)/', 1) AS folder, table_name, max(path) FILTER (is_match) AS file_path,
       count(*) FILTER (is_match) AS matches
FROM (
    SELECT *, contains(split_part(path, '/', -1), table_name || '.xlsx') AS is_match
    FROM (
        SELECT file_path AS path,
               unnest((SELECT list(DISTINCT sheet_name) FROM data_dictionary WHERE workbook = 'staging')) AS table_name
        FROM workbook_files
    )
) GROUP BY folder, table_name
"""
