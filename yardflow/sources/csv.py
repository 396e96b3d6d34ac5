"""Reader for CSV files with a header row and columns that vary between files.

Spark's CSV reader binds columns by position across all files, cannot split a file with multiline
cells, and silently accepts unclosed quotes. This reader parses each file's own header, reports
malformed files, and reads files of any size in parallel. All parsing uses JVM expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardflow.sources.files import read_segments
from yardflow.sources.scratch import materialize

SEGMENT_BYTES = 4 << 20

# Maximum text a task can hold in memory. Files whose quoted cells force a larger section are reported as errors.
MAX_SECTION_BYTES = 256 << 20

# A quote opens a quoted cell only as the cell's first character; elsewhere it is a literal.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
CELL_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,\n]*+'
QUOTES_PATTERN = rf'(?<![^,\n])"{QUOTED_TEXT_PATTERN}"|(?<=[^,\n])"'
RECORD_PATTERN = rf'\G(?:\r?\n)*+(?!\r?\z)((?:[^"\n]++|{QUOTES_PATTERN})*+)(?:\n|\z)'
BALANCED_QUOTES_PATTERN = rf'\A(?:[^"]++|{QUOTES_PATTERN})*+\z'

# Cell values parsed as null.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({QUOTED_TEXT_PATTERN})"(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Split a record into cells, stripping enclosing quotes and the line ending."""
    line = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CELL_PATTERN}),")
    )
    return F.when(record.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_cell_values(
    record: Column, null_values: Sequence[str] = NULL_VALUES
) -> Column:
    """Split a record with `split_cells` and replace any of `null_values` with null."""
    return F.transform(
        split_cells(record), lambda cell: F.when(~cell.isin(list(null_values)), cell)
    )


def _ends_inside_quotes(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(BALANCED_QUOTES_PATTERN)


def _split_records(text_df: DataFrame) -> DataFrame:
    error = F.when(~F.is_valid_utf8("text"), "not UTF-8").when(
        _ends_inside_quotes(F.col("text")), "unclosed quote"
    )
    return text_df.withColumns(
        {
            "problem": error,
            "records": F.regexp_extract_all("text", F.lit(RECORD_PATTERN)),
        }
    ).drop("text")


def _parse_header() -> Column:
    return F.coalesce(split_cells(F.get("records", 0)), F.array()).alias("header")


def _skip_header() -> Column:
    return F.slice("records", 2, F.size("records"))


def _read_text_segments(files: DataFrame, folder: str, segment_bytes: int) -> DataFrame:
    text = F.col("content").cast("string")
    has_bom = (F.col("start") == 0) & text.startswith("\N{BYTE ORDER MARK}")
    text_without_bom = F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)
    return read_segments(files, folder, segment_bytes).select(
        "file_path", "start", text_without_bom.alias("text")
    )


def _parse_single_segment_files(text_df: DataFrame) -> DataFrame:
    return _split_records(text_df).select(
        "file_path", _parse_header(), "problem", _skip_header().alias("records")
    )


def _assign_section_numbers(segments: DataFrame) -> DataFrame:
    """Assign section numbers, grouping a segment that starts inside a quoted cell with the previous one.

    Each segment's final quote state is computed for both initial states: outside and inside quotes.
    If the results match, the final state is known; otherwise the segment preserves or flips the state.
    Two running aggregates over these flags give the state at every boundary without a sequential scan.
    """
    from_outside = _ends_inside_quotes(F.col("text")).cast("int")
    from_inside = _ends_inside_quotes(F.concat(F.lit('"'), "text")).cast("int")
    file_window = Window.partitionBy("file_path").orderBy("start")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base_state = F.when(
        F.col("from_outside") == F.col("from_inside"),
        F.col("from_outside") - F.col("flips"),
    )
    at_boundary = F.lag(
        (F.col("inside") == 0) & F.col("has_header"), default=False
    ).over(file_window)
    error = (
        F.when(~F.min("is_utf8").over(full_window), "not UTF-8")
        .when(F.last("inside").over(full_window) == 1, "unclosed quote")
        .when(
            F.max("section_bytes").over(full_window) > MAX_SECTION_BYTES,
            "quoted text is too long",
        )
    )
    return (
        segments.withColumns({"from_outside": from_outside, "from_inside": from_inside})
        .withColumn("filled", F.col("text").rlike(r"[^\r\n]"))
        .withColumns(
            {"bytes": F.octet_length("text"), "is_utf8": F.is_valid_utf8("text")}
        )
        .drop("text")
        .withColumn(
            "flips",
            F.count_if(F.col("from_outside") > F.col("from_inside")).over(
                running_window
            ),
        )
        .withColumn("has_header", F.max("filled").over(running_window))
        .withColumn(
            "inside",
            (
                F.zeroifnull(F.last(base_state, ignorenulls=True).over(running_window))
                + F.col("flips")
            )
            % 2,
        )
        .withColumn("at_boundary", at_boundary)
        .withColumn("section", F.count_if("at_boundary").over(running_window))
        .withColumn(
            "section_bytes",
            F.sum("bytes").over(Window.partitionBy("file_path", "section")),
        )
        .select("file_path", "start", "section", error.alias("fault"))
    )


def _parse_multi_segment_files(text_df: DataFrame) -> DataFrame:
    """Merge segments into record-aligned sections. Only section metadata is partitioned by file alone."""
    segments = materialize(text_df)
    section_numbers = materialize(_assign_section_numbers(segments))
    section_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "text")))["text"], ""
    )
    sections = _split_records(
        segments.join(
            section_numbers.filter(F.col("fault").isNull()), ["file_path", "start"]
        )
        .groupBy("file_path", "section")
        .agg(section_text.alias("text"))
    )
    is_first = F.col("section") == 0
    file_headers = sections.filter(is_first).select("file_path", _parse_header())
    section_headers = (
        section_numbers.select("file_path", "section")
        .distinct()
        .join(file_headers, "file_path")
    )
    valid_sections = sections.join(section_headers, ["file_path", "section"]).select(
        "file_path",
        "header",
        "problem",
        F.when(is_first, _skip_header()).otherwise(F.col("records")).alias("records"),
    )
    malformed_files = section_numbers.select("file_path", "fault").dropna().distinct()
    return valid_sections.union(
        malformed_files.select("file_path", F.array(), "fault", F.array())
    )


def read_csv_sections(
    files: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Read the listed CSV files in a folder as sections of complete records.

    Returns `file_path`, the file's `header` cells, the section's `records` (excluding the header and
    empty lines), and any parse error in `problem`. Every file yields at least one section. Files larger
    than `segment_bytes` are split into several, which does not change the records or the reported error.
    """
    files = files.select("file_path", "length")
    is_large = F.col("length") > segment_bytes
    sections = _parse_single_segment_files(
        _read_text_segments(files.filter(~is_large), folder, segment_bytes)
    )
    if files.filter(is_large).isEmpty():
        return sections
    return sections.unionByName(
        _parse_multi_segment_files(
            _read_text_segments(files.filter(is_large), folder, segment_bytes)
        )
    )
