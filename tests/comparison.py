"""Helpers for comparing Spark results with each other and with DuckDB."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

DUCKDB_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}

# Disable automatic broadcast joins and AQE so that small inputs are planned like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def largest_group_fraction(df, group_cols):
    """Return the fraction of rows in the largest group."""
    sizes = [row["count"] for row in df.groupBy(*group_cols).count().collect()]
    return max(sizes) / sum(sizes)


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan: a tree of numbered nodes followed by per-node details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset of tuples, rounding floats to nine significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df, sql, data_dir):
    """A Spark result has the columns, types and rows of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(df, expected.fetchall())
