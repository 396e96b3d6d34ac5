"""Edge case tests for column expressions."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from tests import brute_force
from tests.builders import at
from yardflow.functions import cargo, clock, parsing, text
from yardflow.operators.relational import create_literal_df


def evaluate(spark, expression, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


def assert_evaluates_to(spark, expression, schema, cases):
    assert (
        dict(zip(cases, evaluate(spark, expression, schema, cases), strict=True))
        == cases
    )


def parse_or_none(parser, *args):
    try:
        return parser(*args)
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("rule", "expected"),
    [(text.code, [True, False, False]), (text.strip_text, [False, True, True])],
)
def test_code_matching_depends_on_normalization_rule(spark, rule, expected):
    is_match = text.matches_codes({"site": "CTL"}, rule)
    assert (
        evaluate(spark, is_match, "site string", ["ctl  ", " CTL", "CTL\t"]) == expected
    )


def test_strip_text_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {
        "\N{IDEOGRAPHIC SPACE}a b\N{NO-BREAK SPACE}\r\n": "a b",
        " \t": "",
        None: None,
    }
    assert_evaluates_to(
        spark,
        text.strip_text("t"),
        "t string",
        {**cases, "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a"},
    )


def test_clean_text_applies_its_steps_once_and_in_order(spark):
    # Synthetic malformed cell values.
    cases = {
        'a_x000D_\n"b"': "a\r\nb",
        "\r\n": "\r\r\n",
        "_x0_x000D_00D_": "_x000D_",
        '_x000"D_': "_x000D_",
    }
    null_cases = {
        '"null"': None,
        "null ": "null ",
        "NULL": "NULL",
        '""': "",
        None: None,
    }
    assert_evaluates_to(spark, text.clean_text("t"), "t string", cases | null_cases)


def test_paths_split_at_the_last_slash(spark):
    path_parts = F.array(text.folder_name("p"), text.file_name("p"))
    assert_evaluates_to(
        spark,
        path_parts,
        "p string",
        {"a/b/c.csv": ["a/b", "c.csv"], "c.csv": ["", "c.csv"], "a/": ["a", ""]},
    )


def test_location_key_drops_spaces_and_nulls(spark):
    assert_evaluates_to(
        spark,
        cargo.location_key(),
        "region string, area string",
        {("R1 ", "A 1  "): "R1A1", (None, "A1"): "A1"},
    )


def test_teu_is_zero_for_nonstandard_lengths(spark):
    assert_evaluates_to(
        spark, cargo.teu(), "length long", {20: 1, 40: 2, 45: 0, None: 0}
    )


def test_dwell_hours_count_boundaries_and_seconds_count_elapsed_time(spark):
    durations = F.array(
        clock.hour_boundaries_between("a", "b"), clock.seconds_between("a", "b")
    )
    cases = {
        (at("2021-01-01 10:59"), at("2021-01-01 11:01")): [1, 120],
        (at("2021-01-01 10:00"), at("2021-01-01 10:59")): [0, 3540],
        (at("2021-01-01 11:01"), at("2021-01-01 10:59")): [-1, -120],
        (at("2021-01-01 10:00:00"), at("2021-01-01 10:00:01.9")): [0, 1],
        (at("2021-01-01 10:00:01.9"), at("2021-01-01 10:00:00")): [0, -1],
        (at("2021-03-14 01:59"), at("2021-03-14 02:30")): [1, 1860],
        (at("2021-01-01"), None): [None, None],
    }
    assert_evaluates_to(spark, durations, "a timestamp_ntz, b timestamp_ntz", cases)


def test_truncate_to_second_handles_dst_gap_and_pre_epoch_timestamps(spark):
    timestamps = [at("2021-03-14 02:30:01.75"), at("1900-12-31 23:00:59.999999")]
    assert_evaluates_to(
        spark,
        clock.truncate_to_second("t"),
        "t timestamp_ntz",
        {ts: ts.replace(microsecond=0) for ts in timestamps},
    )


def test_month_keys(spark):
    assert_evaluates_to(
        spark,
        clock.month_key_of("t"),
        "t timestamp_ntz",
        {at("2021-03-31 23:59"): "202103", None: None},
    )
    assert_evaluates_to(
        spark,
        clock.month_number_of("t"),
        "t timestamp_ntz",
        {at("1900-12-31"): 190012, None: 0},
    )


def test_integer_parsing_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid = {
        " 20 ": 20,
        "20.": 20,
        "+020": 20,
        "2.0E1": 20,
        "19.5": 20,
        "-.5": -1,
        "0.4" + "9" * 60: 0,
    }
    limits = {
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "-2147483648": -2147483648,
    }
    exponents = {
        "0E100": 0,
        "1e-999999999999": 0,
        "1e999999999999": None,
        "1e000001": 10,
    }
    invalid = dict.fromkeys(
        [
            "",
            " ",
            "1,5",
            "20\t",
            "20\n",
            "1e",
            ".",
            "NaN",
            "0x1F",
            "1d",
            "\N{ARABIC-INDIC DIGIT TWO}",
        ]
    )
    assert_evaluates_to(
        spark,
        parsing.parse_number("t", IntegerType()),
        "t string",
        valid | limits | exponents | invalid,
    )


def test_decimal_parsing_is_exact(spark):
    cases = {
        "-0.005": Decimal("-0.01"),
        "1.005": Decimal("1.01"),
        "9999999.994": Decimal("9999999.99"),
    }
    assert_evaluates_to(
        spark,
        parsing.parse_number("t", DecimalType(9, 2)),
        "t string",
        {**cases, "9999999.995": None},
    )


def test_timestamp_parsing_accepts_only_iso_and_us_formats(spark):
    valid = {
        " 2021-03-04 ": at("2021-03-04"),
        "3/14/2021 2:30": at("2021-03-14 02:30"),
        "02/29/2020T23:59:59.1234569": at("2020-02-29 23:59:59.123456"),
        "1582-10-10": at("1582-10-10"),
    }
    invalid = [
        "2021-3-4",
        "2021-02-29",
        "13/1/2021",
        "0000-01-01",
        "2021",
        "2021-03-04T",
        "2021-03-04 10",
        "",
        "now",
    ]
    invalid_times = [
        f"2021-03-04 {time}"
        for time in ("24:00", "10:60", "10:00:60", "10:00Z", "10:00:00.", " 10:00")
    ]
    assert_evaluates_to(
        spark,
        parsing.parse_timestamp("t"),
        "t string",
        valid | dict.fromkeys(invalid + invalid_times),
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0-9]{0,11}\.?[0-9]{0,4}([eE][+-]?[0-9]{0,2})? ?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_number_parsing_matches_python_reference(spark, inputs):
    expected = [parse_or_none(brute_force.number, value, 0, 2**31) for value in inputs]
    assert (
        evaluate(spark, parsing.parse_number("t", IntegerType()), "t string", inputs)
        == expected
    )


DATE_PATTERN = r"([0-9]{4}-[01][0-9]-[0-3][0-9]|1?[0-9]/[0-3]?[0-9]/[0-9]{4})"
TIME_PATTERN = r"([ T][0-2]?[0-9]:[0-6][0-9](:[0-6][0-9](\.[0-9]{0,9})?)?)?"


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.from_regex(DATE_PATTERN + TIME_PATTERN, fullmatch=True), min_size=30)
)
def test_timestamp_parsing_matches_python_reference(spark, inputs):
    expected = [parse_or_none(brute_force.timestamp, value) for value in inputs]
    assert evaluate(spark, parsing.parse_timestamp("t"), "t string", inputs) == expected
