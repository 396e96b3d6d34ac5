"""Tests for reports, using inputs small enough to verify by hand."""

from datetime import date

from tests.builders import at, make_lift_row, order, make_visit_row, write_extracts
from tests.comparison import assert_same_rows
from yardflow.functions.clock import SECONDS_PER_DAY
from yardflow.reports import queries


def test_occupancy_caps_open_stays_and_counts_placeholder_separately(spark, tmp_path):
    items = [
        make_visit_row(1, "2022-04-01", "2022-04-16"),
        make_visit_row(2, "2022-04-21", None),
        make_visit_row(9999, "2021-01-01", None),
    ]
    history = [
        make_lift_row(1, "A", "2022-04-01"),
        make_lift_row(1, "B", "2022-04-04"),
        make_lift_row(2, "B", "2022-04-21"),
    ]
    history += [
        make_lift_row(9999, stack, f"2022-04-0{day}")
        for day, stack in enumerate("ACC", start=1)
    ]
    data_dir = write_extracts(tmp_path, item=items, item_location=history)
    assert_same_rows(
        queries.stack_occupancy(spark, data_dir, period_end=at("2022-05-11")).drop(
            "year"
        ),
        [
            ("A", 4, 1, 3 * SECONDS_PER_DAY, 0, 1, 3 / 30),
            ("B", 4, 2, (12 + 10) * SECONDS_PER_DAY, 10 * SECONDS_PER_DAY, 0, 22 / 30),
            ("B", 5, 1, 10 * SECONDS_PER_DAY, 10 * SECONDS_PER_DAY, 0, 1.0),
            ("C", 4, 0, 0, 0, 2, 0.0),
        ],
    )


def test_match_to_another_container_takes_precedence_over_typo(spark, tmp_path):
    items = [
        make_visit_row(key, None, None, item_no=item_no)
        for key, item_no in enumerate(["AAAA111", "AAAA112", "ZZZZ999"])
    ]
    orders = [
        order(0, item_no=entered_no)
        for entered_no in ("aaaa111 ", None, "AAAA113", "AAAA112", "ZZZZ999", "QQQQ555")
    ]
    result_df = queries.gate_number_errors(
        spark, write_extracts(tmp_path, item=items, pregate_transact=orders)
    )
    assert_same_rows(
        result_df.drop("year", "month"), [("GATE1", 6, 1, 1, 2, 1, 1, 5 / 6)]
    )


def test_storage_days_for_open_visits_are_reported_separately(spark, tmp_path):
    items = [
        make_visit_row(1, "2022-03-01", "2022-03-07", length=40),
        make_visit_row(2, "2022-03-01", None),
    ]
    result_df = queries.storage_day_accrual(
        spark, write_extracts(tmp_path, item=items), last_day=date(2022, 3, 31)
    )
    expected_closed = [("free", False, 5, 10), ("standard", False, 2, 4)]
    expected_open = [
        ("free", True, 5, 5),
        ("standard", True, 9, 9),
        ("penalty", True, 17, 17),
    ]
    assert_same_rows(
        result_df.select("tier", "is_open", "box_days", "teu_days"),
        expected_closed + expected_open,
    )
