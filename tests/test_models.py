"""Model tests, including evaluation on held-out data."""

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    extracts,
    make_dataframe,
    make_lift_row,
    make_messy_tables,
    order,
    make_visit_row,
    write_extracts,
)
from tests.comparison import assert_same_rows, connect_duckdb
from yardflow.entities.sql import VISITS, seconds_between
from yardflow.models import anomalies, forecast, queries, stack_usage, stay
from yardflow.operators.relational import create_literal_df
from yardflow.sources.extracts import read_table


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def run_clustering(spark, points):
    points_df = create_literal_df(
        spark,
        points,
        ", ".join(f"{name} double" for name in stack_usage.SHARE_FLAG_COLUMNS),
    )
    clustered = np.array(stack_usage.cluster_stacks(points_df).collect())
    return clustered[:, :3], clustered[:, 3]


def test_dwell_model_beats_median_baseline_and_is_deterministic(spark, data_dir):
    hours_sql = f"{seconds_between('arr_ts', 'dep_ts')} / 3600"
    with connect_duckdb(data_dir) as connection:
        completed_visits = connection.sql(
            f"SELECT *, {hours_sql} AS hours FROM ({VISITS}) WHERE dep_ts >= arr_ts"
        ).df()
    rows = queries.dwell_time_model(spark, data_dir).collect()
    _, actual, predicted = np.array(rows).T
    assert sorted(actual) == pytest.approx(
        sorted(completed_visits.hours[completed_visits.arr_ts >= "2023"]), abs=1 / 3600
    )
    training_median = completed_visits.hours[completed_visits.dep_ts < "2023"].median()
    assert (
        np.abs(actual - predicted).mean()
        <= 0.85 * np.abs(actual - training_median).mean()
    )
    assert_same_rows(queries.dwell_time_model(spark, data_dir), rows)


def test_long_stay_model_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    _, is_long, probability = np.array(
        queries.long_stay_model(spark, data_dir).collect()
    ).T
    pairwise_margins = probability[is_long == 1, None] - probability[is_long == 0]
    assert (np.sign(pairwise_margins).mean() + 1) / 2 >= 0.78
    assert abs(probability.mean() - is_long.mean()) <= 0.06


@pytest.mark.parametrize("query", [queries.dwell_time_model, queries.long_stay_model])
def test_stay_models_handle_empty_and_single_row_training_sets(spark, tmp_path, query):
    holdout_visit = {
        "item_key": 2,
        "site_id": "NEW",
        "arr_ts": at("2023-05-01"),
        "dep_ts": at("2023-05-02"),
    }
    visit_open_at_cutoff = make_visit_row(3, "2022-12-30", "2023-01-20")
    ((*_, prediction),) = query(
        spark,
        write_extracts(tmp_path / "none", item=[holdout_visit, visit_open_at_cutoff]),
    ).collect()
    assert prediction is None
    training_visit = make_visit_row(1, "2022-05-01", "2022-05-01")
    ((*_, prediction),) = query(
        spark,
        write_extracts(
            tmp_path / "one", item=[training_visit, holdout_visit, visit_open_at_cutoff]
        ),
    ).collect()
    assert prediction == 0


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.dwell_time_model, "predicted_hours"),
        (queries.long_stay_model, "probability"),
        (queries.throughput_forecast, "forecast_orders"),
        (queries.stack_usage_clusters, "cluster_id"),
        (queries.visit_anomaly_scores, "score"),
    ],
)
def test_model_outputs_are_finite_and_non_negative_on_messy_data(
    spark, tmp_path, query, column
):
    values = [
        row[column]
        for row in query(
            spark, write_extracts(tmp_path, **make_messy_tables(seed=7))
        ).collect()
    ]
    assert values and all(math.isfinite(value) and value >= 0 for value in values)


def test_long_stay_label_marks_completed_or_open_visits_over_five_days(spark, tmp_path):
    holdout_visits = [
        make_visit_row(1, "2023-01-01", "2023-01-06"),
        make_visit_row(2, "2023-01-01", "2023-01-06 00:00:01"),
        make_visit_row(3, "2023-12-25 23:59", None),
    ]
    excluded_visits = [
        make_visit_row(4, "2023-12-26", None),
        make_visit_row(5, "2023-02-02", "2023-02-01"),
        make_visit_row(6, "2022-12-31", None),
    ]
    predictions_df = queries.long_stay_model(
        spark, write_extracts(tmp_path, item=holdout_visits + excluded_visits)
    )
    assert_same_rows(
        predictions_df.drop("probability"), [(1, False), (2, True), (3, True)]
    )


def test_stay_models_distinguish_frequent_categories_at_high_cardinality(spark):
    def make_visits(place, dwell_hours, keys):
        departure = str(at("2022-01-03") + timedelta(hours=dwell_hours))
        return [
            make_visit_row(key, "2022-01-03", departure, place_of_receipt=place)
            for key in keys
        ]

    item_rows = make_visits("SLOW", 400, range(1_000)) + make_visits(
        "QUICK", 4, range(1_000, 2_000)
    )
    item_rows += [
        row
        for key in range(2_000, 6_200)
        for row in make_visits(f"P{key}", 40 + 100 * (key % 2), [key])
    ]
    features_df = stay.build_arrival_features(extracts(spark, item=item_rows))
    scoring_df = features_df.filter("item_key IN (0, 1000)").orderBy("item_key")
    predicted_hours = [
        row.predicted_hours
        for row in stay.predict_dwell(
            stay.fit_dwell_model(features_df), scoring_df
        ).collect()
    ]
    probabilities = [
        row.probability
        for row in stay.predict_long_stay(
            stay.fit_long_stay_model(features_df), scoring_df
        ).collect()
    ]
    assert predicted_hours == pytest.approx([400, 4], rel=0.02)
    assert probabilities == pytest.approx([1, 0], abs=0.02)


def test_forecast_captures_exponential_growth_and_counts_distinct_completed_orders(
    spark,
):
    def make_orders(period):
        updated_at = at(f"{2021 + period // 12}-{period % 12 + 1:02}-15")
        return [
            order(key, upd_ts=updated_at)
            for key in range(round(20 * 4 ** (period / 12)))
        ]

    rows = [row for period in range(30) for row in make_orders(period)]
    rows += make_orders(29) + [
        {**row, "item_key": -row["item_key"], "hist_flg": "N"}
        for row in make_orders(29)
    ]
    forecast_df = forecast.forecast_orders(
        make_dataframe(spark, "pregate_transact", rows),
        date(2021, 1, 1),
        date(2022, 12, 1),
    )
    *_, actual, predicted = zip(*sorted(forecast_df.collect()), strict=True)
    assert actual == tuple(len(make_orders(period)) for period in range(24, 30))
    assert predicted == pytest.approx(actual, rel=0.03)


def test_forecast_beats_per_area_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    volumes_df = forecast.compute_monthly_volumes(
        read_table(spark, data_dir, "pregate_transact")
    )
    training_df = volumes_df.filter(F.col("period").between(2021 * 12, 2023 * 12 + 5))
    mean_by_area = dict(training_df.groupBy("area").agg(F.sum("volume") / 30).collect())
    rows = queries.throughput_forecast(spark, data_dir).collect()
    assert sorted(tuple(row[:3]) for row in rows) == sorted(
        itertools.product(mean_by_area, [2023], range(7, 13))
    )
    total_abs_error = sum(abs(row.actual_orders - row.forecast_orders) for row in rows)
    assert total_abs_error <= 0.75 * sum(
        abs(row.actual_orders - mean_by_area[row.area]) for row in rows
    )


def test_forecast_captures_seasonality_without_data_leakage(spark):
    def make_orders(year, month, count):
        return [
            order(key, upd_ts=at(f"{year}-{month:02}-15")) for key in range(count)
        ] * 2

    def run_forecast(rows):
        orders_df = make_dataframe(spark, "pregate_transact", rows)
        forecast_df = forecast.forecast_orders(
            orders_df, date(2021, 1, 1), date(2022, 12, 1), horizon=2
        )
        return [row.forecast_orders for row in forecast_df.orderBy("month").collect()]

    months = itertools.product((2021, 2022), range(1, 13))
    training_rows = [
        row
        for year, month in months
        for row in make_orders(year, month, 40 if month == 2 else 10)
    ]
    assert run_forecast(training_rows) == pytest.approx([10, 40], rel=0.02)
    assert run_forecast(training_rows + make_orders(2023, 1, 500)) == run_forecast(
        training_rows
    )


def test_cargo_shares_count_distinct_visits_per_stack(spark):
    history_rows = [
        make_lift_row(1, "A"),
        make_lift_row(1, "a "),
        make_lift_row(2, "A"),
        make_lift_row(2, "B"),
        make_lift_row(None, "B"),
        make_lift_row(3, " "),
    ]
    cargo_tables = {
        "item_reefer": [{"item_key": 1}] * 2,
        "item_dangerous": [{"item_key": 1}, {"item_key": 2}],
    }
    shares_df = stack_usage.compute_cargo_shares(
        extracts(spark, item_location=history_rows, **cargo_tables)
    )
    assert_same_rows(shares_df, [("A", 2, 0.5, 0.0, 1.0), ("B", 1, 0.0, 0.0, 1.0)])


def test_clustering_is_near_optimal(spark):
    rng = random.Random(9)
    points, labels = run_clustering(
        spark, [(rng.random(), rng.random(), rng.random()) for _ in range(8)]
    )
    optimal_cost = min(
        within_cluster_sum_of_squares(points, np.array((0, *assignment)))
        for assignment in itertools.product(range(4), repeat=7)
    )
    assert set(labels) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(points, labels) <= 1.25 * optimal_cost


@pytest.mark.parametrize("shares", [[0.5], [0.0, 1.0], [0.0, 1e-6, 2e-6, 1.0]])
def test_up_to_four_distinct_points_each_get_a_cluster(spark, shares):
    points, labels = run_clustering(spark, [(share, 0.0, 0.0) for share in shares * 3])
    assert set(labels) == set(range(len(shares)))
    assert len(set(zip(points[:, 0], labels, strict=True))) == len(shares)


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    def make_visit(key, dwell_days, **overrides):
        return make_visit_row(
            key,
            "2022-01-01",
            str(date(2022, 1, 1) + timedelta(days=dwell_days)),
            **overrides,
        )

    item_rows = [make_visit(key, 1 + key % 4) for key in range(10, 410)]
    item_rows += [
        make_visit(1, 2, place_of_receipt="FAR"),
        make_visit(2, 2, length=7),
        make_visit(3, 900),
        make_visit(4, 2),
    ]
    history_rows = [make_lift_row(row["item_key"], "S1") for row in item_rows] + [
        make_lift_row(4, f"S{index}") for index in range(60)
    ]
    scores_df = anomalies.compute_anomaly_scores(
        anomalies.build_visit_features(
            extracts(spark, item=item_rows, item_location=history_rows)
        )
    )
    assert scores_df.count() == len(item_rows)
    top_anomalies_df = (
        scores_df.orderBy(F.desc("score")).limit(4).select("item_key", "main_reason")
    )
    assert_same_rows(
        top_anomalies_df, [(1, "route"), (2, "cargo"), (3, "dwell"), (4, "handling")]
    )
