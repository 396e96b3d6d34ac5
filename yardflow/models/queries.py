"""Queries that train and evaluate the models on a directory of Parquet extracts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from yardflow.models import anomalies, forecast, stack_usage, stay
from yardflow.sources.extracts import read_extracts, read_table

TEST_YEAR_START = datetime(2023, 1, 1)
TEST_YEAR_END = datetime(2024, 1, 1)
FIRST_TRAINING_MONTH = date(2021, 1, 1)
LAST_TRAINING_MONTH = date(2023, 6, 1)


def dwell_time_model(
    spark: SparkSession, data_dir: str, cut_off: datetime = TEST_YEAR_START
) -> DataFrame:
    """Return actual and predicted dwell hours for visits that arrived since the cut-off."""
    return stay.backtest_dwell(
        stay.build_arrival_features(read_extracts(spark, data_dir)), cut_off
    )


def long_stay_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = TEST_YEAR_START,
    end: datetime = TEST_YEAR_END,
) -> DataFrame:
    """Return the long-stay label (over five days) and the probability predicted on arrival for visits since the cut-off."""
    return stay.backtest_long_stay(
        stay.build_arrival_features(read_extracts(spark, data_dir)), cut_off, end
    )


def throughput_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_TRAINING_MONTH,
    last_month: date = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Return forecast and actual gate orders per area for the six months after the training period."""
    return forecast.forecast_orders(
        read_table(spark, data_dir, "pregate_transact"), first_month, last_month
    )


def stack_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stacks into four clusters by their shares of reefer, out-of-gauge and dangerous cargo."""
    return stack_usage.cluster_stacks(
        stack_usage.compute_cargo_shares(read_extracts(spark, data_dir))
    )


def visit_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for each visit's route, cargo, dwell and handling."""
    return anomalies.compute_anomaly_scores(
        anomalies.build_visit_features(read_extracts(spark, data_dir))
    )
