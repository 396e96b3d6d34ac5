"""Predict container dwell time at arrival.

All features known at arrival are categorical, so visits fall into a limited number of feature
combinations (profiles). Both models are fitted on those profiles, weighted by visit count. This gives
the same fit as training on individual visits, but scans them only once and keeps the cost of each
iteration independent of the number of visits.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardflow.entities.visits import CARGO_LISTS, get_current_visits, with_cargo_flags
from yardflow.functions.clock import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    interval_literal,
)
from yardflow.sources.extracts import Extracts
from yardflow.sources.scratch import materialize

ARRIVAL_FEATURES = (
    "site_id",
    "arr_by",
    "fel",
    "length",
    "place_of_receipt",
    "place_of_delivery",
    "item_type",
)
L2_PENALTY = 0.001
LONG_STAY_HOURS = 120

# CountVectorizer keeps only the most frequent features, so use the largest vocabulary size it accepts.
MAX_FEATURES = 2**31 - 1

# Round predictions to hide differences caused by floating-point summation order.
DECIMALS = 4


def build_arrival_features(extracts: Extracts) -> DataFrame:
    """Return visits with an arrival and no earlier departure, with their arrival features in `profile`."""
    visits = with_cargo_flags(get_current_visits(extracts.item), extracts).withColumn(
        "weekday", F.weekday("arr_ts")
    )
    tokens = [
        F.concat_ws("=", F.lit(name), name)
        for name in (*ARRIVAL_FEATURES, *CARGO_LISTS, "weekday")
    ]
    is_valid = F.coalesce("dep_ts", "arr_ts") >= F.col("arr_ts")
    return materialize(
        visits.filter(is_valid).select(
            "item_key", "arr_ts", "dep_ts", F.array(tokens).alias("profile")
        )
    )


def _fit_pipeline(estimator: Estimator, profiles: DataFrame) -> PipelineModel | None:
    """Fit on (profile, label, weight) rows. Features unseen in training are ignored at prediction time."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return None
    encoder = CountVectorizer(
        inputCol="profile", outputCol="features", vocabSize=MAX_FEATURES
    )
    return Pipeline(stages=[encoder, estimator]).fit(profiles)


def _dwell_hours() -> Column:
    return (F.col("dep_ts") - F.col("arr_ts")).cast("decimal(20,6)").cast(
        "double"
    ) / SECONDS_PER_HOUR


def _is_long_stay() -> Column:
    return F.col("dep_ts").isNull() | (
        F.col("dep_ts") - F.col("arr_ts")
        > interval_literal(LONG_STAY_HOURS * SECONDS_PER_HOUR)
    )


def fit_dwell_model(completed_visits: DataFrame) -> PipelineModel | None:
    """Fit a linear regression of log dwell time on the profile. Return None if there are no visits.

    Features have a multiplicative effect on dwell time, and exponentiating the mean log estimates
    the median, which is robust to outliers such as abandoned containers.
    """
    label = F.avg(F.log1p(_dwell_hours())).alias("label")
    profiles = completed_visits.groupBy("profile").agg(
        label, F.count("*").alias("weight")
    )
    return _fit_pipeline(
        LinearRegression(weightCol="weight", regParam=L2_PENALTY), profiles
    )


def predict_dwell(model: PipelineModel | None, visits: DataFrame) -> DataFrame:
    """Add `predicted_hours` to the output of `build_arrival_features`; null if `model` is None."""
    if model is None:
        return visits.withColumn("predicted_hours", F.lit(None).cast("double"))
    hours = F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), DECIMALS)
    return model.transform(visits).select(
        *visits.columns, hours.alias("predicted_hours")
    )


def backtest_dwell(visits: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on visits that ended before `cutoff`, and score completed visits that began at or after it."""
    model = fit_dwell_model(visits.filter(F.col("dep_ts") < timestamp_literal(cutoff)))
    test_df = visits.filter(
        (F.col("arr_ts") >= timestamp_literal(cutoff)) & F.col("dep_ts").isNotNull()
    )
    return predict_dwell(model, test_df).select(
        "item_key", _dwell_hours().alias("actual_hours"), "predicted_hours"
    )


def fit_long_stay_model(train_df: DataFrame) -> PipelineModel | None:
    """Fit a long-stay logistic regression on visits with known outcomes. Return None if there are no visits."""
    label = _is_long_stay().cast("double").alias("label")
    profiles = train_df.groupBy("profile", label).agg(F.count("*").alias("weight"))
    return _fit_pipeline(
        LogisticRegression(weightCol="weight", regParam=L2_PENALTY, family="binomial"),
        profiles,
    )


def predict_long_stay(model: PipelineModel | None, visits: DataFrame) -> DataFrame:
    """Add the long-stay `probability` to the output of `build_arrival_features`; null if `model` is None."""
    if model is None:
        return visits.withColumn("probability", F.lit(None).cast("double"))
    probability = F.round(vector_to_array(F.col("probability"))[1], DECIMALS)
    return model.transform(visits).select(
        *visits.columns, probability.alias("probability")
    )


def backtest_long_stay(visits: DataFrame, cutoff: datetime, end: datetime) -> DataFrame:
    """Train on outcomes known at `cutoff`, and score later arrivals whose outcome is known at `end`.

    A label is available six days after arrival: a container that has not departed by then is a long stay.
    """
    label_delay = timedelta(days=LONG_STAY_HOURS // 24 + 1)
    model = fit_long_stay_model(
        visits.filter(F.col("arr_ts") < timestamp_literal(cutoff - label_delay))
    )
    test_df = visits.filter(
        (F.col("arr_ts") >= timestamp_literal(cutoff))
        & (F.col("arr_ts") < timestamp_literal(end - label_delay))
    )
    return predict_long_stay(model, test_df).select(
        "item_key", _is_long_stay().alias("long_stay"), "probability"
    )
