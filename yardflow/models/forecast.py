"""Top-down forecasting of monthly gate orders per yard area.

A single area has too few orders to estimate seasonality, so trend and seasonality are fitted on
terminal totals, and the forecast is allocated to areas by their recent share of the volume.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.functions.text import code, normalize_code_or_null, matches_codes
from yardflow.schemas import DEFAULT_CODES, DELIVERY, RECEIPT
from yardflow.sources.scratch import materialize

SHARE_HALF_LIFE_MONTHS = 12
SHRINKAGE = 0.01


def _month_index(month: date) -> int:
    return month.year * 12 + month.month - 1


def compute_monthly_volumes(orders: DataFrame) -> DataFrame:
    """Count distinct completed receipts and deliveries per area and `period`, a sequential month index."""
    period = F.year("upd_ts") * 12 + F.month("upd_ts") - 1
    return (
        orders.filter(
            matches_codes({"hist_flg": DEFAULT_CODES.status})
            & code("r_d").isin(RECEIPT, DELIVERY)
        )
        .select(
            normalize_code_or_null("area").alias("area"),
            period.alias("period"),
            "item_key",
            code("r_d").alias("r_d"),
        )
        .dropna()
        .groupBy("area", "period")
        .agg(F.count_distinct("item_key", "r_d").alias("volume"))
    )


def _fit_seasonal_trend(totals: Mapping[int, int], periods: range) -> list[float]:
    """Predict `periods` from a ridge regression of log monthly totals on level, yearly trend and twelve seasonal terms."""
    if not totals:
        return [0.0] * len(periods)

    def build_design_matrix(months: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(months)), (months - max(totals)) / 12, np.eye(12)[months % 12]]
        )

    x_train = build_design_matrix(np.array(list(totals)))
    penalty = SHRINKAGE * np.diag([0.0] + [1.0] * 13)
    coefficients = np.linalg.solve(
        x_train.T @ x_train + penalty, x_train.T @ np.log(list(totals.values()))
    )
    return np.exp(build_design_matrix(np.array(periods)) @ coefficients).tolist()


def forecast_orders(
    orders: DataFrame, first_month: date, last_month: date, horizon: int = 6
) -> DataFrame:
    """Train on `first_month` through `last_month`, and return forecasts and actuals for the next `horizon` months."""
    train_start = _month_index(first_month)
    train_end = _month_index(last_month)
    period = F.col("period")
    volumes = materialize(
        compute_monthly_volumes(orders).filter(
            period.between(train_start, train_end + horizon)
        )
    )
    training = volumes.filter(period <= train_end)
    totals = dict(sorted(training.groupBy("period").agg(F.sum("volume")).collect()))
    predicted_totals = _fit_seasonal_trend(
        totals, range(train_start, train_end + horizon + 1)
    )

    decay = 0.5 ** (1 / SHARE_HALF_LIFE_MONTHS)
    weighted_total = sum(
        volume * decay ** (train_end - month) for month, volume in totals.items()
    )
    share = F.try_divide(
        F.sum(F.col("volume") * F.pow(decay, train_end - period)), F.lit(weighted_total)
    )
    return (
        training.groupBy("area")
        .agg(share.alias("share"))
        .withColumn(
            "period",
            F.explode(F.sequence(F.lit(train_end + 1), F.lit(train_end + horizon))),
        )
        .join(volumes, ["area", "period"], "left")
        .select(
            "area",
            F.floor(period / 12).cast("int").alias("year"),
            (period % 12 + 1).alias("month"),
            F.zeroifnull("volume").alias("actual_orders"),
            F.round(
                F.col("share") * F.get(F.lit(predicted_totals), period - train_start), 4
            ).alias("forecast_orders"),
        )
    )
