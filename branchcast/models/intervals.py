"""Prediction intervals for daily demand per series, calibrated on historical residuals."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lag,
    lit,
    log2,
    percentile_approx,
    sqrt,
)

from branchcast.functions.numbers import median_of_four, zero_if_null
from branchcast.models.evaluation import Holdout
from branchcast.schemas import SERIES
from branchcast.sources.scratch import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
QUANTILE_ACCURACY = 100_000


def with_expected_demand(days_df: DataFrame) -> DataFrame:
    """Add each day's ``expected`` demand, Poisson ``noise`` and volume ``band``.

    Expected demand is the median of the same weekday over the last four weeks, falling back to
    last week's value for shorter histories. Bands are log2 buckets, so there are at most 64.
    """
    window = Window.partitionBy(*SERIES).orderBy("ready_date")
    lags = [lag("order_count", 7 * weeks).over(window) for weeks in (1, 2, 3, 4)]
    level = zero_if_null("expected") + 1
    return days_df.withColumn(
        "expected", coalesce(median_of_four(*lags), lags[0])
    ).withColumns({"noise": sqrt(level), "band": floor(log2(level))})


def residual_quantiles(days_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the standardized residuals for each band.

    The sketch bounds the aggregation state per band; its rank error is ``1 / QUANTILE_ACCURACY``.
    """
    residual = (col("order_count") - col("expected")) / col("noise")
    return (
        days_df.filter(col("expected").isNotNull())
        .groupBy("band")
        .agg(
            percentile_approx(
                residual, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("misses")
        )
    )


def predict_holdout_intervals(holdout: Holdout) -> DataFrame:
    """Predict ``p10``, ``p50`` and ``p90`` for the holdout days, calibrated on earlier days.

    Residuals are pooled across series of similar volume, since a single series has too few days
    to estimate its tails. Bands with no history fall back to the standard normal distribution.
    """
    totals_df = holdout.panel.training_days().select(
        *SERIES, "ready_date", "order_count"
    )
    days_df = materialize(with_expected_demand(totals_df))
    is_holdout = col("ready_date") >= holdout.earlier.run.run_date
    normal_quantiles = lit([NormalDist().inv_cdf(prob) for prob in QUANTILES.values()])
    z_scores = coalesce("misses", normal_quantiles)
    estimates = (
        greatest(zero_if_null("expected") + z_scores[i] * col("noise"), lit(0.0)).alias(
            name
        )
        for i, name in enumerate(QUANTILES)
    )
    return (
        days_df.filter(is_holdout)
        .join(
            broadcast(residual_quantiles(days_df.filter(~is_holdout))), "band", "left"
        )
        .select(
            *SERIES,
            col("ready_date").alias("forecast_date"),
            col("order_count").alias("actual"),
            *estimates,
        )
    )
