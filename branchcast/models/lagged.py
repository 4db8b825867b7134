"""Linear challenger model that predicts each hour from the same hour in the last four weeks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, get, greatest, lag, lit

from branchcast.errors import NoTrainingRowsError
from branchcast.functions.numbers import median_of_four, zero_if_null
from branchcast.models.evaluation import OBSERVATION_COLUMNS, Holdout
from branchcast.models.features import LABEL, with_features
from branchcast.operators.panel import DemandPanel
from branchcast.operators.skew import spread
from branchcast.schemas import SERIES
from branchcast.sources.scratch import materialize

LAG_DAYS = {"lag_7": 7, "lag_14": 14, "lag_21": 21, "lag_28": 28}
PREDICTORS = [*LAG_DAYS, "lag_median"]


def build_lag_features(panel: DemandPanel) -> DataFrame:
    """Return the training rows with lag features. Lags that predate the history are 0.

    The window runs over daily rows, lagging each day's hourly array as a whole.
    """
    window = Window.partitionBy(*SERIES).orderBy("ready_date")
    days_df = spread(panel.training_days(), SERIES, panel.training_rows).withColumns(
        {name: lag("by_hour", offset).over(window) for name, offset in LAG_DAYS.items()}
    )
    return panel.fill_hours(days_df, panel.trained_through).withColumns(
        {
            name: zero_if_null(get(name, col("hour"))) * col("lookup_rows")
            for name in LAG_DAYS
        }
    )


def _with_lag_median(df: DataFrame) -> DataFrame:
    """Add ``lag_median``, which is robust to a single holiday or spike among the lags."""
    return df.withColumn("lag_median", median_of_four(*map(col, LAG_DAYS)))


def fit_lag_model(train_df: DataFrame) -> Column:
    """Fit a linear model on the lag features and return its prediction as a column expression.

    Rows with identical lags are pre-aggregated, which greatly reduces the row count without
    changing the fit. Count variance grows with the mean, so high-volume rows are down-weighted.
    """
    lag_mean = sum(map(col, LAG_DAYS)) / len(LAG_DAYS)
    aggregated_df = materialize(
        train_df.groupBy(*LAG_DAYS).agg(
            avg(LABEL).alias("label"), (count("*") / (lag_mean + 1)).alias("weight")
        )
    )
    if aggregated_df.isEmpty():
        raise NoTrainingRowsError(
            "no training rows with four weeks of history behind them"
        )
    estimator = LinearRegression(solver="normal", weightCol="weight", regParam=1e-6)
    model = estimator.fit(with_features(_with_lag_median(aggregated_df), PREDICTORS))
    terms = (
        col(name) * float(coef) for name, coef in zip(PREDICTORS, model.coefficients)
    )
    return greatest(sum(terms, lit(model.intercept)), lit(0.0))


def lagged_holdout(holdout: Holdout) -> DataFrame:
    """Return the holdout rows with their lag features and the lag model's ``raw_prediction``."""
    features_df = build_lag_features(holdout.panel)
    ready_date = col("ready_date")
    run = holdout.earlier.run
    train_start = run.since + timedelta(days=max(LAG_DAYS.values()))
    prediction = fit_lag_model(
        features_df.filter(ready_date.between(train_start, run.day(-1)))
    )
    return _with_lag_median(features_df.filter(ready_date >= run.run_date)).select(
        *OBSERVATION_COLUMNS, *LAG_DAYS, prediction.alias("raw_prediction")
    )
