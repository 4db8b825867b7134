"""Compare all hourly models on the same holdout week to select the one to publish."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, sqrt, to_date

from branchcast.functions.numbers import safe_divide, round_half_even
from branchcast.models.evaluation import OBSERVATION_COLUMNS, Holdout, squared_error
from branchcast.models.features import LABEL
from branchcast.models.forest import score_forest
from branchcast.models.lagged import lagged_holdout
from branchcast.models.seasonal import seasonal_mean_week
from branchcast.schemas import SERIES
from branchcast.session import run_concurrently
from branchcast.settings import ForestSettings


def _predict_seasonal_mean(holdout: Holdout) -> DataFrame:
    join_keys = [*SERIES, "weekday", "hour"]
    means_df = seasonal_mean_week(holdout.earlier).select(*join_keys, "raw_prediction")
    return holdout.rows().join(means_df, join_keys)


def _predict_forest(holdout: Holdout, settings: ForestSettings) -> DataFrame:
    return score_forest(holdout.earlier, holdout.rows(), settings)


def rank_models(scored_df: DataFrame) -> DataFrame:
    """Rank the models within each service by ``hourly_rmse`` and add ``daily_wape``.

    ``daily_wape`` uses daily totals of rounded hourly predictions, to match the published output.
    """
    rank_window = Window.partitionBy("service_type_id").orderBy("hourly_rmse", "model")
    return (
        scored_df.groupBy("model", *SERIES, to_date("hour_ts"))
        .agg(
            count("*").alias("n_hours"),
            F.sum(squared_error("raw_prediction")).alias("squared_error"),
            F.sum(round_half_even("raw_prediction") - col(LABEL)).alias("day_error"),
            F.sum(LABEL).alias("actual"),
        )
        .groupBy("service_type_id", "model")
        .agg(
            F.sum("n_hours").alias("n_hours"),
            sqrt(F.sum("squared_error") / F.sum("n_hours")).alias("hourly_rmse"),
            safe_divide(F.sum(F.abs("day_error")), F.sum("actual")).alias("daily_wape"),
        )
        .withColumn("model_rank", row_number().over(rank_window))
    )


def build_leaderboard(
    holdout: Holdout, forests: Mapping[str, ForestSettings]
) -> DataFrame:
    """Score and rank the seasonal mean, the lag model and each named forest on the holdout set."""
    models: dict[str, Callable[[Holdout], DataFrame]] = {
        "seasonal_mean": _predict_seasonal_mean,
        "lagged": lagged_holdout,
        **{
            name: partial(_predict_forest, settings=settings)
            for name, settings in forests.items()
        },
    }

    def score_model(name: str) -> DataFrame:
        scored_df = models[name](holdout)
        return scored_df.select(
            lit(name).alias("model"), *OBSERVATION_COLUMNS, "raw_prediction"
        )

    scored_dfs = run_concurrently(holdout.panel.spark, score_model, models)
    return rank_models(reduce(DataFrame.unionByName, scored_dfs))
