"""Training and evaluation queries for the random forest and alternative models.

By default, the forest queries train the small ``QUICK_FOREST`` and log that they are using it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from branchcast.analytics.backtests import replay_runs
from branchcast.functions.dates import at_hour
from branchcast.models import evaluation
from branchcast.models.cancellations import predict_cancellation_risk
from branchcast.models.clusters import cluster_branches
from branchcast.models.evaluation import Holdout
from branchcast.models.forest import forest_week, train_forest, train_forests_on
from branchcast.models.intervals import predict_holdout_intervals
from branchcast.models.lagged import lagged_holdout
from branchcast.models.leaderboard import build_leaderboard
from branchcast.models.out_of_bag import out_of_bag_score
from branchcast.models.saved import load_forest, save_forest, predict_with_saved_forest
from branchcast.models.smoothing import smoothed_forecast
from branchcast.operators.horizon import horizon_hours
from branchcast.operators.orders import demand_orders
from branchcast.plans.defaults import FULL_DEPTH_FOREST, QUICK_FOREST, RUN, load_panel
from branchcast.schemas import RECORDED_ORDERS, SERIES
from branchcast.settings import ForestSettings, RunSettings
from branchcast.sources.parquet import DataFolder
from branchcast.sources.scratch import scratch_folder


def forest_hourly_predictions(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    forest: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Predict each hour of the horizon with a single random forest trained on all series."""
    first_week_df = forest_week(load_panel(spark, data_dir, run), forest)
    return horizon_hours(first_week_df, run.last_day).select(
        *SERIES, "hour_ts", "week_index", "raw_prediction", "predicted"
    )


def full_depth_forest_predictions(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    trees: int = FULL_DEPTH_FOREST.trees,
) -> DataFrame:
    """Predict each hour of the horizon with a random forest of maximum depth 30."""
    return forest_hourly_predictions(spark, data_dir, run, ForestSettings(trees))


def forest_out_of_bag_score(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    forest: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Return the out-of-bag prediction for each training row, with the R-squared score."""
    return out_of_bag_score(load_panel(spark, data_dir, run), forest)


def forest_holdout_score(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    forest: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Score a random forest, using the last week of history as the holdout set."""
    return evaluation.score_holdout(Holdout(load_panel(spark, data_dir, run)), forest)


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    forest: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Compute the forest's feature importances for branch, service, weekday, hour and week."""
    return evaluation.compute_feature_importance(
        load_panel(spark, data_dir, run), forest
    )


def forest_settings_search(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    forest: ForestSettings = QUICK_FOREST,
    depths: Sequence[int] = (4, 8, 12),
    leaf_sizes: Sequence[int] = (1, 20),
) -> DataFrame:
    """Grid search depth and leaf size, returning holdout errors with the best pair flagged."""
    holdout = Holdout(load_panel(spark, data_dir, run))
    return evaluation.run_grid_search(holdout, forest, depths, leaf_sizes)


def saved_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    forest: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Score the hourly horizon with a week-old forest, before and after a save/load round trip."""
    panel = load_panel(spark, data_dir, run)
    model_path = scratch_folder(spark)
    trained = train_forest(panel.on(run.day(-7)), forest)
    save_forest(spark, trained, model_path)
    loaded = load_forest(spark, model_path)
    first_week_df = trained.score(
        predict_with_saved_forest(loaded, panel), "unsaved_prediction"
    )
    trained_through = loaded.trained_through
    return horizon_hours(first_week_df, run.day(run.hourly_days - 1)).select(
        *SERIES,
        "hour_ts",
        "week_index",
        at_hour(trained_through.date(), trained_through.hour).alias("trained_through"),
        "raw_prediction",
        "unsaved_prediction",
        "predicted",
    )


def forest_rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    forest: ForestSettings = QUICK_FOREST,
    weeks_back: Sequence[int] = (9, 7, 5),
) -> DataFrame:
    """Backtest the trend-adjusted forest forecast on earlier run dates against daily actuals."""
    run_dates = [run.day(-7 * weeks) for weeks in weeks_back]
    panel = load_panel(spark, data_dir, run)
    forests_by_date = train_forests_on(panel, run_dates, forest)

    def predict_week(backtest_panel: DemandPanel) -> DataFrame:
        return forests_by_date[backtest_panel.run.run_date].predict_week(backtest_panel)

    return replay_runs(panel, run_dates, predict_week).select(
        "run_date", *SERIES, "forecast_date", "lead_days", "forecast", "actual"
    )


def city_forests(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    forest: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Predict the holdout week with a separate random forest for each city."""
    return evaluation.score_holdout_by_city(
        Holdout(load_panel(spark, data_dir, run)), forest
    )


def lagged_demand_model(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Predict the holdout week using same-hour lag features from the previous four weeks."""
    return lagged_holdout(Holdout(load_panel(spark, data_dir, run)))


def model_leaderboard(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Rank the hourly models per service by their error on the holdout week."""
    forest_settings = {
        "quick_forest": QUICK_FOREST,
        "full_depth_forest": FULL_DEPTH_FOREST,
    }
    return build_leaderboard(Holdout(load_panel(spark, data_dir, run)), forest_settings)


def daily_forecast_intervals(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Return daily prediction intervals, central estimates and actuals for the holdout week."""
    return predict_holdout_intervals(Holdout(load_panel(spark, data_dir, run)))


def smoothed_daily_forecast(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Forecast daily demand per branch and service using exponential smoothing."""
    return smoothed_forecast(DataFolder(spark, data_dir).orders(), run)


def branch_profile_clusters(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Group branches into five clusters by weekly demand profile."""
    orders_df = DataFolder(spark, data_dir).orders()
    return cluster_branches(demand_orders(orders_df, run.since, before=run.run_date))


def order_cancellation_risk(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN, days_back: int = 14
) -> DataFrame:
    """Predict cancellation probability for future orders and the last ``days_back`` days'."""
    orders_df = DataFolder(spark, data_dir).orders(RECORDED_ORDERS)
    return predict_cancellation_risk(orders_df, run.since, run.day(-days_back))
