"""Queries for each stage of the forecast pipeline, using the seasonal mean model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from branchcast.analytics import attribution, backtests, calendar, coverage, planning
from branchcast.jobs.holidays import store_adjusted_labels
from branchcast.models.robust_trend import fit_robust_trends
from branchcast.models.seasonal import seasonal_mean_week
from branchcast.operators import publish, trend
from branchcast.operators.horizon import daily_totals, horizon_hours
from branchcast.operators.lookup import attach_city
from branchcast.operators.orders import live_orders, with_calendar_features
from branchcast.operators.skew import join_skewed
from branchcast.plans.defaults import RUN, load_panel
from branchcast.schemas import CITY_SERVICE, RECORDED_ORDERS, SERIES
from branchcast.session import run_concurrently
from branchcast.settings import RunSettings
from branchcast.sources.parquet import DataFolder
from branchcast.sources.scratch import materialize, scratch_folder


def live_orders_with_city(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Return orders eligible for forecasting, with city, hour and ISO calendar features."""
    data = DataFolder(spark, data_dir)
    enriched_df = attach_city(live_orders(data.orders(), run.since), data.lookup())
    return with_calendar_features(enriched_df.select("order_id", "ready_ts", *SERIES))


def run_bounds(spark: SparkSession, data_dir: str, run: RunSettings = RUN) -> DataFrame:
    """Return the time range of the order history and the run's hour and week boundaries."""
    return coverage.compute_run_bounds(DataFolder(spark, data_dir).orders(), run)


def series_catalog(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """List the series to forecast, with their historical and booked order counts."""
    data = DataFolder(spark, data_dir)
    return coverage.build_series_catalog(data.orders(), data.lookup(), run)


def hourly_demand_panel(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Return zero-filled hourly order counts per series through the last booked hour."""
    return load_panel(spark, data_dir, run).hourly_panel()


def training_table(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Return zero-filled hourly rows before the run date, with the random forest's features."""
    return load_panel(spark, data_dir, run).training_table()


def seasonal_mean_predictions(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Predict each hour of the horizon as the series mean for that weekday and hour."""
    first_week_df = seasonal_mean_week(load_panel(spark, data_dir, run))
    return horizon_hours(first_week_df, run.last_day).select(
        *SERIES,
        "hour_ts",
        "week_index",
        col("raw_prediction").alias("mean_count"),
        "predicted",
    )


def weekly_city_totals(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Aggregate orders by city, service and week, filling the current week with predictions."""
    panel = load_panel(spark, data_dir, run)
    return trend.weekly_city_totals(panel, daily_totals(seasonal_mean_week(panel)))


def city_trend_lines(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Fit a least-squares trend per city and service, using complete weeks only."""
    trends_df = trend.fit_trends(weekly_city_totals(spark, data_dir, run))
    return trends_df.select(*CITY_SERVICE, "n_weeks", "slope", "intercept")


def robust_city_trends(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Fit city trends that downweight outlier weeks, such as holidays and service pauses."""
    return fit_robust_trends(weekly_city_totals(spark, data_dir, run))


def city_growth_factors(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Compute week-over-week trend ratios and cumulative growth factors over the horizon."""
    panel = load_panel(spark, data_dir, run)
    return trend.horizon_growth(panel, daily_totals(seasonal_mean_week(panel)))


def daily_outlook(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Return daily forecasts per series, before and after applying the city growth factor."""
    panel = load_panel(spark, data_dir, run)
    return publish.daily_outlook(panel, seasonal_mean_week(panel))


def trend_adjusted_forecast(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Build the published forecast: near-term hourly rows, then growth-adjusted daily rows."""
    panel = load_panel(spark, data_dir, run)
    return publish.published_forecast(panel, seasonal_mean_week(panel))


def top_down_weekly_forecast(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Allocate each city's weekly trend to its branches as integers that sum to the city total."""
    panel = load_panel(spark, data_dir, run)
    growth_df = trend.horizon_growth(panel, daily_totals(seasonal_mean_week(panel)))
    return planning.top_down_forecast(panel, growth_df)


def growth_factor_backtest(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN, days_back: int = 35
) -> DataFrame:
    """Backtest whether trend adjustment reduced an earlier run's error, per city and service."""
    panel = load_panel(spark, data_dir, run)
    backtest_df = backtests.replay_runs(
        panel, [run.day(-days_back)], seasonal_mean_week
    )
    return backtests.growth_effect(backtest_df, run.hourly_days)


def hourly_rounding_loss(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Compute the weekly demand lost or gained per series by rounding hourly predictions."""
    return backtests.compute_rounding_loss(
        seasonal_mean_week(load_panel(spark, data_dir, run))
    )


def iso_week_demand_calendar(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Aggregate demand by series, ISO year, week and weekday, with next year's matching date."""
    return calendar.build_demand_calendar(load_panel(spark, data_dir, run))


def holiday_effects(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Return holiday-adjusted training rows joined with the city trends fitted on them."""
    panel = load_panel(spark, data_dir, run)
    holidays_df = DataFolder(spark, data_dir).holidays()
    labels_df = store_adjusted_labels(panel, holidays_df, scratch_folder(spark))
    adjusted = panel.with_labels(labels_df, "adjusted_count")
    weekly_df = trend.weekly_city_totals(
        adjusted, daily_totals(seasonal_mean_week(adjusted))
    )
    coefficient_cols = [
        when(F.abs(c) > 1e-6, col(c)).otherwise(0.0).alias(c)
        for c in ("slope", "intercept")
    ]
    trends_df = materialize(
        trend.fit_trends(weekly_df).select(*CITY_SERVICE, *coefficient_cols)
    )
    measure_cols = (
        "is_holiday",
        "baseline",
        "effect",
        "adjusted_count",
        "slope",
        "intercept",
    )
    joined_df = join_skewed(labels_df, trends_df, CITY_SERVICE, "left")
    return joined_df.select(*SERIES, "hour_ts", "order_count", *measure_cols)


def forecast_change_attribution(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    weeks_back: Sequence[int] = (8, 0),
    days_apart: int = 14,
) -> DataFrame:
    """Attribute changes between runs ``days_apart`` days apart to series, prediction and growth."""
    data = DataFolder(spark, data_dir)
    orders = data.orders(RECORDED_ORDERS)
    lookup = data.lookup()

    def compare_runs(weeks: int) -> DataFrame:
        later_run = run.on(run.day(-7 * weeks))
        return attribution.attribute_changes(
            orders, lookup, later_run, later_run.day(-days_apart)
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, compare_runs, weeks_back)
    )
