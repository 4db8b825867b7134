"""Streaming jobs, each run by replaying a full stored table in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchcast.plans.defaults import QUICK_FOREST, RUN, copy_history
from branchcast.schemas import RECORDED_ORDERS
from branchcast.settings import ForestSettings, RunSettings
from branchcast.sources.parquet import DataFolder
from branchcast.sources.scratch import scratch_folder
from branchcast.streaming.demand import CityTrendJob, HourlyDemandJob, NetDailyDemandJob
from branchcast.streaming.replay import replay
from branchcast.streaming.retraining import RetrainingJob
from branchcast.streaming.serving import LatestForecastJob, OverrunAlertJob


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Incrementally count incoming orders per branch, service and hour."""
    job = HourlyDemandJob(spark, scratch_folder(spark), run.since)
    return replay(
        job, DataFolder(spark, data_dir).orders(RECORDED_ORDERS), "created_ts"
    )


def stream_net_daily_demand(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Update daily demand from the change feed, net of cancelled, moved and deleted orders."""
    data = DataFolder(spark, data_dir)
    job = NetDailyDemandJob(spark, scratch_folder(spark), run.since, data.orders())
    return replay(job, data.changes(), "changed_ts")


def stream_city_trends(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Incrementally fit each city's weekly linear trend using actual orders only."""
    data = DataFolder(spark, data_dir)
    job = CityTrendJob(spark, scratch_folder(spark), run, data.lookup())
    return replay(job, data.orders(RECORDED_ORDERS), "created_ts")


def stream_forecast_overruns(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Return alerts for hours whose order count far exceeds the published forecast."""
    data = DataFolder(spark, data_dir)
    job = OverrunAlertJob(spark, scratch_folder(spark), run.since, data.history())
    return replay(job, data.orders(RECORDED_ORDERS), "created_ts")


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecasts into a serving table as runs are appended to the history."""
    job = LatestForecastJob(spark, scratch_folder(spark))
    return replay(job, DataFolder(spark, data_dir).history(), "run_date")


def stream_forest_retraining(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    forest: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Return the drift checks on incoming orders and the size of each run they trigger."""
    data = DataFolder(spark, data_dir)
    history = copy_history(data)
    job = RetrainingJob(
        spark, scratch_folder(spark), run, data.lookup(), history, forest
    )
    return replay(job, data.orders(RECORDED_ORDERS), "created_ts")
