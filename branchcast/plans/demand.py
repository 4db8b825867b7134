"""Historical demand reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchcast.analytics import load, new_branches, patterns
from branchcast.analytics.demand_index import compute_like_for_like_index
from branchcast.operators.orders import demand_orders
from branchcast.plans.defaults import RUN, load_panel
from branchcast.schemas import RECORDED_ORDERS
from branchcast.settings import RunSettings
from branchcast.sources.parquet import DataFolder
from branchcast.sources.scratch import scratch_folder
from branchcast.sources.tables import Table


def demand_gaps(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Find periods with no orders at a branch, which zero-filling treats as true zero demand."""
    return patterns.find_demand_gaps(DataFolder(spark, data_dir).orders(), run)


def demand_anomalies(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Detect days when a branch's demand deviates sharply from its recent same-weekday baseline."""
    return patterns.detect_demand_anomalies(DataFolder(spark, data_dir).orders(), run)


def booking_curve(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Compute the typical share of daily demand already booked at each lead time in days."""
    return patterns.compute_booking_curve(
        DataFolder(spark, data_dir).orders(RECORDED_ORDERS), run
    )


def new_branch_forecast(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Forecast daily demand for new branches from established branches in the same city."""
    source = DataFolder(spark, data_dir)
    return new_branches.forecast_new_branches(source.orders(), source.lookup(), run)


def like_for_like_demand_index(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Compute a daily demand index per city, adjusted for branch openings and closures."""
    source = DataFolder(spark, data_dir)
    return compute_like_for_like_index(source.orders(), source.lookup(), run)


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Estimate distinct orders per city and week, with rollups, from stored sketches."""
    source = DataFolder(spark, data_dir)
    sketches = Table(spark, scratch_folder(spark), load.ORDER_SKETCHES_SCHEMA)
    sketches.append(
        load.build_order_sketches(
            demand_orders(source.orders(), run.since), source.lookup()
        )
    )
    return load.estimate_distinct_orders(sketches.read())


def approx_hourly_load_quantiles(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Compute quantiles and the maximum of hourly branch load per city and service."""
    return load.compute_hourly_load_quantiles(load_panel(spark, data_dir, run))


def approx_busiest_slots(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Find the (branch, weekday, hour) slots that account for at least 0.1% of total demand."""
    return load.find_busiest_slots(
        demand_orders(DataFolder(spark, data_dir).orders(), run.since)
    )
