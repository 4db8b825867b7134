"""Jobs that write the forecast history, each run against a scratch copy of the table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from branchcast.jobs.compaction import compact_history
from branchcast.jobs.forecast import backfill, run_forecast
from branchcast.jobs.release import release_forecast
from branchcast.operators.history import run_summary
from branchcast.plans.defaults import QUICK_FOREST, RUN, copy_history
from branchcast.settings import ForestSettings, RunSettings
from branchcast.sources.parquet import DataFolder
from branchcast.sources.scratch import scratch_folder


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    forest: ForestSettings = QUICK_FOREST,
) -> DataFrame:
    """Train the random forest, scale its forecast by city trends, and append and return the run."""
    data = DataFolder(spark, data_dir)
    return run_forecast(
        spark, run, data.order_source, data.city_source, copy_history(data), forest
    )


def forecast_history_append(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Append a run twice to simulate a same-day rerun, and summarise the resulting history."""
    data = DataFolder(spark, data_dir)
    history = copy_history(data)
    run_df = run_forecast(
        spark, run, data.order_source, data.city_source, history, forest=None
    )
    history.append(run_df)
    return run_summary(history.read())


def forecast_run_restart(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Restart the previous day's run twice to demonstrate idempotency, and return the history."""
    data = DataFolder(spark, data_dir)
    history = copy_history(data)
    prev_run = run.on(run.day(-1))
    for _ in range(2):
        run_forecast(
            spark,
            prev_run,
            data.order_source,
            data.city_source,
            history,
            forest=None,
            restart=True,
        )
    return history.read()


def forecast_backfill(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN, days_back: int = 11
) -> DataFrame:
    """Backfill and return recently missed runs, using the orders known as of each run date."""
    data = DataFolder(spark, data_dir)
    history = copy_history(data)
    first_run = run.on(run.day(-days_back))
    backfilled_dates = backfill(
        spark,
        first_run,
        run.day(-1),
        data.order_source,
        data.city_source,
        history,
        forest=None,
    )
    return history.read(backfilled_dates)


def forecast_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per run and slot, with each key's original row count."""
    return compact_history(
        DataFolder(spark, data_dir).history(), scratch_folder(spark)
    ).read()


def scheduled_forecast_release(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = RUN,
    day_offsets: Sequence[int] = (0, 7),
) -> DataFrame:
    """Return the release check results and stored row counts for each run and branch.

    By default this covers the given run and one a week later, which uses stale orders.
    """
    data = DataFolder(spark, data_dir)
    history = copy_history(data)
    quarantine_dir = scratch_folder(spark)
    runs = [run.on(run.day(offset)) for offset in day_offsets]
    sources = data.order_source, data.city_source
    checks = [
        release_forecast(spark, r, *sources, history, quarantine_dir, forest=None)
        for r in runs
    ]
    join_keys = ["run_date", "branch_id"]
    grouped_history = history.read(r.run_date for r in runs).groupBy(*join_keys)
    return (
        reduce(DataFrame.unionByName, checks)
        .join(grouped_history.agg(count("*").alias("stored_rows")), join_keys, "left")
        .fillna({"stored_rows": 0})
    )
