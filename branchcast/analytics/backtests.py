"""Forecast backtests on historical run dates and rounding loss metrics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from branchcast.functions.numbers import zero_if_null, safe_divide
from branchcast.operators.panel import DemandPanel
from branchcast.operators.publish import daily_outlook
from branchcast.schemas import CITY_SERVICE, SERIES
from branchcast.session import run_concurrently


def replay_runs(
    panel: DemandPanel,
    run_dates: Sequence[date],
    model: Callable[[DemandPanel], DataFrame],
) -> DataFrame:
    """Compute the ``daily_outlook`` for each historical run date and join the ``actual`` demand.

    Order counts are computed once and reused across runs.

    Args:
        model: Predicts a panel's first week using only the days before that panel's run date.
    """

    def replay_run(run_date: date) -> DataFrame:
        as_of_panel = panel.on(run_date)
        return daily_outlook(as_of_panel, model(as_of_panel)).withColumn(
            "run_date", lit(run_date)
        )

    forecasts = run_concurrently(panel.spark, replay_run, run_dates)
    actuals = (
        panel.past_days.filter(col("ready_date") >= min(run_dates))
        .join(panel.branches, "branch_id")
        .select(
            *SERIES,
            col("ready_date").alias("forecast_date"),
            (col("day_count") * col("lookup_rows")).alias("actual"),
        )
    )
    return (
        reduce(DataFrame.unionByName, forecasts)
        .join(actuals, [*SERIES, "forecast_date"], "left")
        .withColumns(
            {
                "actual": zero_if_null("actual"),
                "lead_days": datediff("forecast_date", "run_date"),
            }
        )
    )


def growth_effect(backtest_results: DataFrame, hourly_days: int) -> DataFrame:
    """Compare daily-tier backtest error with and without the growth factor, by city and service."""
    return (
        backtest_results.filter(col("lead_days") >= hourly_days)
        .groupBy(*CITY_SERVICE)
        .agg(
            count("*").alias("n_forecasts"),
            F.sum("actual").alias("actual_total"),
            F.sum(F.abs(col("base_forecast") - col("actual"))).alias("base_error"),
            F.sum(F.abs(col("forecast") - col("actual"))).alias("adjusted_error"),
        )
        .withColumn("trend_helped", col("adjusted_error") < col("base_error"))
    )


def compute_rounding_loss(first_week: DataFrame) -> DataFrame:
    """Compute the share of each series' first-week prediction retained after hourly rounding."""
    unrounded_total = F.sum("raw_prediction")
    rounded_total = F.sum("predicted")
    is_zeroed = (col("raw_prediction") > 0) & (col("predicted") == 0)
    return (
        first_week.filter(col("city").isNotNull())
        .groupBy(*SERIES)
        .agg(
            unrounded_total.alias("unrounded_total"),
            rounded_total.alias("rounded_total"),
            safe_divide(rounded_total, unrounded_total).alias("kept_share"),
            count_if(is_zeroed).alias("zeroed_hours"),
            ((unrounded_total > 0) & (rounded_total == 0)).alias("is_erased"),
        )
    )
