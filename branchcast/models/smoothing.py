"""Exponential smoothing with a trend and additive weekly seasonality (Holt-Winters).

The recurrence is linear in the observations, so a series' final state is a weighted sum of its
daily counts, with weights that depend only on the calendar. This replaces a sequential pass per
series with a single aggregation over the orders, with no sorting or zero-filling of missing days.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, get, lit, to_date, when

from branchcast.errors import SettingsError
from branchcast.functions.dates import explode_date_range
from branchcast.functions.numbers import constant_array
from branchcast.operators.orders import demand_orders
from branchcast.schemas import BRANCH_SERVICE
from branchcast.settings import RunSettings

NEGLIGIBLE_DEMAND = 0.001


@dataclass(frozen=True)
class SmoothingRates:
    """Smoothing factors for the level (alpha), trend (beta) and weekday seasonality (gamma)."""

    level: float = 0.2
    trend: float = 0.02
    weekday: float = 0.1


def state_weights(n_days: int, rates: SmoothingRates) -> np.ndarray:
    """Compute each day's weight in the final level, trend and seven weekday offsets.

    The weights come from running the recurrence on one unit impulse per day. The first week
    initializes the level and offsets.
    """
    impulses = np.eye(n_days)
    level = impulses[:7].mean(axis=0)
    trend = np.zeros(n_days)
    offsets = impulses[:7] - level
    for day in range(7, n_days):
        y, offset = impulses[day], offsets[day % 7]
        new_level = rates.level * (y - offset) + (1 - rates.level) * (level + trend)
        trend = rates.trend * (new_level - level) + (1 - rates.trend) * trend
        offsets[day % 7] = (
            rates.weekday * (y - new_level) + (1 - rates.weekday) * offset
        )
        level = new_level
    return np.vstack([level, trend, offsets])


def smoothed_forecast(
    orders_df: DataFrame, run: RunSettings, rates: SmoothingRates = SmoothingRates()
) -> DataFrame:
    """Return an unrounded, non-negative ``forecast`` per branch, service and day of the horizon."""
    n_days = (run.run_date - run.since).days
    if n_days < 7:
        raise SettingsError("smoothing needs a week of history")
    level, trend, *offsets = (
        F.sum(get(constant_array(weights, "double"), col("day")))
        for weights in state_weights(n_days, rates).tolist()
    )
    day = datediff("forecast_date", lit(run.since))
    estimate = (
        col("level") + (day - n_days + 1) * col("trend") + get("offsets", day % 7)
    )
    return (
        demand_orders(orders_df, run.since, before=run.run_date)
        .withColumn("day", datediff(to_date("ready_ts"), lit(run.since)))
        .groupBy(*BRANCH_SERVICE)
        .agg(
            level.alias("level"), trend.alias("trend"), array(*offsets).alias("offsets")
        )
        .withColumn("forecast_date", explode_date_range(run.run_date, run.last_day))
        .select(
            *BRANCH_SERVICE,
            "forecast_date",
            when(estimate >= NEGLIGIBLE_DEMAND, estimate)
            .otherwise(0.0)
            .alias("forecast"),
        )
    )
