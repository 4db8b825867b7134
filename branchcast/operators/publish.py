"""Build the published forecast from predictions: hourly for the near term, daily afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from branchcast.functions.numbers import whole_orders
from branchcast.operators.horizon import daily_totals, repeat_weekly
from branchcast.operators.panel import DemandPanel
from branchcast.operators.skew import materialize_and_join
from branchcast.operators.trend import CITY_WEEK, horizon_growth
from branchcast.schemas import BRANCH_SERVICE, FORECAST, SERIES
from branchcast.settings import RunSettings
from branchcast.sources.scratch import materialize

HOURLY, DAILY = "hourly", "daily"


def apply_growth(
    base_forecasts: DataFrame, growth: DataFrame, run: RunSettings
) -> DataFrame:
    """Scale each ``base_forecast`` by its city's growth, adding ``factor`` and ``forecast``.

    The factor is 1 for days in the hourly tier, so that hourly and daily values agree, and where
    there is no trend. Values are not clamped: a downward trend can produce negative forecasts.
    """
    is_scaled = col("forecast_date") >= run.day(run.hourly_days)
    return (
        materialize_and_join(
            base_forecasts, growth.select(*CITY_WEEK, "growth"), CITY_WEEK, "left"
        )
        .withColumn("factor", coalesce(when(is_scaled, col("growth")), lit(1.0)))
        .withColumn("forecast", whole_orders(col("base_forecast") * col("factor")))
    )


def daily_outlook(panel: DemandPanel, first_week: DataFrame) -> DataFrame:
    """Return base and growth-adjusted forecasts per horizon day for each series with a city."""
    daily_predictions = materialize(
        daily_totals(first_week.filter(col("city").isNotNull()))
    )
    base_forecasts = repeat_weekly(daily_predictions, panel.run.last_day)
    return apply_growth(
        base_forecasts, horizon_growth(panel, daily_predictions), panel.run
    ).select(*SERIES, "forecast_date", "base_forecast", "factor", "forecast")


def hourly_tier(first_week: DataFrame, run: RunSettings) -> DataFrame:
    """Return unscaled predictions for the first ``hourly_days``, including series without a city."""
    return repeat_weekly(first_week, run.day(run.hourly_days - 1)).select(
        *BRANCH_SERVICE,
        lit(HOURLY).alias("detail_level"),
        "forecast_date",
        "hour",
        col("predicted").alias("forecast"),
    )


def daily_tier(daily_forecasts: DataFrame, run: RunSettings) -> DataFrame:
    """Return the growth-adjusted forecasts for the days after the hourly tier."""
    return daily_forecasts.filter(
        col("forecast_date") >= run.day(run.hourly_days)
    ).select(
        *BRANCH_SERVICE,
        lit(DAILY).alias("detail_level"),
        "forecast_date",
        lit(None).cast("int").alias("hour"),
        "forecast",
    )


def with_run_date(forecasts: DataFrame, run: RunSettings) -> DataFrame:
    """Add the run date and order the columns to match the history table schema."""
    return forecasts.withColumn("run_date", lit(run.run_date)).select(*FORECAST.names)


def published_forecast(panel: DemandPanel, first_week: DataFrame) -> DataFrame:
    """Build the rows to append to the history table from any model's first-week predictions."""
    first_week = materialize(
        first_week.select(*SERIES, "forecast_date", "week_index", "hour", "predicted")
    )
    hourly = hourly_tier(first_week, panel.run)
    daily = daily_tier(daily_outlook(panel, first_week), panel.run)
    return with_run_date(hourly.unionByName(daily), panel.run)
