"""Extend one week of predictions to the full forecast horizon.

No week of the horizon precedes the last training week, so a tree routes all of them to the same
side of every split, and predictions repeat every seven days. Models therefore predict only the
*first week*: the rows of ``DemandPanel.first_week_hours`` plus ``raw_prediction`` and its rounded
value ``predicted``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, lit, sequence

from branchcast.functions.dates import at_hour
from branchcast.functions.numbers import round_half_even
from branchcast.schemas import SERIES


def with_rounded_prediction(df: DataFrame) -> DataFrame:
    """Add ``predicted``: ``raw_prediction`` rounded to the nearest integer, with ties to even."""
    return df.withColumn("predicted", round_half_even("raw_prediction"))


def repeat_weekly(first_week: DataFrame, end_date: date) -> DataFrame:
    """Repeat each row every seven days from its ``forecast_date`` through ``end_date``."""
    remaining_weeks = (datediff(lit(end_date), "forecast_date") / 7).cast("int")
    return (
        first_week.filter(col("forecast_date") <= end_date)
        .withColumn("weeks_ahead", explode(sequence(lit(0), remaining_weeks)))
        .withColumns(
            {
                "forecast_date": date_add("forecast_date", col("weeks_ahead") * 7),
                "week_index": col("week_index") + col("weeks_ahead"),
            }
        )
        .drop("weeks_ahead")
    )


def horizon_hours(first_week: DataFrame, end_date: date) -> DataFrame:
    """Return hourly predictions through ``end_date``, with an ``hour_ts`` column."""
    return repeat_weekly(first_week, end_date).withColumn(
        "hour_ts", at_hour(col("forecast_date"), col("hour"))
    )


def daily_totals(first_week: DataFrame) -> DataFrame:
    """Sum the 24 rounded hourly predictions into ``base_forecast`` per series and day."""
    return first_week.groupBy(*SERIES, "forecast_date", "week_index").agg(
        F.sum("predicted").alias("base_forecast")
    )
