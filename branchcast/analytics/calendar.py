"""Demand on the ISO week calendar, used for year-over-year planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, weekofyear, when

from branchcast.functions.dates import iso_parts, iso_week_date
from branchcast.operators.panel import DemandPanel
from branchcast.schemas import SERIES


def build_demand_calendar(panel: DemandPanel) -> DataFrame:
    """Return ``demand`` per series and training day, with ISO week fields and calendar dates.

    ``next_year_date`` is the same ISO week and weekday in the following year. It is null for
    week 53 if that year has only 52 weeks.
    """
    year, week, weekday = map(col, ("iso_year", "iso_week", "weekday"))
    next_year_date = iso_week_date(year + 1, week, weekday)
    daily_demand = panel.training_days().select(
        *SERIES, *iso_parts("ready_date"), "order_count"
    )
    return daily_demand.select(
        *SERIES,
        year,
        week,
        weekday,
        iso_week_date(year, week, weekday).alias("ready_date"),
        when(weekofyear(next_year_date) == week, next_year_date).alias(
            "next_year_date"
        ),
        col("order_count").alias("demand"),
    )
