"""Seasonal baseline model that predicts the historical mean for each weekday and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, get, lit, pmod

from branchcast.functions.dates import iso_weekday
from branchcast.functions.hours import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    explode_hours,
    sum_hour_arrays,
)
from branchcast.functions.numbers import zero_if_null, safe_divide
from branchcast.operators.horizon import with_rounded_prediction
from branchcast.operators.panel import DemandPanel
from branchcast.schemas import BRANCH_SERVICE


def _training_slot_count(panel: DemandPanel) -> Column:
    """Count the occurrences of each row's weekday and hour in the training period."""
    day_offset = pmod(col("weekday") - panel.first_day.isoweekday(), lit(7))
    remaining_hours = panel.training_hours - (day_offset * HOURS_PER_DAY + col("hour"))
    return ceil(remaining_hours / HOURS_PER_WEEK)


def _predict_week_from_mean_labels(panel: DemandPanel) -> DataFrame:
    """Average fractional labels to six decimals, so float error cannot affect rounding ties."""
    keys = [*BRANCH_SERVICE, "weekday", "hour"]
    means_df = (
        panel.training_table()
        .groupBy(*keys)
        .agg(avg("order_count").alias("raw_prediction"))
    )
    hours_df = panel.first_week_hours().join(means_df, keys, "left")
    return with_rounded_prediction(
        hours_df.withColumn(
            "raw_prediction", F.round(zero_if_null("raw_prediction"), 6)
        )
    )


def seasonal_mean_week(panel: DemandPanel) -> DataFrame:
    """Predict the first week as the mean training count per branch, service, weekday and hour.

    The mean is taken across all of the branch's cities and is 0 where there are no training rows.
    Hours without orders only affect the denominator, which is derived from the calendar to avoid
    building the zero-filled training table.
    """
    if panel.labels is not None:
        return _predict_week_from_mean_labels(panel)
    branch_counts_df = (
        panel.branches.filter(col("city").isNotNull())
        .groupBy("branch_id")
        .agg(F.sum("lookup_rows").alias("lookup_rows"), count("*").alias("n_cities"))
    )
    weekday_sums_df = (
        panel.past_days.groupBy(
            *BRANCH_SERVICE, iso_weekday("ready_date").alias("weekday")
        )
        .agg(sum_hour_arrays("by_hour").alias("by_hour"))
        .join(branch_counts_df, "branch_id")
    )
    order_total = get("by_hour", col("hour")) * col("lookup_rows")
    mean = zero_if_null(
        safe_divide(order_total, _training_slot_count(panel) * col("n_cities"))
    )
    return with_rounded_prediction(
        panel.first_week_days()
        .join(weekday_sums_df, [*BRANCH_SERVICE, "weekday"], "left")
        .withColumn("hour", explode_hours())
        .withColumn("raw_prediction", mean)
        .drop("by_hour", "lookup_rows", "n_cities")
    )
