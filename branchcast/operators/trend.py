"""Weekly growth per city and service, from a linear trend because tree models cannot extrapolate."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    lit,
    map_from_arrays,
    sequence,
    when,
)

from branchcast.functions.dates import date_range
from branchcast.functions.numbers import (
    constant_array,
    to_big_decimal,
    zero_if_null,
    safe_divide,
)
from branchcast.operators.horizon import repeat_weekly
from branchcast.operators.panel import DemandPanel
from branchcast.schemas import CITY_SERVICE, DOUBLE

CITY_WEEK = [*CITY_SERVICE, "week_index"]
# Fractional totals are scaled by this factor and fitted as fixed-point integers.
FIXED_POINT_SCALE = 10**12


def count_days_per_week(panel: DemandPanel) -> Counter[int]:
    """Count the training and blended forecast days in each week. All series share these days."""
    run = panel.run
    training_dates = date_range(panel.first_day, panel.trained_through.date())
    blend_dates = date_range(run.run_date, run.day(run.blend_days - 1))
    return Counter(panel.week_of(day) for day in training_dates + blend_dates)


def blend_history(panel: DemandPanel, daily_predictions: DataFrame) -> DataFrame:
    """Union each series' history with its first ``blend_days`` of predictions, treated as actuals."""
    history = panel.past_weeks().select(*CITY_WEEK, "order_count")
    forecasts = repeat_weekly(
        daily_predictions, panel.run.day(panel.run.blend_days - 1)
    ).select(*CITY_WEEK, col("base_forecast").alias("order_count"))
    return history.unionByName(forecasts).filter(col("city").isNotNull())


def weekly_city_totals(panel: DemandPanel, daily_predictions: DataFrame) -> DataFrame:
    """Compute ``total_orders``, ``n_days`` and ``is_complete`` per city, service and week.

    Args:
        daily_predictions: The ``daily_totals`` of a model's first-week predictions.
    """
    day_counts = count_days_per_week(panel)
    weeks = constant_array(day_counts, "int")
    days_by_week = map_from_arrays(weeks, constant_array(day_counts.values(), "int"))
    empty_weeks = panel.located_series.select(
        *CITY_SERVICE, explode(weeks).alias("week_index"), lit(0).alias("order_count")
    )
    return (
        blend_history(panel, daily_predictions)
        .unionByName(empty_weeks)
        .groupBy(*CITY_WEEK)
        .agg(F.sum("order_count").alias("total_orders"))
        .withColumn("n_days", days_by_week[col("week_index")])
        .withColumn("is_complete", col("n_days") == 7)
    )


def complete_weeks(weekly_totals: DataFrame) -> DataFrame:
    """Filter to weeks with all seven days; a partial week would look like a drop in demand."""
    return weekly_totals.filter("is_complete")


def solve_lines(sums: DataFrame, y_scale: int = 1) -> DataFrame:
    """Add least-squares coefficients from ``n_weeks`` and ``sum_x``, ``_xx``, ``_y``, ``_xy``.

    Growth depends on whether a trend is exactly zero, which floating point cannot reliably test.
    The line is therefore also stored in integer form, as ``(level + rise * week_index) / scale``.
    ``y_scale`` is the fixed-point factor already applied to the order counts in ``sums``.
    """
    n, x, xx, y, xy = (
        to_big_decimal(col(c))
        for c in ("n_weeks", "sum_x", "sum_xx", "sum_y", "sum_xy")
    )
    is_single_week = col("n_weeks") == 1
    return sums.withColumns(
        {
            "level": when(is_single_week, y).otherwise(y * xx - x * xy),
            "rise": n * xy - x * y,
            "scale": when(is_single_week, 1).otherwise(n * xx - x * x) * y_scale,
        }
    ).withColumns(
        {
            "slope": safe_divide(col("rise"), col("scale")),
            "intercept": safe_divide(col("level"), col("scale")),
        }
    )


def fit_trends(weekly_totals: DataFrame) -> DataFrame:
    """Fit a linear trend to the complete weeks of each city and service in a single aggregation."""
    y_scale = (
        FIXED_POINT_SCALE
        if weekly_totals.schema["total_orders"].dataType == DOUBLE
        else 1
    )
    x = col("week_index").cast("long")
    y = to_big_decimal(col("total_orders") * y_scale)
    return solve_lines(
        complete_weeks(weekly_totals)
        .groupBy(*CITY_SERVICE)
        .agg(
            count("*").cast("int").alias("n_weeks"),
            F.sum(x).alias("sum_x"),
            F.sum(x * x).alias("sum_xx"),
            F.sum(y).alias("sum_y"),
            F.sum(y * x).alias("sum_xy"),
        ),
        y_scale,
    )


def growth_factors(trends: DataFrame, base_week: int, last_week: int) -> DataFrame:
    """Extrapolate each trend line over a range of weeks into ``trend``, ``ratio`` and ``growth``.

    ``ratio`` is the week-over-week trend ratio, or 0 if the previous value is missing or zero.
    ``growth`` is the cumulative product of the ratios since the base week. This simplifies to the
    trend divided by the base trend, except that it stays 0 once a trend has been 0. A line that
    starts at zero with a nonzero slope would have infinite growth, so its growth is set to 1.
    """
    week = col("week_index")

    def scaled_trend(index: Column | int) -> Column:
        return col("level") + col("rise") * index

    has_been_zero = exists(
        sequence(lit(base_week), week), lambda w: scaled_trend(w) == 0
    )
    ratio = when(
        week > base_week, safe_divide(scaled_trend(week), scaled_trend(week - 1))
    )
    growth = (
        when(week == base_week, 0.0)
        .when((scaled_trend(base_week) == 0) & (col("rise") != 0), 1.0)
        .when(has_been_zero, 0.0)
        .otherwise(safe_divide(scaled_trend(week), scaled_trend(base_week)))
    )
    return trends.withColumn(
        "week_index", explode(sequence(lit(base_week), lit(last_week)))
    ).select(
        *CITY_WEEK,
        safe_divide(scaled_trend(week), col("scale")).alias("trend"),
        zero_if_null(ratio).alias("ratio"),
        growth.alias("growth"),
    )


def horizon_growth(panel: DemandPanel, daily_predictions: DataFrame) -> DataFrame:
    """Compute ``growth_factors`` from the run date's week through the last week of the horizon."""
    trends = fit_trends(weekly_city_totals(panel, daily_predictions))
    run = panel.run
    return growth_factors(
        trends, panel.week_of(run.run_date), panel.week_of(run.last_day)
    )
