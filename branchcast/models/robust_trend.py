"""City-level trends that are robust to outliers such as holidays and pauses (Huber regression)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from branchcast.functions.numbers import zero_if_null, safe_divide
from branchcast.operators.skew import spread
from branchcast.operators.trend import complete_weeks
from branchcast.schemas import CITY_SERVICE

ZERO_TOLERANCE = 1e-6


def _fit_weighted_line(points: Column, weights: Column) -> Column:
    """Return the ``slope`` and ``intercept`` of the weighted least-squares fit to ``points``."""
    terms = zip_with(
        points,
        weights,
        lambda p, w: array(w, w * p.x, w * p.y, w * p.x * p.x, w * p.x * p.y),
    )

    def accumulate(sums: Column, term: Column) -> Column:
        return zip_with(sums, term, lambda total, value: total + value)

    def solve(sums: Column) -> Column:
        n, x, y, xx, xy = (sums[i] for i in range(5))
        slope = zero_if_null(safe_divide(n * xy - x * y, n * xx - x * x))
        return struct(slope.alias("slope"), ((y - slope * x) / n).alias("intercept"))

    return aggregate(terms, lit([0.0] * 5), accumulate, solve)


def _absolute_residuals(points: Column, line: Column) -> Column:
    return transform(points, lambda p: F.abs(p.y - (line.slope * p.x + line.intercept)))


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) > ZERO_TOLERANCE, value).otherwise(0.0)


def fit_robust_trends(weekly_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit a trend per city and service on complete weeks, iteratively down-weighting outliers.

    ``threshold`` is twice the median absolute OLS residual, with a minimum of 1. Weeks whose
    current residual exceeds it get weight ``threshold / abs(residual)``. Each group has one point
    per calendar week, so all iterations run in a single expression with no extra shuffles.
    """
    point = struct(
        col("week_index").cast("double").alias("x"),
        col("total_orders").cast("double").alias("y"),
    )
    points = col("weeks")
    n = col("n_weeks")
    threshold = col("threshold")
    twice_median = get("misses", ((n - 1) / 2).cast("int")) + get(
        "misses", (n / 2).cast("int")
    )

    def refit(line: Column, _: Column) -> Column:
        weights = transform(
            _absolute_residuals(points, line),
            lambda r: threshold / greatest(r, threshold),
        )
        return _fit_weighted_line(points, weights)

    return (
        spread(complete_weeks(weekly_df), CITY_SERVICE)
        .groupBy(*CITY_SERVICE)
        .agg(sort_array(collect_list(point)).alias("weeks"))
        .withColumn("n_weeks", size(points))
        .withColumn("ordinary", _fit_weighted_line(points, array_repeat(lit(1.0), n)))
        .withColumn("misses", sort_array(_absolute_residuals(points, col("ordinary"))))
        .withColumn("threshold", greatest(twice_median, lit(1.0)))
        .withColumn(
            "line", aggregate(array_repeat(lit(0), iterations), "ordinary", refit)
        )
        .select(
            *CITY_SERVICE,
            "n_weeks",
            "threshold",
            _snap_to_zero(col("line.slope")).alias("slope"),
            _snap_to_zero(col("line.intercept")).alias("intercept"),
        )
    )
