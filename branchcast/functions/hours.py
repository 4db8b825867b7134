"""Expressions for arrays that hold a day's 24 hourly values.

Shuffling one row per day and exploding it afterwards cuts the shuffled rows by a factor of 24.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, lit, sequence

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def sum_by_hour(value_col: str, hour_col: str = "hour") -> Column:
    """Aggregate ``value_col`` into an array of sums by hour of day, with 0 for empty hours."""
    sums = (
        f"sum(if(`{hour_col}` = {h}, `{value_col}`, 0))" for h in range(HOURS_PER_DAY)
    )
    return expr(f"array({', '.join(sums)})")


def sum_hour_arrays(array_col: str) -> Column:
    """Aggregate the hourly arrays in ``array_col`` into their element-wise sum."""
    sums = (f"sum(`{array_col}`[{h}])" for h in range(HOURS_PER_DAY))
    return expr(f"array({', '.join(sums)})")


def weighted_hours(array_col: str, weight_col: str) -> Column:
    """Scale ``array_col`` by ``weight_col``. Unlike ``transform``, this supports codegen."""
    products = ", ".join(
        f"`{array_col}`[{h}] * `{weight_col}`" for h in range(HOURS_PER_DAY)
    )
    return expr(
        f"if(`{weight_col}` = 1 OR `{array_col}` IS NULL, `{array_col}`, array({products}))"
    )


def explode_hours() -> Column:
    """Generate a row for each hour from 0 to 23."""
    return explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
