"""Rounding and ratio expressions that handle the edge cases relevant to forecasts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least, lit, rint, try_divide


def round_half_even(value: Column | str) -> Column:
    """Round to the nearest integer, with ties to even (banker's rounding)."""
    return rint(value).cast("long")


def whole_orders(value: Column | str) -> Column:
    """Round to six decimals before ``round_half_even`` so floating-point error cannot flip ties."""
    return round_half_even(F.round(value, 6))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero and normalizing -0.0 to 0.0."""
    return try_divide(numerator.cast("double"), denominator.cast("double")) + 0.0


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def to_big_decimal(value: Column) -> Column:
    """Cast ``value`` to ``decimal(38, 0)`` for sums and products that would overflow 64 bits."""
    return value.cast("decimal(38, 0)")


def median_of_four(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the median of four values, or null if any is null."""
    return (a + b + c + d - least(a, b, c, d) - greatest(a, b, c, d)) / 2


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal of the SQL ``element_type`` in one JVM call, regardless of length."""
    literals = ", ".join(f"'{value}'" for value in values)
    return expr(f"CAST(array({literals}) AS array<{element_type}>)")
