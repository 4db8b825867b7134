"""Queries on the branch-to-city lookup, which is manually maintained and has no constraints.

Cities are always compared exactly, without normalizing case, whitespace or Unicode form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from branchcast.operators.skew import join_skewed


def count_branch_city_rows(lookup: DataFrame) -> DataFrame:
    """Count the rows per branch and city as ``lookup_rows``, including null cities."""
    return (
        lookup.filter(col("branch_id").isNotNull())
        .groupBy("branch_id", "city")
        .agg(count("*").alias("lookup_rows"))
    )


def distinct_branch_cities(lookup: DataFrame) -> DataFrame:
    """Return the distinct branch and city pairs, excluding nulls."""
    return (
        count_branch_city_rows(lookup)
        .filter(col("city").isNotNull())
        .drop("lookup_rows")
    )


def primary_cities(lookup: DataFrame) -> DataFrame:
    """Return each branch's first city in code point order, to avoid double counting in totals."""
    return (
        lookup.filter(col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.min("city").alias("city"))
    )


def attach_city(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join orders to the lookup on branch: one row per match, or a null city if unmatched."""
    return join_skewed(orders, lookup, ["branch_id"], "left")
