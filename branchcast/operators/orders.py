"""Order filters and hourly and daily order counts.

An order is *live* if it is not cancelled, is ready on or after the start date and has a branch
and a service. *Demand* counts the live rows that also have an order id, including duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hour,
    map_from_entries,
    struct,
    to_date,
    try_element_at,
)

from branchcast.functions.dates import (
    at_hour,
    explode_date_range,
    floor_hour,
    iso_parts,
    midnight,
)
from branchcast.functions.numbers import zero_if_null
from branchcast.schemas import BRANCH_SERVICE


def is_live(since: date) -> Column:
    """Return a predicate that is true for live orders and false (never null) otherwise.

    Every condition can be pushed down to Parquet or, as the time bound is a string, to a database.
    """
    return (
        col("cancel_ts").isNull()
        & col("ready_ts").isNotNull()
        & (col("ready_ts") >= f"{since} 00:00:00")
        & col("branch_id").isNotNull()
        & col("service_type_id").isNotNull()
    )


def is_demand(since: date) -> Column:
    """Return a predicate that matches the rows that count as demand."""
    return is_live(since) & col("order_id").isNotNull()


def live_orders(orders: DataFrame, since: date) -> DataFrame:
    """Return the live orders."""
    return orders.filter(is_live(since))


def demand_orders(
    orders: DataFrame, since: date, before: date | None = None
) -> DataFrame:
    """Return the rows that count as demand, optionally only those ready before a cutoff date."""
    demand = orders.filter(is_demand(since))
    return (
        demand if before is None else demand.filter(col("ready_ts") < midnight(before))
    )


def with_calendar_features(orders: DataFrame) -> DataFrame:
    """Add ``hour_ts`` and the ISO year, week, weekday and hour, all derived from ``ready_ts``."""
    return orders.select(
        "*",
        floor_hour("ready_ts").alias("hour_ts"),
        *iso_parts("ready_ts"),
        hour("ready_ts").alias("hour"),
    )


def hourly_counts(orders: DataFrame) -> DataFrame:
    """Compute ``order_count`` per branch, service and ``hour_ts``, omitting empty hours."""
    return (
        orders.groupBy(
            *BRANCH_SERVICE,
            to_date("ready_ts").alias("day"),
            hour("ready_ts").alias("hour"),
        )
        .agg(count("*").alias("order_count"))
        .select(
            *BRANCH_SERVICE,
            at_hour(col("day"), col("hour")).alias("hour_ts"),
            "order_count",
        )
    )


def daily_counts(orders: DataFrame, keys: Sequence[str] = BRANCH_SERVICE) -> DataFrame:
    """Compute ``order_count`` per key and ``ready_date``, omitting empty days."""
    return orders.groupBy(*keys, to_date("ready_ts").alias("ready_date")).agg(
        count("*").alias("order_count")
    )


def fill_missing_days(
    counts: DataFrame, keys: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Zero-fill ``daily_counts`` output so that every key has a row for each day in the range.

    Each key collects at most one entry per day in the range, regardless of its order volume.
    """
    entries = collect_list(struct("ready_date", "order_count"))
    return (
        counts.filter(col("ready_date").between(start_date, end_date))
        .groupBy(*keys)
        .agg(map_from_entries(entries).alias("by_day"))
        .withColumn("ready_date", explode_date_range(start_date, end_date))
        .select(
            *keys,
            "ready_date",
            zero_if_null(try_element_at("by_day", "ready_date")).alias("order_count"),
        )
    )
