"""Change feed processing and point-in-time snapshots for the order table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    greatest,
    least,
    lit,
    max_by,
    struct,
    to_date,
)

from branchcast.operators.panel import live_counts, merge_days, pack_days

DELETE = "delete"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_seq`` per order id, regardless of row order.

    Uses an aggregate rather than a window, so an order with many changes is reduced before the
    shuffle. Changes with a null order id are dropped.
    """
    payload = struct(*(name for name in changes.columns if name != "order_id"))
    return (
        changes.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(max_by(payload, "change_seq").alias("change"))
        .select("order_id", "change.*")
    )


def exclude_deletes(changes: DataFrame) -> DataFrame:
    """Filter delete events out of the change feed."""
    return changes.filter(col("change_type") != DELETE)


def build_versioned_days(
    orders: DataFrame, since: date, first_run: date, last_run: date
) -> DataFrame:
    """Build ``pack_days`` counts, versioned by the range of run dates when the orders were live.

    A run sees the orders created, and not yet cancelled, before 00:00 on its date. Clipping both
    dates to the run range keeps the result about as small as unversioned day counts, so a single
    scan of the orders serves every run in the range.
    """
    versioned_orders = orders.withColumns(
        {
            "live_from": greatest(date_add(to_date("created_ts"), 1), lit(first_run)),
            "live_through": least(to_date("cancel_ts"), lit(last_run)),
            "cancel_ts": lit(None),
        }
    )
    counts = live_counts(versioned_orders, since).filter(
        col("live_from") <= col("live_through")
    )
    return pack_days(counts, "live_from", "live_through")


def days_as_of(versioned_days: DataFrame, run_date: date) -> DataFrame:
    """Return the day counts as of ``run_date`` from the output of ``build_versioned_days``."""
    was_live = lit(run_date).between(col("live_from"), col("live_through"))
    return merge_days(versioned_days.filter(was_live))
