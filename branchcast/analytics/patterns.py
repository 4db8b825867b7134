"""Demand patterns the random forest does not adjust for: gaps, anomalies and booking lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    sqrt,
    struct,
    to_date,
    when,
)

from branchcast.functions.dates import iso_weekday
from branchcast.functions.numbers import median_of_four
from branchcast.operators.orders import daily_counts, demand_orders, fill_missing_days
from branchcast.settings import RunSettings


def _count_daily_branch_orders(orders: DataFrame, run: RunSettings) -> DataFrame:
    return daily_counts(
        demand_orders(orders, run.since, before=run.run_date), ["branch_id"]
    )


def find_demand_gaps(
    orders: DataFrame, run: RunSettings, min_days: int = 3
) -> DataFrame:
    """Find gaps of at least ``min_days`` days in each branch's demand, classified by ``kind``.

    Gaps are derived from adjacent dates with demand, without generating rows for the missing days.
    """
    date_window = Window.partitionBy("branch_id").orderBy("ready_date")
    ready_date = col("ready_date")
    start_date = lit(run.since)
    end_date = lit(run.day(-1))
    leading_gap = struct(
        start_date.alias("first_date"), (ready_date - 1).alias("last_date")
    )
    following_gap = struct(
        (ready_date + 1).alias("first_date"),
        coalesce(col("next") - 1, end_date).alias("last_date"),
    )
    gap_kind = (
        when(col("first_date") == start_date, "before_first_order")
        .when(col("last_date") == end_date, "after_last_order")
        .otherwise("pause")
    )
    return (
        _count_daily_branch_orders(orders, run)
        .withColumns(
            {
                "previous": lag(ready_date).over(date_window),
                "next": lead(ready_date).over(date_window),
            }
        )
        .select(
            "branch_id",
            inline(array(when(isnull("previous"), leading_gap), following_gap)),
        )
        .withColumns(
            {"n_days": datediff("last_date", "first_date") + 1, "kind": gap_kind}
        )
        .filter(col("n_days") >= min_days)
    )


def detect_demand_anomalies(
    orders: DataFrame, run: RunSettings, min_score: float = 4.0
) -> DataFrame:
    """Find outliers in daily branch demand against the same-weekday median of the prior four weeks.

    ``score`` is the z-score, assuming Poisson-distributed counts.
    """
    date_window = Window.partitionBy("branch_id").orderBy("ready_date")
    expected = median_of_four(
        *(lag("demand", 7 * weeks).over(date_window) for weeks in (1, 2, 3, 4))
    )
    stddev = sqrt(greatest("expected", lit(1.0)))
    return (
        fill_missing_days(
            _count_daily_branch_orders(orders, run),
            ["branch_id"],
            run.since,
            run.day(-1),
        )
        .withColumnRenamed("order_count", "demand")
        .withColumn("expected", expected)
        .withColumn("score", (col("demand") - col("expected")) / stddev)
        .filter(F.abs("score") > min_score)
    )


def compute_booking_curve(
    orders: DataFrame, run: RunSettings, max_days_ahead: int = 21
) -> DataFrame:
    """Compute the share of past demand booked at least N days ahead, by service and weekday."""
    lead_days = datediff(to_date("ready_ts"), to_date("created_ts"))
    was_booked = col("lead") >= col("days_ahead")
    return (
        demand_orders(orders, run.since, before=run.run_date)
        .filter(col("created_ts").isNotNull())
        .groupBy(
            "service_type_id",
            iso_weekday("ready_ts").alias("weekday"),
            lead_days.alias("lead"),
        )
        .count()
        .withColumn("days_ahead", explode(sequence(lit(0), lit(max_days_ahead))))
        .groupBy("service_type_id", "weekday", "days_ahead")
        .agg(
            F.sum("count").alias("total"),
            F.sum(when(was_booked, col("count")).otherwise(0)).alias("booked"),
        )
        .withColumn("booked_share", col("booked") / col("total"))
    )
