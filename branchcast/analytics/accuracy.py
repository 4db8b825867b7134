"""Accuracy metrics and run-to-run revisions for stored forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    desc,
    lag,
    lit,
    pmod,
    row_number,
    sqrt,
)

from branchcast.functions.dates import at_hour
from branchcast.functions.numbers import zero_if_null, safe_divide
from branchcast.operators.history import (
    FORECAST_DAY,
    day_forecasts,
    is_hourly,
    merge_copies,
    newest_day_forecasts,
)
from branchcast.operators.lookup import distinct_branch_cities
from branchcast.operators.orders import daily_counts, demand_orders, hourly_counts
from branchcast.schemas import BRANCH_SERVICE
from branchcast.settings import RunSettings


def with_actuals(forecasts: DataFrame, daily_actuals: DataFrame) -> DataFrame:
    """Add ``actual`` (from ``daily_counts``, 0 if missing) and ``error`` to daily forecasts."""
    return (
        forecasts.join(
            daily_actuals.withColumnRenamed("ready_date", "forecast_date"),
            FORECAST_DAY,
            "left",
        )
        .withColumn("actual", zero_if_null("order_count"))
        .withColumn("error", col("forecast") - col("actual"))
        .drop("order_count")
    )


def compute_accuracy_by_lead_time(
    history: DataFrame, orders: DataFrame, run: RunSettings
) -> DataFrame:
    """Compute bias, MAE, RMSE and WAPE of past daily forecasts by service and lead time in days."""
    forecasts = day_forecasts(history.filter(col("forecast_date") < run.run_date))
    daily_actuals = daily_counts(demand_orders(orders, run.since, before=run.run_date))
    return (
        with_actuals(forecasts, daily_actuals)
        .groupBy(
            "service_type_id", datediff("forecast_date", "run_date").alias("lead_days")
        )
        .agg(
            count("*").alias("n_forecasts"),
            F.sum("forecast").alias("forecast_total"),
            F.sum("actual").alias("actual_total"),
            avg("error").alias("bias"),
            avg(F.abs("error")).alias("mae"),
            sqrt(avg(F.pow("error", 2))).alias("rmse"),
            safe_divide(F.sum(F.abs("error")), F.sum("actual")).alias("wape"),
        )
    )


def compute_hourly_skill(
    history: DataFrame, orders: DataFrame, run: RunSettings
) -> DataFrame:
    """Compare the MAE of past forecasts to a weekly seasonal naive baseline by service and hour."""
    forecasts = merge_copies(
        history.filter(is_hourly() & (col("forecast_date") < run.run_date))
    )
    hourly_actuals = hourly_counts(demand_orders(orders, run.since))
    lead_days = datediff("forecast_date", "run_date")
    baseline_date = date_add("run_date", pmod(lead_days, lit(7)) - 7)
    for col_name, date_col in {
        "actual": col("forecast_date"),
        "naive": baseline_date,
    }.items():
        forecasts = (
            forecasts.withColumn("hour_ts", at_hour(date_col, col("hour")))
            .join(hourly_actuals, [*BRANCH_SERVICE, "hour_ts"], "left")
            .withColumn(col_name, zero_if_null("order_count"))
            .drop("order_count")
        )
    return (
        forecasts.groupBy("service_type_id", "hour")
        .agg(
            count("*").alias("n_forecasts"),
            avg(F.abs(col("forecast") - col("actual"))).alias("mae"),
            avg(F.abs(col("naive") - col("actual"))).alias("naive_mae"),
        )
        .withColumn("relative_mae", safe_divide(col("mae"), col("naive_mae")))
    )


def rank_branches_by_error(
    history: DataFrame,
    orders: DataFrame,
    lookup: DataFrame,
    run: RunSettings,
    lookback_days: int = 28,
    top_n: int = 3,
) -> DataFrame:
    """Return each city's ``top_n`` branches by absolute error of each day's latest prior forecast.

    Spark applies the top-N limit per task before the shuffle, so no task gets all of a large city.
    """
    start_date = run.day(-lookback_days)
    forecast_date = col("forecast_date")
    latest_forecasts = newest_day_forecasts(
        history.filter(
            forecast_date.between(start_date, run.day(-1))
            & (col("run_date") < forecast_date)
        )
    )
    daily_actuals = daily_counts(
        demand_orders(orders, max(run.since, start_date), before=run.run_date)
    )
    rank_window = Window.partitionBy("city").orderBy(desc("abs_error"), "branch_id")
    return (
        with_actuals(latest_forecasts, daily_actuals)
        .groupBy("branch_id")
        .agg(
            count("*").alias("n_forecasts"),
            F.sum("actual").alias("actual_total"),
            F.sum(F.abs("error")).alias("abs_error"),
        )
        .join(distinct_branch_cities(lookup), "branch_id")
        .withColumn("error_rank", row_number().over(rank_window))
        .filter(col("error_rank") <= top_n)
        .select(
            "city",
            "error_rank",
            "branch_id",
            "n_forecasts",
            "actual_total",
            "abs_error",
        )
    )


def compute_forecast_revisions(history: DataFrame) -> DataFrame:
    """Compute the change in each daily forecast between consecutive runs."""
    run_window = Window.partitionBy(*FORECAST_DAY).orderBy("run_date")
    return (
        day_forecasts(history)
        .select(
            *FORECAST_DAY,
            "run_date",
            lag("run_date").over(run_window).alias("previous_run_date"),
            "forecast",
            lag("forecast").over(run_window).alias("previous_forecast"),
        )
        .filter(col("previous_run_date").isNotNull())
        .withColumn("revision", col("forecast") - col("previous_forecast"))
        .withColumn(
            "relative_revision",
            safe_divide(col("revision"), F.abs("previous_forecast")),
        )
    )
