"""Preflight reports on the time range and series a run will cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, when

from branchcast.functions.dates import at_hour, floor_hour, midnight, week_index
from branchcast.operators.lookup import count_branch_city_rows
from branchcast.operators.orders import live_orders
from branchcast.operators.skew import cross_join_distinct
from branchcast.schemas import BRANCH_SERVICE, SERIES
from branchcast.settings import RunSettings
from branchcast.sources.scratch import materialize


def compute_run_bounds(orders: DataFrame, run: RunSettings) -> DataFrame:
    """Return one row with the time range of live orders, training cutoff and end of each tier."""
    first_day = to_date(F.min("ready_ts"))
    last_day = to_date(F.max("ready_ts"))
    cutoff_day = when(last_day > run.day(-1), run.day(-1)).otherwise(last_day)
    return live_orders(orders, run.since).agg(
        count("*").alias("live_orders"),
        midnight(first_day).alias("history_start"),
        floor_hour(F.max("ready_ts")).alias("history_end"),
        at_hour(cutoff_day, 23).alias("cutoff"),
        at_hour(run.day(run.blend_days - 1), 23).alias("blend_end"),
        at_hour(run.day(run.hourly_days - 1), 23).alias("hourly_end"),
        at_hour(run.last_day, 23).alias("horizon_end"),
        week_index(lit(run.run_date), first_day).alias("first_horizon_week"),
        week_index(lit(run.last_day), first_day).alias("last_horizon_week"),
    )


def build_series_catalog(
    orders: DataFrame, lookup: DataFrame, run: RunSettings
) -> DataFrame:
    """List every series in the run with its past and booked order counts and their time range."""
    ready_ts = when(col("order_id").isNotNull(), col("ready_ts"))
    agg_exprs = {
        "past_orders": count_if(ready_ts < midnight(run.run_date)),
        "booked_orders": count_if(ready_ts >= midnight(run.run_date)),
        "first_ready_ts": F.min(ready_ts),
        "last_ready_ts": F.max(ready_ts),
    }
    order_stats = materialize(
        live_orders(orders, run.since)
        .groupBy(*BRANCH_SERVICE)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    active_branches = order_stats.select("branch_id").distinct()
    branch_cities = active_branches.join(
        count_branch_city_rows(lookup), "branch_id", "left"
    )
    return (
        cross_join_distinct(branch_cities, order_stats.select("service_type_id"))
        .join(order_stats, BRANCH_SERVICE, "left")
        .select(*SERIES, *agg_exprs)
        .fillna(0, ["past_orders", "booked_orders"])
    )
