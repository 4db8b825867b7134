"""Data quality checks for order, lookup and history issues that silently distort forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    to_date,
    when,
)

from branchcast.functions.dates import midnight
from branchcast.functions.hours import HOURS_PER_DAY
from branchcast.functions.numbers import zero_if_null
from branchcast.functions.text import canonical_spelling
from branchcast.operators.history import RUN_SERIES, RUN_SLOT, is_hourly
from branchcast.operators.lookup import count_branch_city_rows, primary_cities
from branchcast.operators.orders import is_demand, is_live
from branchcast.operators.publish import DAILY
from branchcast.operators.skew import join_skewed, spread_by_size
from branchcast.schemas import BRANCH_SERVICE, ORDER_FACTS
from branchcast.settings import RunSettings
from branchcast.sources.scratch import materialize


def _status_without_lookup(run: RunSettings) -> Column:
    """Build the order status expression from the checks that do not need the lookup table."""
    return (
        when(col("cancel_ts").isNotNull(), "cancelled")
        .when(col("ready_ts").isNull(), "no_ready_time")
        .when(col("ready_ts") < midnight(run.since), "too_early")
        .when(col("branch_id").isNull(), "no_branch")
        .when(col("service_type_id").isNull(), "no_service")
        .when(col("order_id").isNull(), "no_order_id")
        .when(col("ready_ts") >= midnight(run.run_date), "after_cutoff")
        .otherwise("trained")
    )


def _needs_city() -> Column:
    return col("status").isin("after_cutoff", "trained")


def count_orders_by_status(
    orders: DataFrame, lookup: DataFrame, run: RunSettings
) -> DataFrame:
    """Return the row count and time range for each branch and ``status``.

    The status is the first reason a row is excluded from training, or ``trained`` if none applies.
    """

    def aggregate_by_status(df: DataFrame, status: Column) -> DataFrame:
        return df.groupBy("branch_id", status.alias("status")).agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_ready_ts").alias("first_ready_ts"),
            F.max("last_ready_ts").alias("last_ready_ts"),
        )

    ready_ts = col("ready_ts")
    row_stats = orders.withColumns(
        {"n_rows": lit(1), "first_ready_ts": ready_ts, "last_ready_ts": ready_ts}
    )
    counts_with_city = aggregate_by_status(row_stats, _status_without_lookup(run)).join(
        primary_cities(lookup), "branch_id", "left"
    )
    is_missing_city = _needs_city() & col("city").isNull()
    return aggregate_by_status(
        counts_with_city, when(is_missing_city, "no_city").otherwise(col("status"))
    )


def find_invalid_orders(
    orders: DataFrame, status_counts: DataFrame, run: RunSettings
) -> DataFrame:
    """Return the full order rows that have missing data, with the reason in ``status``.

    Args:
        status_counts: Output of ``count_orders_by_status``, used to identify the few branches
            without a city.
    """
    classified_orders = orders.withColumn("status", _status_without_lookup(run))
    unmapped_branches = status_counts.filter(col("status") == "no_city").select(
        "branch_id", "status"
    )
    unmapped_orders = join_skewed(
        classified_orders.filter(_needs_city()).drop("status"),
        unmapped_branches,
        ["branch_id"],
    )
    return classified_orders.filter(col("status").startswith("no_")).unionByName(
        unmapped_orders
    )


def find_city_name_variants(lookup: DataFrame) -> DataFrame:
    """Find city names that differ from another only in case, surrounding spaces or Unicode form."""
    city_names = materialize(
        lookup.select("city")
        .dropna()
        .distinct()
        .withColumn("name", canonical_spelling("city"))
    )
    duplicate_names = city_names.groupBy("name").count().filter(col("count") > 1)
    return city_names.join(duplicate_names, "name", "left_semi").select("city")


def audit_lookup(orders: DataFrame, lookup: DataFrame, since: date) -> DataFrame:
    """Report demand and missing, duplicate or multi-city mappings per branch in either table."""
    demand = (
        orders.filter(col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(count_if(is_demand(since)).alias("demand"))
    )
    name_variants = find_city_name_variants(lookup).withColumn("clashes", lit(True))
    lookup_stats = (
        join_skewed(count_branch_city_rows(lookup), name_variants, ["city"], "left")
        .groupBy("branch_id")
        .agg(
            F.sum("lookup_rows").alias("lookup_rows"),
            count("*").alias("n_cities"),
            count("city").alias("n_named"),
            count("clashes").alias("n_clashes"),
        )
    )
    status = (
        when(col("lookup_rows") == 0, "unlisted")
        .when(col("n_named") == 0, "no_city")
        .when(col("n_cities") > 1, "several_cities")
        .when(col("lookup_rows") > 1, "repeated")
        .when(col("demand") == 0, "no_demand")
        .otherwise("ok")
    )
    return (
        demand.join(lookup_stats, "branch_id", "full")
        .fillna(0)
        .select(
            "branch_id",
            "demand",
            "lookup_rows",
            "n_cities",
            status.alias("status"),
            (col("n_clashes") > 0).alias("spelling_clash"),
        )
    )


def find_duplicate_orders(orders: DataFrame, since: date) -> DataFrame:
    """Find duplicate order IDs and report how much each inflates demand."""
    rows_per_version = col("count")
    n_rows = F.sum("count")
    n_live_rows = zero_if_null(F.sum(when(is_live(since), rows_per_version)))
    return (
        orders.filter(col("order_id").isNotNull())
        .groupBy(*ORDER_FACTS.names)
        .count()
        .groupBy("order_id")
        .agg(
            n_rows.alias("n_rows"),
            count("*").alias("n_versions"),
            n_live_rows.alias("live_rows"),
            greatest(n_live_rows - 1, lit(0)).alias("overcount"),
            count("cancel_ts").between(1, count("*") - 1).alias("cancel_conflict"),
        )
        .filter(col("n_rows") > 1)
    )


def find_restatements(orders: DataFrame, run: RunSettings) -> DataFrame:
    """Find past days with orders or cancellations that arrived after the next morning's run."""
    ready_date = to_date("ready_ts")

    def is_after_ready_date(ts_col: str, default: bool) -> Column:
        return coalesce(to_date(ts_col) > ready_date, lit(default))

    in_first_count = ~is_after_ready_date("created_ts", False) & is_after_ready_date(
        "cancel_ts", True
    )
    in_final_count = col("cancel_ts").isNull()
    return (
        orders.dropna(subset=["order_id", *BRANCH_SERVICE])
        .filter(col("ready_ts") >= midnight(run.since))
        .filter(col("ready_ts") < midnight(run.run_date))
        .groupBy(*BRANCH_SERVICE, ready_date.alias("ready_date"))
        .agg(
            count_if(in_first_count).alias("first_count"),
            count_if(in_final_count).alias("final_count"),
            count_if(in_final_count & ~in_first_count).alias("late_added"),
            count_if(in_first_count & ~in_final_count).alias("later_cancelled"),
        )
        .filter(col("late_added") + col("later_cancelled") > 0)
    )


def audit_history(history: DataFrame, run: RunSettings) -> DataFrame:
    """Count missing, duplicate, conflicting, unexpected and negative forecast rows.

    Returns one row per stored run, branch and service.

    Args:
        run: Provides the expected hourly and daily tier lengths for every stored run.
    """
    lead_days = datediff("forecast_date", "run_date")
    is_valid_hourly = is_hourly() & lead_days.between(0, run.hourly_days - 1)
    is_valid_daily = (
        (col("detail_level") == DAILY)
        & col("hour").isNull()
        & lead_days.between(run.hourly_days, run.horizon_days - 1)
    )
    is_valid_slot = is_valid_hourly | is_valid_daily
    rows_per_slot = col("copies")
    return (
        spread_by_size(history, RUN_SERIES)
        .groupBy(*RUN_SLOT)
        .agg(
            count("*").alias("copies"),
            (F.min("forecast") < F.max("forecast")).alias("conflicts"),
            count_if(col("forecast") < 0).alias("negatives"),
        )
        .groupBy(*RUN_SERIES)
        .agg(
            F.sum(rows_per_slot).alias("n_rows"),
            (run.hourly_days * HOURS_PER_DAY - count_if(is_valid_hourly)).alias(
                "missing_hourly"
            ),
            (run.horizon_days - run.hourly_days - count_if(is_valid_daily)).alias(
                "missing_daily"
            ),
            F.sum(when(is_valid_slot, rows_per_slot - 1).otherwise(0)).alias(
                "surplus_rows"
            ),
            count_if(is_valid_slot & col("conflicts")).alias("conflicting_slots"),
            F.sum(when(is_valid_slot, 0).otherwise(rows_per_slot)).alias("stray_rows"),
            F.sum("negatives").alias("negative_rows"),
        )
    )
