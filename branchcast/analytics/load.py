"""Capacity planning metrics: distinct orders, hourly quantiles and the busiest slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    when,
)
from pyspark.sql.types import BinaryType

from branchcast.functions.dates import iso_weekday, week_start
from branchcast.functions.numbers import zero_if_null
from branchcast.operators.lookup import count_branch_city_rows
from branchcast.operators.panel import DemandPanel
from branchcast.schemas import BRANCH_SERVICE, CITY_SERVICE, DATE, TEXT, schema_of
from branchcast.sources.scratch import materialize

ORDER_SKETCHES_SCHEMA = schema_of(city=TEXT, week_start=DATE, sketch=BinaryType())
# 2^15 registers: at most 33 KB per sketch, and a standard error of about 0.6%.
SKETCH_PRECISION = 15
LOAD_PERCENTILES = (50, 90, 99)


def build_order_sketches(demand: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of order IDs for each city and week.

    Orders are pre-aggregated, so the lookup join processes only one row per branch and week.
    """
    return (
        demand.groupBy("branch_id", week_start("ready_ts").alias("week_start"))
        .agg(hll_sketch_agg("order_id", SKETCH_PRECISION).alias("sketch"))
        .join(count_branch_city_rows(lookup), "branch_id", "left")
        .groupBy("city", "week_start")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders at city-week, city, week and network level."""
    rollup_levels = lit(["city_week", "city", "week", "network"])
    return (
        sketches.cube("city", "week_start")
        .agg(
            get(rollup_levels, grouping_id().cast("int")).alias("rollup_level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_orders"),
        )
        .select("rollup_level", "city", "week_start", "distinct_orders")
    )


def compute_hourly_load_quantiles(panel: DemandPanel) -> DataFrame:
    """Compute percentiles of hourly branch order counts, including zeros, by city and service.

    The counts have low cardinality, so a histogram is both exact and smaller than a quantile
    sketch. Accumulating it in descending order avoids generating rows for hours without orders.
    """
    histogram = (
        panel.past_days.select(*BRANCH_SERVICE, explode("by_hour").alias("orders"))
        .filter(col("orders") > 0)
        .groupBy(*BRANCH_SERVICE, "orders")
        .count()
        .join(panel.branches, "branch_id")
        .groupBy(*CITY_SERVICE, (col("orders") * col("lookup_rows")).alias("load"))
        .agg(F.sum("count").alias("hours"))
    )
    load_desc_window = Window.partitionBy(*CITY_SERVICE).orderBy(desc("load"))
    histogram = histogram.withColumn(
        "at_or_above", F.sum("hours").over(load_desc_window)
    )

    def compute_percentile(percent: int) -> Column:
        within_percentile = (col("n_hours") - col("at_or_above")) * 100 < col(
            "n_hours"
        ) * percent
        return zero_if_null(F.max(when(within_percentile, col("load")))).alias(
            f"p{percent}"
        )

    return (
        panel.located_series.groupBy(*CITY_SERVICE)
        .agg((count("*") * panel.training_hours).alias("n_hours"))
        .filter(col("n_hours") > 0)
        .join(histogram, CITY_SERVICE, "left")
        .groupBy(*CITY_SERVICE, "n_hours")
        .agg(
            *map(compute_percentile, LOAD_PERCENTILES),
            zero_if_null(F.max("load")).alias("max_count"),
        )
    )


def find_busiest_slots(demand: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Find the (branch, weekday, hour) slots with at least ``1 / threshold_divisor`` of all orders.

    Each task shuffles at most 168 partial counts per branch, so an exact count costs little more
    than the scan that a sketch would also require.
    """
    slot_counts = materialize(
        demand.groupBy(
            "branch_id",
            iso_weekday("ready_ts").alias("weekday"),
            hour("ready_ts").alias("hour"),
        ).agg(count("*").alias("estimated_demand"))
    )
    (total,) = slot_counts.agg(zero_if_null(F.sum("estimated_demand"))).first()
    return slot_counts.filter(
        col("estimated_demand") * threshold_divisor >= total
    ).withColumn("total_demand", lit(total).cast("long"))
