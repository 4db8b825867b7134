"""Daily like-for-like demand index per city, adjusted for branch openings and closures.

Demand is modelled as branch size times a daily index, and the two are fitted by alternating
updates. Branches with the same active date range affect the fit only through their total
demand, so Spark pre-aggregates them. Each city then has at most one row per day and one per date
range, which bounds the group size regardless of the number of branches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, lit

from branchcast.operators.lookup import distinct_branch_cities
from branchcast.operators.orders import daily_counts, demand_orders
from branchcast.operators.skew import spread
from branchcast.settings import RunSettings
from branchcast.sources.scratch import materialize


def _compute_city_marginals(
    orders: DataFrame, lookup: DataFrame, run: RunSettings
) -> DataFrame:
    """Return the union of each city's demand totals by day and by active date range of branches."""
    daily_demand = materialize(
        daily_counts(
            demand_orders(orders, run.since, before=run.run_date), ["branch_id"]
        )
    ).withColumn("day", datediff("ready_date", lit(run.since)))
    by_day = daily_demand.selectExpr(
        "branch_id", "false AS is_span", "day AS first", "day AS last", "order_count"
    )
    by_span = daily_demand.groupBy("branch_id").agg(
        lit(True).alias("is_span"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        F.sum("order_count").alias("order_count"),
    )
    return (
        by_day.unionByName(by_span)
        .join(distinct_branch_cities(lookup), "branch_id")
        .groupBy("city", "is_span", "first", "last")
        .agg(F.sum("order_count").alias("demand"), count("*").alias("branches"))
    )


def compute_like_for_like_index(
    orders: DataFrame, lookup: DataFrame, run: RunSettings, iterations: int = 20
) -> DataFrame:
    """Compute ``demand_index`` per city and day with an active branch, scaled to a mean of 1."""
    n_days = (run.run_date - run.since).days

    def fit_city_index(marginals: pd.DataFrame) -> pd.DataFrame:
        by_span = marginals[marginals["is_span"]].sort_values(["first", "last"])
        by_day = marginals[~marginals["is_span"]]
        starts = by_span["first"].to_numpy()
        ends = by_span["last"].to_numpy() + 1
        span_totals = by_span["demand"].to_numpy()
        demand = np.zeros(n_days, np.int64)
        demand[by_day["first"]] = by_day["demand"]

        def sum_over_active_spans(values: np.ndarray) -> np.ndarray:
            deltas = np.zeros(n_days + 1, values.dtype)
            np.add.at(deltas, starts, values)
            np.subtract.at(deltas, ends, values)
            return deltas.cumsum()[:-1]

        active_counts = sum_over_active_spans(by_span["branches"].to_numpy())
        # Extended precision limits rounding error when a large branch drops out of the running sum.
        is_active = active_counts > 0
        index = np.ones(n_days, np.longdouble)
        for _ in range(iterations):
            prefix_sums = np.insert(index.cumsum(), 0, 0)
            sizes = sum_over_active_spans(
                span_totals / (prefix_sums[ends] - prefix_sums[starts])
            )
            index[is_active] = demand[is_active] / sizes[is_active]
        return pd.DataFrame(
            {
                "city": marginals["city"].iloc[0],
                "day": np.flatnonzero(is_active),
                "active_branches": active_counts[is_active],
                "demand": demand[is_active],
                "demand_index": (index[is_active] / index[is_active].mean()).astype(
                    float
                ),
            }
        )

    return (
        spread(_compute_city_marginals(orders, lookup, run), ["city"])
        .groupBy("city")
        .applyInPandas(
            fit_city_index,
            "city string, day int, active_branches bigint, demand bigint, demand_index double",
        )
        .withColumn("ready_date", date_add(lit(run.since), col("day")))
        .select("city", "ready_date", "active_branches", "demand", "demand_index")
    )
