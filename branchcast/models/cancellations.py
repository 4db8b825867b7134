"""Predict an order's cancellation probability from when, where and how far ahead it was placed.

The model multiplies the network-wide cancellation rate by one factor per risk dimension. Each
factor is the ratio of a group's observed cancellations to those expected under the preceding
factors. A prior is added to both, which shrinks the factors of small groups toward 1. The model is
fitted on a single table of aggregated counts, regardless of how many orders a branch has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    isnotnull,
    least,
    lit,
    log2,
    timestamp_diff,
    when,
)

from branchcast.errors import NoTrainingRowsError
from branchcast.functions.dates import midnight
from branchcast.functions.numbers import zero_if_null
from branchcast.operators.skew import join_skewed
from branchcast.schemas import BRANCH_SERVICE
from branchcast.sources.scratch import materialize

RISK_DIMENSIONS = ["lead_band", "service_type_id", "branch_id", "hour"]
PRIOR_CANCELLATIONS = 30


def _with_risk_dimensions(orders: DataFrame) -> DataFrame:
    """Add the ``lead_band`` and ``hour`` columns.

    Lead time bands start one hour wide and double. Band -1 means recorded late; -2 means unknown.
    """
    lead_hours = timestamp_diff("HOUR", "created_ts", "ready_ts")
    lead_band = (
        when(col("created_ts") <= col("ready_ts"), floor(log2(lead_hours + 1)))
        .when(isnotnull("created_ts"), -1)
        .otherwise(-2)
    )
    return orders.withColumns({"lead_band": lead_band, "hour": hour("ready_ts")})


def _apply_factors(df: DataFrame, factors: DataFrame, dimension: str) -> DataFrame:
    probability = least(col("chance") * coalesce("factor", lit(1.0)), lit(1.0))
    return (
        join_skewed(df, factors, [dimension], "left")
        .withColumn("chance", probability)
        .drop("factor")
    )


def predict_cancellation_risk(
    orders: DataFrame, train_start: date, score_start: date
) -> DataFrame:
    """Predict ``cancel_probability`` for orders from ``score_start``, training on earlier ones."""
    valid_orders = orders.dropna(subset=["order_id", *BRANCH_SERVICE])
    dataset = _with_risk_dimensions(
        valid_orders.filter(col("ready_ts") >= midnight(train_start))
    )
    dataset = dataset.withColumn("is_cancelled", isnotnull("cancel_ts"))
    is_scored = col("ready_ts") >= midnight(score_start)
    count_exprs = count("*").alias("orders"), count_if("is_cancelled").alias(
        "cancelled"
    )
    counts = materialize(
        dataset.filter(~is_scored).groupBy(*RISK_DIMENSIONS).agg(*count_exprs)
    )
    n_orders, n_cancelled = counts.agg(
        zero_if_null(F.sum("orders")), F.sum("cancelled")
    ).first()
    if n_orders == 0:
        raise NoTrainingRowsError(
            f"no training rows: no order from {train_start} to {score_start}"
        )

    base_rate = lit(n_cancelled / n_orders)
    counts, scored = (
        df.withColumn("chance", base_rate) for df in (counts, dataset.filter(is_scored))
    )
    # Sum as decimals so that the result does not depend on row order.
    expected = F.sum((col("orders") * col("chance")).cast("decimal(28, 9)")).cast(
        "double"
    )
    factor = (F.sum("cancelled") + PRIOR_CANCELLATIONS) / (
        expected + PRIOR_CANCELLATIONS
    )
    for dimension in RISK_DIMENSIONS:
        factors = materialize(counts.groupBy(dimension).agg(factor.alias("factor")))
        counts, scored = _apply_factors(counts, factors, dimension), _apply_factors(
            scored, factors, dimension
        )
    return scored.select(
        "order_id",
        "ready_ts",
        *BRANCH_SERVICE,
        "created_ts",
        "is_cancelled",
        col("chance").alias("cancel_probability"),
    )
