"""Attribution of forecast changes between two runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from branchcast.errors import SettingsError
from branchcast.functions.numbers import zero_if_null, whole_orders
from branchcast.models.seasonal import seasonal_mean_week
from branchcast.operators.changes import days_as_of, build_versioned_days
from branchcast.operators.panel import DemandPanel
from branchcast.operators.publish import daily_outlook
from branchcast.schemas import BRANCH_SERVICE, SERIES
from branchcast.session import run_concurrently
from branchcast.settings import RunSettings
from branchcast.sources.scratch import materialize


def _build_daily_forecast(panel: DemandPanel) -> DataFrame:
    """Build a run's daily forecast, with ``has_history`` flagging series that have past orders."""
    history_flags = panel.past_days.groupBy(*BRANCH_SERVICE).agg(
        (F.max("day_count") > 0).alias("has_history")
    )
    return daily_outlook(panel, seasonal_mean_week(panel)).join(
        history_flags, BRANCH_SERVICE, "left"
    )


def attribute_changes(
    orders: DataFrame, lookup: DataFrame, run: RunSettings, earlier: date
) -> DataFrame:
    """Decompose the forecast change since the run on ``earlier`` into three additive effects.

    Each run uses the orders known as of its run date, and only overlapping forecast dates are
    compared. If a series lacks history in either run, its entire change is attributed to
    ``series_effect``. Otherwise, the old growth factor is applied to the new predictions to
    separate ``prediction_effect`` from ``growth_effect``.
    """
    if earlier >= run.run_date:
        raise SettingsError(
            f"the earlier run, {earlier}, must lie before {run.run_date}"
        )
    versioned_days = materialize(
        build_versioned_days(orders, run.since, earlier, run.run_date)
    )
    join_keys = [*SERIES, "forecast_date"]
    overlap_end = run.on(earlier).last_day
    run_dates = {"old": earlier, "new": run.run_date}

    def build_run_forecast(label: str) -> DataFrame:
        snapshot = days_as_of(versioned_days, run_dates[label])
        forecasts = _build_daily_forecast(
            DemandPanel.from_days(snapshot, lookup, run.on(run_dates[label]))
        )
        forecast_struct = struct(
            "base_forecast", "factor", "forecast", "has_history"
        ).alias(label)
        in_overlap = col("forecast_date").between(run.run_date, overlap_end)
        return forecasts.filter(in_overlap).select(*join_keys, forecast_struct)

    old_forecasts, new_forecasts = run_concurrently(
        orders.sparkSession, build_run_forecast, run_dates
    )
    total_change = zero_if_null("new.forecast") - zero_if_null("old.forecast")
    rescaled = whole_orders(col("new.base_forecast") * col("old.factor"))
    counterfactual = when(col("old.has_history") & col("new.has_history"), rescaled)
    return old_forecasts.join(new_forecasts, join_keys, "full").select(
        lit(run.run_date).alias("run_date"),
        *join_keys,
        *(
            col(f"{s}.{c}").alias(f"{s}_{c}")
            for s in run_dates
            for c in ("forecast", "factor")
        ),
        total_change.alias("total_change"),
        when(counterfactual.isNull(), total_change).otherwise(0).alias("series_effect"),
        zero_if_null(counterfactual - col("old.forecast")).alias("prediction_effect"),
        zero_if_null(col("new.forecast") - counterfactual).alias("growth_effect"),
    )
