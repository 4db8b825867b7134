"""Retraining of the forest model when incoming orders drift from the published forecast."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from branchcast.functions.dates import date_range, monday_of
from branchcast.functions.numbers import zero_if_null, safe_divide
from branchcast.jobs.counts import PackedDayTable
from branchcast.jobs.forecast import forecast_demand
from branchcast.operators.history import FORECAST_DAY, newest_day_forecasts
from branchcast.operators.orders import demand_orders
from branchcast.operators.panel import DemandPanel
from branchcast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    TEXT,
    schema_of,
    create_small_dataframe,
)
from branchcast.settings import ForestSettings, RunSettings
from branchcast.sources.tables import ForecastHistory, Table
from branchcast.streaming.job import StreamJob

DRIFT_CHECKS = schema_of(
    batch_id=BIGINT,
    check_date=DATE,
    forecast_total=BIGINT,
    actual_total=BIGINT,
    wape=DOUBLE,
    finding=TEXT,
    run_rows=BIGINT,
)
MAX_ARRIVAL_GAP = timedelta(days=31)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DriftRule:
    """Flags drift when the daily forecast WAPE over the last ``days`` days exceeds ``max_wape``."""

    days: int = 7
    max_wape: float = 0.35

    def finding(self, metrics: Row) -> str:
        """Classify error metrics as ``no_demand``, ``no_forecast``, ``drifted`` or ``on_track``."""
        if metrics.wape is None:
            return "no_demand"
        if metrics.n_forecasts == 0:
            return "no_forecast"
        return "drifted" if metrics.wape > self.max_wape else "on_track"


class RetrainingJob(StreamJob):
    """Checks for drift after each batch of orders and publishes a new forecast run if needed.

    The job uses a monotonic event-time clock: "today" is the latest order creation date seen so
    far. A date more than ``MAX_ARRIVAL_GAP`` after all earlier ones is logged as an anomaly and
    does not advance the clock. The model trains on the counts from all batches so far, with at
    most one run per day. The result has one row per batch; ``run_rows`` is the row count of the
    corresponding run, or 0 if none was needed. The finding is ``no_clock`` until an order with a
    creation timestamp arrives.

    Args:
        run: Settings for the published runs. Dates up to its run date are always accepted, so
            restarting with a later run date lets the job recover from a long gap in the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run: RunSettings,
        lookup: DataFrame,
        history: ForecastHistory,
        forest: ForestSettings | None = ForestSettings(),
        rule: DriftRule = DriftRule(),
    ) -> None:
        super().__init__(spark, folder)
        self.run = run
        self.lookup = lookup
        self.history = history
        self.forest, self.rule = forest, rule
        self.counts = PackedDayTable(spark, f"{folder}/counts")
        self.checks = Table(spark, f"{folder}/checks", DRIFT_CHECKS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.checks.has_batch(batch_id):
            return
        self.counts.add(demand_orders(batch_df, self.run.since), batch_id)
        today = self._advance_clock(batch_df)
        outcome = (
            (None, None, None, "no_clock", 0) if today is None else self._check(today)
        )
        self.checks.append(
            create_small_dataframe(
                self.spark, [(batch_id, today, *outcome)], DRIFT_CHECKS
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.checks.read()

    def _advance_clock(self, batch_df: DataFrame) -> date | None:
        """Advance the event-time clock from the last stored check date, which survives restarts."""
        (today,) = self.checks.read().agg(F.max("check_date")).first()
        created_dates_df = batch_df.select(to_date("created_ts")).dropna().distinct()
        for (day,) in sorted(created_dates_df.collect()):
            if day - max(today or date.min, self.run.run_date) > MAX_ARRIVAL_GAP:
                log.warning("Orders recorded on %s or later do not move the clock", day)
                break
            today = max(today or day, day)
        return today

    def _check(self, today: date) -> tuple:
        metrics = self._recent_error(today)
        finding = self.rule.finding(metrics)
        run_rows = self._retrain(today) if finding in ("no_forecast", "drifted") else 0
        return (
            metrics.forecast_total,
            metrics.actual_total,
            metrics.wape,
            finding,
            run_rows,
        )

    def _recent_error(self, today: date) -> Row:
        """Compute forecast error metrics over the lookback window.

        Missing forecasts are treated as zero, so new branches also count as drift.
        """
        days = date_range(today - timedelta(self.rule.days), today - timedelta(1))
        is_recent = col("forecast_date").between(days[0], days[-1])
        run_dates = [day for day in self.history.run_dates() if day < today]
        forecasts_df = newest_day_forecasts(
            self.history.read(run_dates).filter(is_recent)
        )
        actuals_df = (
            self.counts.read(str(monday_of(day)) for day in days)
            .withColumnsRenamed({"ready_date": "forecast_date", "day_count": "actual"})
            .select(*FORECAST_DAY, "actual")
            .filter(is_recent)
        )
        total_abs_error = F.sum(
            F.abs(zero_if_null("forecast") - zero_if_null("actual"))
        )
        return (
            forecasts_df.join(actuals_df, FORECAST_DAY, "full")
            .agg(
                count("forecast").alias("n_forecasts"),
                zero_if_null(F.sum("forecast")).alias("forecast_total"),
                zero_if_null(F.sum("actual")).alias("actual_total"),
                safe_divide(total_abs_error, F.sum("actual")).alias("wape"),
            )
            .first()
        )

    def _retrain(self, today: date) -> int:
        if today not in self.history.run_dates():
            daily_counts_df = self.counts.read()
            panel = DemandPanel.from_stored_days(
                daily_counts_df, self.lookup, self.run.on(today)
            )
            if panel.training_rows:
                self.history.append(forecast_demand(panel, self.forest))
        return self.history.read([today]).count()
