"""Streaming jobs that serve the latest forecast and alert when orders exceed it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from branchcast.functions.dates import week_start
from branchcast.jobs.counts import HOUR, CountTable
from branchcast.operators.history import latest_forecast, standing_hourly_forecasts
from branchcast.operators.orders import demand_orders
from branchcast.schemas import BIGINT, DATE, FORECAST, extend_schema
from branchcast.sources.scratch import scratch_folder
from branchcast.sources.tables import Table
from branchcast.streaming.job import StreamJob

ALERTS = extend_schema(HOUR.schema, forecast=BIGINT, run_date=DATE)


class LatestForecastJob(StreamJob):
    """Upserts the latest forecast from history rows, regardless of arrival order or batching.

    Merging a batch with the serving table gives the same latest forecast as recomputing it from
    the full history, so the serving table is the job's only state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.serving = Table(
            spark, f"{folder}/serving", FORECAST, week_start("forecast_date")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.serving.has_batch(batch_id):
            return
        partitions = self.serving.partitions_of(batch_df)
        candidates_df = self.serving.read(partitions).unionByName(batch_df)
        self.serving.replace(latest_forecast(candidates_df), partitions, batch_id)

    def result(self) -> DataFrame:
        return self.serving.read()


class OverrunAlertJob(StreamJob):
    """Alerts on hours with at least ``min_orders`` that exceed ``ratio`` times their forecast.

    The batch that crosses the threshold writes the alert, and later batches update its order
    count. Hours without a forecast never trigger an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        since: date,
        history: DataFrame,
        min_orders: int = 5,
        ratio: float = 2,
    ) -> None:
        super().__init__(spark, folder)
        self.since = since
        self.min_orders = min_orders
        self.ratio = ratio
        self.counts = CountTable(spark, f"{folder}/counts", HOUR)
        self.alerts = Table(spark, f"{folder}/alerts", ALERTS, week_start("hour_ts"))
        hourly_df = standing_hourly_forecasts(history)
        self.standing = Table(
            spark, scratch_folder(spark), hourly_df.schema, week_start("hour_ts")
        )
        self.standing.append(hourly_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.alerts.has_batch(batch_id):
            return
        incoming_df = HOUR.units(demand_orders(batch_df, self.since))
        partitions = self.counts.partitions_of(incoming_df)
        order_count = col("order_count")
        self.counts.add(incoming_df, batch_id, partitions)
        overruns_df = (
            self.counts.read(partitions)
            .filter(order_count >= self.min_orders)
            .join(self.standing.read(partitions), HOUR.keys)
            .filter(order_count > col("forecast") * self.ratio)
        )
        self.alerts.replace(overruns_df, partitions, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
