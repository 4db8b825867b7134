"""Streaming jobs that update demand counts and city trends from orders and their change feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from branchcast.errors import SettingsError
from branchcast.functions.dates import monday_of, week_index
from branchcast.jobs.counts import DAY, HOUR, CountTable, NetDemand
from branchcast.operators.lookup import count_branch_city_rows
from branchcast.operators.orders import demand_orders
from branchcast.operators.trend import solve_lines
from branchcast.schemas import (
    BIGINT,
    BRANCH_SERVICE,
    CITY_SERVICE,
    DOUBLE,
    INT,
    TEXT,
    schema_of,
)
from branchcast.settings import RunSettings
from branchcast.sources.tables import Table
from branchcast.streaming.job import StreamJob

TREND_LINES = schema_of(
    city=TEXT,
    service_type_id=INT,
    sum_y=BIGINT,
    sum_xy=BIGINT,
    slope=DOUBLE,
    intercept=DOUBLE,
)


class HourlyDemandJob(StreamJob):
    """Counts incoming orders per branch, service and hour."""

    def __init__(self, spark: SparkSession, folder: str, since: date) -> None:
        super().__init__(spark, folder)
        self.since = since
        self.counts = CountTable(spark, f"{folder}/counts", HOUR)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(HOUR.units(demand_orders(batch_df, self.since)), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class NetDailyDemandJob(StreamJob):
    """Applies the change feed to a snapshot, retracting cancelled, moved and deleted orders."""

    def __init__(
        self, spark: SparkSession, folder: str, since: date, snapshot: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.demand = NetDemand(snapshot, folder, DAY, since)
        self.demand.settle()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.demand.apply(batch_df)

    def result(self) -> DataFrame:
        return self.demand.counts.read()


class CityTrendJob(StreamJob):
    """Maintains a linear trend per city and service over the complete weeks before a run date.

    The week range is fixed, so the least-squares fit needs only two running totals: the order
    count and the sum of the orders' week indices. Weeks without orders contribute to neither.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run: RunSettings, lookup: DataFrame
    ):
        super().__init__(spark, folder)
        self.first_monday = monday_of(run.since + timedelta(days=6))
        self.end = monday_of(run.run_date)
        if self.end <= self.first_monday:
            raise SettingsError(
                f"no whole week lies between {run.since} and {run.run_date}"
            )
        self.listings = count_branch_city_rows(lookup).filter(col("city").isNotNull())
        self.lines = Table(spark, f"{folder}/lines", TREND_LINES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.lines.has_batch(batch_id):
            return
        batch_sums = (
            demand_orders(batch_df, self.first_monday, before=self.end)
            .groupBy(*BRANCH_SERVICE)
            .agg(
                count("*").alias("sum_y"),
                F.sum(week_index("ready_ts", self.first_monday)).alias("sum_xy"),
            )
            .join(self.listings, "branch_id")
            .withColumns(
                {name: col(name) * col("lookup_rows") for name in ("sum_y", "sum_xy")}
            )
        )
        weeks = range(1, (self.end - self.first_monday).days // 7 + 1)
        running_sums = (
            self.lines.read()
            .unionByName(batch_sums, allowMissingColumns=True)
            .groupBy(*CITY_SERVICE)
            .agg(
                lit(len(weeks)).alias("n_weeks"),
                lit(sum(weeks)).alias("sum_x"),
                lit(sum(week * week for week in weeks)).alias("sum_xx"),
                F.sum("sum_y").alias("sum_y"),
                F.sum("sum_xy").alias("sum_xy"),
            )
        )
        self.lines.replace(
            solve_lines(running_sums).select(*TREND_LINES.names), batch=batch_id
        )

    def result(self) -> DataFrame:
        return self.lines.read().select(
            *CITY_SERVICE, col("sum_y").alias("total_orders"), "slope", "intercept"
        )
