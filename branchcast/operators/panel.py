"""The demand panel: hourly order counts for every series in a run.

A *series* is a (branch, city, service) combination. Every branch with a live order has a series
for every service in the network, and all series cover the same hours, so the panel is sparse.
It is therefore stored as one row per branch, service and day with orders, and is zero-filled and
exploded to hourly rows only after the last shuffle. Orders are aggregated before any join, which
removes the skew caused by high-volume branches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from branchcast.errors import NoTrainingRowsError
from branchcast.functions.dates import (
    at_hour,
    explode_date_range,
    hours_of,
    iso_parts,
    iso_weekday,
    week_index,
    week_index_of,
)
from branchcast.functions.hours import (
    HOURS_PER_DAY,
    explode_hours,
    sum_by_hour,
    sum_hour_arrays,
    weighted_hours,
)
from branchcast.functions.numbers import zero_if_null
from branchcast.operators.lookup import count_branch_city_rows
from branchcast.operators.orders import live_orders
from branchcast.operators.skew import (
    join_skewed,
    cross_join_distinct_with_count,
    spread,
)
from branchcast.schemas import BRANCH_SERVICE, SERIES
from branchcast.settings import RunSettings
from branchcast.sources.scratch import materialize, materialize_measured

CALENDAR_COLUMNS = ["iso_year", "iso_week", "weekday", "hour", "week_index"]
TRAINING_COLUMNS = [*SERIES, "hour_ts", *CALENDAR_COLUMNS, "order_count"]
HOURS_PER_TASK = 2_000_000
MIN_TASKS = 8


def live_counts(orders: DataFrame, since: date) -> DataFrame:
    """Return live orders with an ``order_count`` of 1, or 0 if ``order_id`` is null."""
    has_id = col("order_id").isNotNull()
    return live_orders(orders, since).withColumn("order_count", has_id.cast("int"))


def pack_days(counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum ``order_count`` per branch, service and ready date into a total and an hourly array."""
    return (
        counts.withColumn("hour", F.hour("ready_ts"))
        .groupBy(*BRANCH_SERVICE, to_date("ready_ts").alias("ready_date"), *extra_keys)
        .agg(
            F.sum("order_count").alias("day_count"),
            sum_by_hour("order_count").alias("by_hour"),
            F.max("hour").alias("last_hour"),
        )
    )


def merge_days(daily_counts: DataFrame) -> DataFrame:
    """Re-aggregate ``pack_days`` output to one row per branch, service and day."""
    return daily_counts.groupBy(*BRANCH_SERVICE, "ready_date").agg(
        F.sum("day_count").alias("day_count"),
        sum_hour_arrays("by_hour").alias("by_hour"),
        F.max("last_hour").alias("last_hour"),
    )


def distinct_branches(daily_counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the distinct (branch, city) pairs for the branches in ``pack_days`` output.

    The city is null for branches missing from the lookup. An order is counted once per matching
    lookup row, so ``lookup_rows`` is the pair's weight.
    """
    last_hour = at_hour(col("ready_date"), col("last_hour"))
    return (
        daily_counts.groupBy("branch_id")
        .agg(
            F.min("ready_date").alias("first_day"), F.max(last_hour).alias("last_hour")
        )
        .join(count_branch_city_rows(lookup), "branch_id", "left")
        .fillna({"lookup_rows": 1})
    )


def _num_partitions(n_hours: int) -> int:
    return max(MIN_TASKS, math.ceil(n_hours / HOURS_PER_TASK))


def _repartition_and_sort(
    df: DataFrame, together: Sequence[str], time_col: str, n_hours: int
) -> DataFrame:
    if not together:
        return df
    sort_cols = list(dict.fromkeys([*together, *SERIES, time_col]))
    return df.repartitionByRange(
        _num_partitions(n_hours), *sort_cols
    ).sortWithinPartitions(*sort_cols)


@dataclass(frozen=True)
class DemandPanel:
    """Aggregated order history for a run. Build it with ``from_orders``.

    Attributes:
        run: Settings for the run.
        days: Output of ``pack_days``, including future-dated orders.
        branches: ``branch_id``, ``city`` and ``lookup_rows``.
        series: ``branches`` cross joined with all services; the city may be null.
        first_day: Date of the earliest live order; its week is week 1.
        last_hour: Hour of the latest live order.
        n_services: Number of services in the network.
        n_series: Row count of ``series``.
        n_located_series: Number of series with a city. Models train only on these.
        labels: Optional training table that overrides the order counts for models and trends.
    """

    run: RunSettings
    days: DataFrame
    branches: DataFrame
    series: DataFrame
    first_day: date
    last_hour: datetime
    n_services: int
    n_series: int
    n_located_series: int
    labels: DataFrame | None = None

    @classmethod
    def from_orders(
        cls, orders: DataFrame, lookup: DataFrame, run: RunSettings
    ) -> DemandPanel:
        """Build a panel by aggregating live orders. Both inputs are read exactly once."""
        return cls.from_days(pack_days(live_counts(orders, run.since)), lookup, run)

    @classmethod
    def from_days(
        cls, daily_counts: DataFrame, lookup: DataFrame, run: RunSettings
    ) -> DemandPanel:
        """Materialize the output of ``pack_days`` and build a panel from it."""
        return cls.from_stored_days(materialize(daily_counts), lookup, run)

    @classmethod
    def from_stored_days(
        cls, daily_counts: DataFrame, lookup: DataFrame, run: RunSettings
    ) -> DemandPanel:
        """Build a panel from stored daily counts without copying them. They must not change."""
        branches, stats = materialize_measured(
            distinct_branches(daily_counts, lookup),
            first_day=F.min("first_day"),
            last_hour=F.max("last_hour"),
            listings=count("*"),
            located=count("city"),
        )
        series, n_services = cross_join_distinct_with_count(
            branches, daily_counts.select("service_type_id")
        )
        return cls(
            run=run,
            days=daily_counts,
            branches=branches.select("branch_id", "city", "lookup_rows"),
            series=series.select(*SERIES, "lookup_rows"),
            first_day=stats["first_day"] or run.run_date,
            last_hour=stats["last_hour"] or datetime.combine(run.run_date, time()),
            n_services=n_services,
            n_series=stats["listings"] * n_services,
            n_located_series=stats["located"] * n_services,
        )

    def on(self, run_date: date) -> DemandPanel:
        """Return a copy of the panel for another run date, reusing the aggregated counts."""
        return replace(self, run=self.run.on(run_date))

    def with_labels(self, training_df: DataFrame, label_col: str) -> DemandPanel:
        """Return a copy that trains on ``label_col`` from a stored copy of its training table."""
        labels = training_df.withColumn("order_count", col(label_col)).select(
            *TRAINING_COLUMNS
        )
        return replace(self, labels=labels)

    @property
    def spark(self) -> SparkSession:
        """The panel's Spark session."""
        return self.days.sparkSession

    @property
    def located_series(self) -> DataFrame:
        """The series with a non-null city."""
        return self.series.filter(col("city").isNotNull())

    @property
    def trained_through(self) -> datetime:
        """The last training hour. Hours after the latest order are unknown, not zero."""
        return min(self.last_hour, datetime.combine(self.run.day(-1), time(23)))

    @property
    def training_hours(self) -> int:
        """The number of training rows per series with a city."""
        elapsed = self.trained_through - datetime.combine(self.first_day, time())
        return max(0, elapsed // timedelta(hours=1) + 1)

    @property
    def training_rows(self) -> int:
        """The row count of ``training_table``."""
        return self.n_located_series * self.training_hours

    @property
    def past_days(self) -> DataFrame:
        """The rows of ``days`` before the run date."""
        return self.days.filter(col("ready_date") < self.run.run_date)

    def week_of(self, day: date) -> int:
        """Return the ``week_index`` of a date."""
        return week_index_of(day, self.first_day)

    def require_training_rows(self) -> None:
        """Raise ``NoTrainingRowsError``, with the reason, if the training table would be empty."""
        if self.training_hours == 0:
            raise NoTrainingRowsError(
                f"no training rows: no live order is ready from {self.run.since} "
                f"through {self.run.day(-1)}"
            )
        if self.n_located_series == 0:
            raise NoTrainingRowsError(
                "no training rows: no branch with live orders has a city"
            )

    def series_days(self, first: date, last: date) -> DataFrame:
        """Return the zero-filled daily ``order_count`` in a date range for each series with a city.

        ``by_hour`` is not yet weighted by ``lookup_rows`` and is null on days without orders.
        Partitions are sized for the exploded hourly rows. The merge hint prevents a broadcast
        join: the counts compress so well that Spark would underestimate their size.
        """
        n_hours = self.n_located_series * ((last - first).days + 1) * HOURS_PER_DAY
        n_partitions = _num_partitions(n_hours)
        join_keys = [*BRANCH_SERVICE, "ready_date"]
        counts = self.days.filter(col("ready_date").between(first, last))
        return (
            spread(self.located_series, SERIES, n_hours // HOURS_PER_DAY)
            .withColumn("ready_date", explode_date_range(first, last))
            .repartition(n_partitions, *join_keys)
            .join(
                counts.repartition(n_partitions, *join_keys).hint("merge"),
                join_keys,
                "left",
            )
            .withColumn("order_count", zero_if_null("day_count") * col("lookup_rows"))
            .drop("day_count", "last_hour")
        )

    def fill_hours(self, series_days: DataFrame, end_ts: datetime) -> DataFrame:
        """Explode ``series_days`` to hourly counts with calendar features, through ``end_ts``."""
        day, hour = col("ready_date"), col("hour")
        return (
            series_days.select("*", *iso_parts(day))
            .withColumn("week_index", week_index(day, self.first_day))
            .select("*", posexplode(hours_of(day)).alias("hour", "hour_ts"))
            .filter((day < end_ts.date()) | (hour <= end_ts.hour))
            .withColumn(
                "order_count", zero_if_null(get("by_hour", hour)) * col("lookup_rows")
            )
        )

    def hourly_panel(self) -> DataFrame:
        """Return hourly counts for each series with a city, including future-dated orders."""
        days = self.series_days(self.first_day, self.last_hour.date())
        return self.fill_hours(days, self.last_hour).select(
            *SERIES, "hour_ts", "order_count"
        )

    def training_days(self, first: date | None = None) -> DataFrame:
        """Return the ``series_days`` before the run date, optionally starting at ``first``."""
        self.require_training_rows()
        return self.series_days(
            max(first or date.min, self.first_day), self.trained_through.date()
        )

    def training_table(
        self, first: date | None = None, together: Sequence[str] = ()
    ) -> DataFrame:
        """Return the hourly rows before the run date, with calendar features.

        Args:
            first: Optional start date, inclusive.
            together: Series columns to range-partition and sort by. This costs a shuffle, but
                each task's rows then reach only a few of a random forest's nodes.
        """
        n_days = (self.trained_through.date() - (first or self.first_day)).days + 1
        n_hours = self.n_located_series * n_days * HOURS_PER_DAY
        if self.labels is not None:
            in_date_range = to_date("hour_ts").between(
                first or self.first_day, self.run.day(-1)
            )
            return _repartition_and_sort(
                self.labels.filter(in_date_range), together, "hour_ts", n_hours
            )
        days = _repartition_and_sort(
            self.training_days(first), together, "ready_date", n_hours
        )
        return self.fill_hours(days, self.trained_through).select(*TRAINING_COLUMNS)

    def _ordered_days(self, together: Sequence[str]) -> DataFrame:
        """Return sorted, range-partitioned ``by_hour`` rows for the ``training_days``.

        The counts are shuffled only once. All series cover the same dates, so range boundaries
        are computed from the series alone, and missing days are filled in within each partition.
        """
        self.require_training_rows()
        first = self.first_day
        last = self.trained_through.date()
        n_partitions = _num_partitions(self.training_rows)
        sort_cols = list(dict.fromkeys([*together, *SERIES]))
        partitioned = self.located_series.repartitionByRange(n_partitions, *sort_cols)
        series = materialize(partitioned.withColumn("slice", spark_partition_id()))
        days = self.days.filter(col("ready_date").between(first, last))
        counts = join_skewed(days, series.drop("lookup_rows"), BRANCH_SERVICE)
        join_keys = ["slice", *sort_cols, "ready_date"]
        return (
            series.repartitionById(n_partitions, "slice")
            .withColumn("ready_date", explode_date_range(first, last))
            .join(
                counts.repartitionById(n_partitions, "slice").hint("merge"),
                join_keys,
                "left",
            )
        )

    def training_arrays(self, together: Sequence[str] = ()) -> DataFrame:
        """Return daily training rows, with ``order_count`` as an hourly array starting at ``hour``."""
        day = col("ready_date")
        end_ts = self.trained_through
        if self.labels is not None:
            hours = sort_array(collect_list(struct("hour", "order_count")))
            days = (
                self.training_table()
                .groupBy(*SERIES, to_date("hour_ts").alias("ready_date"))
                .agg(F.min("hour").alias("hour"), hours["order_count"].alias("by_hour"))
            )
            days = _repartition_and_sort(
                days, together, "ready_date", self.training_rows
            )
            counts = col("by_hour")
        else:
            days = self._ordered_days(together).withColumn("hour", lit(0))
            zero_counts = array_repeat(lit(0).cast("long"), HOURS_PER_DAY)
            counts = coalesce(weighted_hours("by_hour", "lookup_rows"), zero_counts)
            if end_ts.hour + 1 < HOURS_PER_DAY:
                last_day_counts = F.slice(counts, 1, end_ts.hour + 1)
                counts = when(day < end_ts.date(), counts).otherwise(last_day_counts)
        return days.select(
            *SERIES,
            iso_weekday(day).alias("weekday"),
            "hour",
            week_index(day, self.first_day).alias("week_index"),
            counts.alias("order_count"),
        )

    def past_weeks(self) -> DataFrame:
        """Return rows whose ``order_count`` sums to the label total per series and ``week_index``."""
        if self.labels is not None:
            return self.training_table()
        week = week_index("ready_date", self.first_day).alias("week_index")
        return (
            self.past_days.groupBy(*BRANCH_SERVICE, week)
            .agg(F.sum("day_count").alias("week_count"))
            .join(self.branches, "branch_id")
            .withColumn("order_count", col("week_count") * col("lookup_rows"))
        )

    def first_week_days(self) -> DataFrame:
        """Return the first seven forecast days for every series, including those without a city."""
        n_hours = self.n_series * self.run.horizon_days * HOURS_PER_DAY
        return (
            spread(self.series.select(*SERIES), SERIES, n_hours)
            .withColumn(
                "forecast_date", explode_date_range(self.run.run_date, self.run.day(6))
            )
            .withColumn("weekday", iso_weekday("forecast_date"))
            .withColumn("week_index", week_index("forecast_date", self.first_day))
        )

    def first_week_hours(self) -> DataFrame:
        """Explode ``first_week_days`` to the hourly rows that a model scores."""
        return self.first_week_days().withColumn("hour", explode_hours())
