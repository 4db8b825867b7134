"""Order count tables that are updated incrementally instead of being recomputed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    to_date,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from branchcast.functions.dates import at_hour, floor_hour, week_start
from branchcast.functions.numbers import zero_if_null
from branchcast.operators.changes import latest_changes, exclude_deletes
from branchcast.operators.orders import demand_orders
from branchcast.operators.panel import pack_days
from branchcast.operators.skew import join_skewed
from branchcast.schemas import (
    BIGINT,
    BRANCH_SERVICE,
    DATE,
    INT,
    LOCAL_TIME,
    ORDER_FACTS,
    extend_schema,
    schema_of,
)
from branchcast.sources.scratch import materialize
from branchcast.sources.tables import NO_PARTITION, Table

# Consecutive ids share a bucket because a change feed mostly affects recent orders. The layout of
# existing journals depends on both values.
IDS_PER_STRIPE, JOURNAL_BUCKETS = 32_768, 256


@dataclass(frozen=True)
class Grain:
    """The time granularity at which orders are counted for each branch and service."""

    column: str
    kind: DataType
    period_of: Callable[[str], Column]

    @property
    def keys(self) -> list[str]:
        """The grouping keys: branch, service and period."""
        return [*BRANCH_SERVICE, self.column]

    @property
    def schema(self) -> StructType:
        """The schema of the grouping keys and ``order_count``."""
        period_field = {self.column: self.kind}
        return schema_of(
            branch_id=BIGINT, service_type_id=INT, **period_field, order_count=BIGINT
        )

    def units(self, demand: DataFrame) -> DataFrame:
        """Add the period column and an ``order_count`` of 1 to each order row."""
        period = self.period_of("ready_ts")
        return demand.withColumns({self.column: period, "order_count": lit(1)})


HOUR = Grain("hour_ts", LOCAL_TIME, floor_hour)
DAY = Grain("ready_date", DATE, to_date)
PACKED_DAYS_SCHEMA = schema_of(
    branch_id=BIGINT,
    service_type_id=INT,
    ready_date=DATE,
    day_count=BIGINT,
    by_hour=ArrayType(BIGINT),
    last_hour=INT,
)


def compute_net_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum ``order_count`` by key and drop the keys whose total is zero."""
    totals = counts.groupBy(*keys).agg(F.sum("order_count").alias("order_count"))
    return totals.filter(col("order_count") != 0)


class CountTable(Table):
    """Order counts per branch, service and period, partitioned by week."""

    def __init__(self, spark: SparkSession, path: str, grain: Grain) -> None:
        super().__init__(
            spark, path, grain.schema, week_start(grain.column), rebalance=True
        )
        self.grain = grain

    def add(
        self, deltas: DataFrame, batch: int, partitions: list[str] | None = None
    ) -> None:
        """Apply signed count deltas once per ``batch``, rewriting only the affected partitions.

        Args:
            partitions: The result of ``partitions_of(deltas)``, if already computed.
        """
        if self.has_batch(batch):
            return
        if partitions is None:
            partitions = self.partitions_of(deltas) if self.exists() else []
        combined = self.read(partitions).unionByName(deltas.select(*self.schema.names))
        self.replace(compute_net_counts(combined, *self.grain.keys), partitions, batch)


class PackedDayTable(Table):
    """Hourly order counts in the ``pack_days`` format, partitioned by week."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, PACKED_DAYS_SCHEMA, week_start("ready_date"), rebalance=True
        )

    def add(self, demand: DataFrame, batch: int) -> None:
        """Add orders to the counts once per ``batch``, rewriting only the affected partitions."""
        if self.has_batch(batch):
            return
        unit_counts = DAY.units(demand)
        partitions = self.partitions_of(unit_counts) if self.exists() else []
        ready_ts = at_hour(col("ready_date"), col("hour")).alias("ready_ts")
        existing_counts = (
            self.read(partitions)
            .select("*", posexplode("by_hour").alias("hour", "order_count"))
            .filter(col("order_count") != 0)
            .select(*BRANCH_SERVICE, ready_ts, "order_count")
        )
        self.replace(
            pack_days(
                existing_counts.unionByName(
                    unit_counts.select(*existing_counts.columns)
                )
            ),
            partitions,
            batch,
        )


class NetDemand:
    """Order counts initialized from a snapshot and updated incrementally from a change feed.

    A change newer than the last one applied to its order writes deltas to a journal, retracting
    the order's previous contribution and adding its current one. The new journal entries are then
    applied to the counts. Stale and duplicate changes are ignored, so feeds may overlap or arrive
    out of order. If the job fails between the two writes, the next call recovers.

    The journal is seeded from the snapshot, which is read only once, and is bucketed by order id.
    Applying a feed reads only the affected buckets. The latest batch's totals per period have no
    order id and are stored in a separate partition.

    Args:
        snapshot: The order table at the start of the feed. It must not change afterwards.
    """

    def __init__(
        self, snapshot: DataFrame, base_path: str, grain: Grain, since: date
    ) -> None:
        spark = snapshot.sparkSession
        journal_schema = extend_schema(grain.schema, order_id=BIGINT, change_seq=BIGINT)
        bucket = pmod(expr(f"order_id div {IDS_PER_STRIPE}"), lit(JOURNAL_BUCKETS))
        self.counts = CountTable(spark, f"{base_path}/counts", grain)
        self.journal = Table(
            spark, f"{base_path}/journal", journal_schema, bucket, rebalance=True
        )
        self._snapshot = snapshot
        self._grain = grain
        self._since = since

    def settle(self) -> None:
        """Apply any pending journal batch, first seeding the journal from the snapshot if needed."""
        if not self.journal.exists():
            null_seq = lit(None).cast("long")
            self._post(self._units(self._snapshot).withColumn("change_seq", null_seq))
        self.counts.add(self._last_sums(), batch=self.journal.current().last_batch)

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply a change feed and return ``old_count`` and ``new_count`` for each changed key."""
        self.settle()
        self._post(materialize(self._postings(changes)))
        self.settle()
        deltas = self._last_sums()
        keys = self._grain.keys
        new_count = zero_if_null("order_count")
        return (
            deltas.select(*keys, col("order_count").alias("moved"))
            .join(self.counts.read(), keys, "left")
            .select(
                *keys,
                (new_count - col("moved")).alias("old_count"),
                new_count.alias("new_count"),
            )
        )

    def _last_sums(self) -> DataFrame:
        return self.journal.read([NO_PARTITION])

    def _post(self, entries: DataFrame) -> None:
        totals = compute_net_counts(entries, *self._grain.keys)
        combined = entries.unionByName(totals, allowMissingColumns=True)
        self.journal.replace(
            combined, [NO_PARTITION], batch=self.journal.current().last_batch + 1
        )

    def _units(self, orders: DataFrame) -> DataFrame:
        unit_counts = self._grain.units(demand_orders(orders, self._since))
        return unit_counts.select("order_id", *self._grain.schema.names)

    def _postings(self, changes: DataFrame) -> DataFrame:
        """Return count deltas per order and period, plus a ``change_seq`` marker row per order."""
        latest = materialize(
            latest_changes(
                changes.select("change_seq", "change_type", *ORDER_FACTS.names)
            )
        )
        journal = self.journal.read(self.journal.partitions_of(latest))
        seq_markers = journal.filter(isnotnull("change_seq"))
        applied_seqs = seq_markers.groupBy("order_id").agg(
            F.max("change_seq").alias("applied_seq")
        )
        is_newer = isnull("applied_seq") | (col("change_seq") > col("applied_seq"))
        new_changes = materialize(
            latest.join(applied_seqs, "order_id", "left").filter(is_newer)
        )
        count_entries = journal.filter(isnull("change_seq")).drop("change_seq")
        superseded = join_skewed(
            count_entries, new_changes.select("order_id"), ["order_id"], "semi"
        )
        retractions = superseded.withColumn("order_count", -col("order_count"))
        deltas = retractions.unionByName(self._units(exclude_deletes(new_changes)))
        return compute_net_counts(deltas, "order_id", *self._grain.keys).unionByName(
            new_changes.select("order_id", "change_seq"), allowMissingColumns=True
        )
