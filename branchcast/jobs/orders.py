"""Order table maintenance: validation and change feed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from branchcast.analytics.quality import find_invalid_orders, count_orders_by_status
from branchcast.functions.dates import week_start
from branchcast.operators.changes import DELETE, latest_changes
from branchcast.schemas import BRANCH_CITIES, ORDER_CHANGES, ORDERS, TEXT, extend_schema
from branchcast.settings import RunSettings
from branchcast.sources.parquet import Source
from branchcast.sources.scratch import materialize
from branchcast.sources.tables import Table

INVALID_ORDERS_SCHEMA = extend_schema(ORDERS, status=TEXT)


def open_order_table(spark: SparkSession, path: str) -> Table:
    """Open the order table at ``path``, partitioned by the week of ``ready_ts``."""
    return Table(spark, path, ORDERS, week_start("ready_ts"))


def validate_orders(
    spark: SparkSession,
    run: RunSettings,
    orders: Source,
    cities: Source,
    quarantine_path: str,
) -> DataFrame:
    """Overwrite the quarantine with the invalid orders and return counts by branch and status."""
    orders_df = orders.read(spark, ORDERS)
    counts = materialize(
        count_orders_by_status(orders_df, cities.read(spark, BRANCH_CITIES), run)
    )
    Table(spark, quarantine_path, INVALID_ORDERS_SCHEMA).replace(
        find_invalid_orders(orders_df, counts, run)
    )
    return counts


def merge_changes(orders: Table, changes: DataFrame, quarantine_path: str) -> None:
    """Apply each order's latest change in a single commit, replacing or deleting all its rows.

    Changes are stored as a delta, so the cost scales with the feed rather than the table;
    ``Table.compact`` merges them later. Changes without an order id are deduplicated and
    quarantined. The merge is idempotent: replaying a feed leaves both tables unchanged.
    """
    quarantine = Table(orders.spark, quarantine_path, ORDER_CHANGES)
    invalid_changes = changes.filter(col("order_id").isNull()).distinct()
    quarantine.append(
        invalid_changes.join(quarantine.read(), "change_seq", "left_anti")
    )

    is_removed = (col("change_type") == DELETE).alias("is_removed")
    orders.upsert(latest_changes(changes).select(*ORDERS.names, is_removed), "order_id")
