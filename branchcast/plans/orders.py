"""Queries for order validation, ingestion and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchcast.analytics import quality
from branchcast.jobs.counts import HOUR, NetDemand
from branchcast.jobs.exports import ExportLoader
from branchcast.jobs.orders import merge_changes, open_order_table, validate_orders
from branchcast.operators.exports import EXPORTED_ORDERS
from branchcast.plans.defaults import RUN
from branchcast.schemas import ORDERS, RECORDED_ORDERS
from branchcast.settings import RunSettings
from branchcast.sources.parquet import DataFolder
from branchcast.sources.scratch import scratch_folder


def order_validation(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Count each branch's order rows used for training and those excluded, by reason."""
    data = DataFolder(spark, data_dir)
    return validate_orders(
        spark, run, data.order_source, data.city_source, scratch_folder(spark)
    )


def branch_lookup_audit(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Report lookup issues that drop, duplicate or split branch demand, and the volume affected."""
    data = DataFolder(spark, data_dir)
    return quality.audit_lookup(data.orders(), data.lookup(), run.since)


def repeated_order_ids(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Find duplicate order IDs in the source and measure how much they inflate demand."""
    return quality.find_duplicate_orders(
        DataFolder(spark, data_dir).orders(), run.since
    )


def demand_restatements(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Report daily demand restatements caused by late-arriving orders and cancellations."""
    return quality.find_restatements(
        DataFolder(spark, data_dir).orders(RECORDED_ORDERS), run
    )


def order_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export lines and return the stored rows, either parsed or quarantined with errors."""
    loader = ExportLoader(spark, scratch_folder(spark))
    loader.load(DataFolder(spark, data_dir).export_lines(), batch=0)
    stored_df = loader.orders.read().unionByName(
        loader.quarantine.read(), allowMissingColumns=True
    )
    return stored_df.select("line_id", *EXPORTED_ORDERS.names, "error")


def order_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a scratch copy of the order table and return the result."""
    data = DataFolder(spark, data_dir)
    scratch_dir = scratch_folder(spark)
    orders_table = open_order_table(spark, f"{scratch_dir}/orders")
    orders_table.append(data.orders(ORDERS))
    merge_changes(orders_table, data.changes(), f"{scratch_dir}/quarantine")
    return orders_table.read()


def hourly_demand_refresh(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Apply the change feed to the stored hourly counts and return the hours that changed."""
    data = DataFolder(spark, data_dir)
    return NetDemand(data.orders(), scratch_folder(spark), HOUR, run.since).apply(
        data.changes()
    )
