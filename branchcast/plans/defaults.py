"""Default settings for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from branchcast.operators.panel import DemandPanel
from branchcast.settings import ForestSettings, RunSettings
from branchcast.sources.parquet import DataFolder
from branchcast.sources.scratch import scratch_folder
from branchcast.sources.tables import ParquetHistory

# Fixed dates keep query results reproducible; pass ``run`` to override them.
RUN = RunSettings(run_date=date(2021, 1, 15), since=date(2020, 9, 21))

# Both are far smaller than the jobs' default of 600 full-depth trees, which needs a cluster.
QUICK_FOREST = ForestSettings(trees=10, max_depth=12)
FULL_DEPTH_FOREST = ForestSettings(trees=3)


def load_panel(spark: SparkSession, data_dir: str, run: RunSettings) -> DemandPanel:
    """Build the demand panel from the orders and lookup tables in ``data_dir``."""
    source = DataFolder(spark, data_dir)
    return DemandPanel.from_orders(source.orders(), source.lookup(), run)


def copy_history(source: DataFolder) -> ParquetHistory:
    """Copy the forecast history to a writable scratch table."""
    history = ParquetHistory(source.spark, scratch_folder(source.spark))
    history.append_stored(source.history())
    return history
