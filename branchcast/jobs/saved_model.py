"""Separate training and scoring jobs that share a saved forest model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchcast.jobs.forecast import read_panel
from branchcast.models.forest import Forest, train_forest
from branchcast.models.saved import load_forest, save_forest, predict_with_saved_forest
from branchcast.operators.publish import published_forecast
from branchcast.settings import ForestSettings, RunSettings
from branchcast.sources.parquet import Source
from branchcast.sources.tables import ForecastHistory


def train_model(
    spark: SparkSession,
    run: RunSettings,
    orders: Source,
    cities: Source,
    settings: ForestSettings,
    model_path: str,
) -> Forest:
    """Fit a forest to the orders before the run date and save it to a new directory."""
    forest = train_forest(read_panel(spark, run, orders, cities), settings)
    save_forest(spark, forest, model_path)
    return forest


def run_saved_model(
    spark: SparkSession,
    run: RunSettings,
    orders: Source,
    cities: Source,
    history: ForecastHistory,
    model_path: str,
) -> DataFrame:
    """Publish a run using a saved forest and current trends, and return its rows."""
    forest = load_forest(spark, model_path)
    panel = read_panel(spark, run, orders, cities)
    panel.require_training_rows()
    return history.append(
        published_forecast(panel, predict_with_saved_forest(forest, panel))
    )
