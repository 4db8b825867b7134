"""Order demand forecasting for a network of branches, on Apache Spark."""

from branchcast.errors import (
    ForecastError,
    ModelError,
    NoTrainingRowsError,
    SchemaError,
    SettingsError,
    WriteError,
)
from branchcast.settings import ForestSettings, RunSettings

__all__ = [
    "ForecastError",
    "ForestSettings",
    "ModelError",
    "NoTrainingRowsError",
    "RunSettings",
    "SchemaError",
    "SettingsError",
    "WriteError",
]
