"""Save and load trained forests for reuse in later runs."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from branchcast.errors import ModelError
from branchcast.functions.dates import week_index
from branchcast.models.features import FEATURES
from branchcast.models.forest import Forest
from branchcast.models.trees import Trees
from branchcast.operators.horizon import with_rounded_prediction
from branchcast.operators.panel import DemandPanel
from branchcast.settings import ForestSettings
from branchcast.sources.files import SharedPath

CARD, TREES = "model.json", "trees"


def save_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    """Write the trees, then the metadata file, which acts as the model's commit marker."""
    model_dir = SharedPath(spark, path)
    if (model_dir / TREES).exists():
        raise ModelError(
            f"{path} already holds trees; save each model to a folder of its own"
        )
    forest.model.save(str(model_dir / TREES))
    metadata = {
        "settings": asdict(forest.settings),
        "features": FEATURES,
        "first_week": forest.first_week.isoformat(),
        "trained_through": forest.trained_through.isoformat(),
        "nodes": forest.model.count_nodes(),
    }
    model_dir.publish_json(CARD, metadata)


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load a forest, or raise ``ModelError`` if it is missing, incomplete, corrupt or outdated."""
    model_dir = SharedPath(spark, path)
    if not (model_dir / CARD).exists():
        state = "half-written" if (model_dir / TREES).exists() else "missing"
        raise ModelError(f"the model at {path} is {state}")
    try:
        metadata = (model_dir / CARD).read_json()
        forest = Forest(
            Trees.load(spark, str(model_dir / TREES)),
            ForestSettings(**metadata["settings"]),
            date.fromisoformat(metadata["first_week"]),
            datetime.fromisoformat(metadata["trained_through"]),
        )
        features = metadata["features"]
        expected_node_count = metadata["nodes"]
        actual_node_count = forest.model.count_nodes()
    except (KeyError, ValueError, PySparkException, Py4JJavaError) as error:
        raise ModelError(f"the model at {path} is damaged") from error
    if actual_node_count != expected_node_count:
        raise ModelError(
            f"the model at {path} is damaged: its trees do not match its card"
        )
    if features != FEATURES:
        raise ModelError(
            f"the model at {path} was trained on {features}, not on {FEATURES}"
        )
    return forest


def predict_with_saved_forest(forest: Forest, panel: DemandPanel) -> DataFrame:
    """Predict a run's first week without retraining, indexing weeks from ``forest.first_week``."""
    if panel.run.run_date <= forest.trained_through.date():
        raise ModelError(
            f"the model has seen orders through {forest.trained_through} "
            f"and cannot forecast from {panel.run.run_date}"
        )
    hours_df = panel.first_week_hours().withColumn(
        "week_index", week_index("forecast_date", forest.first_week)
    )
    return with_rounded_prediction(forest.score(hours_df))
