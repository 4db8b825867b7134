"""Feature and label definitions for the forest models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

# The trees treat IDs as ordinal rather than categorical. City is not a feature.
FEATURES = ["branch_id", "service_type_id", "weekday", "hour", "week_index"]
HOUR = FEATURES.index("hour")
DAY_FEATURES = [name for name in FEATURES if name != "hour"]
LABEL = "order_count"


def with_features(df: DataFrame, feature_cols: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble ``feature_cols`` into a ``features`` vector column for MLlib."""
    values = array(*(col(name).cast("double") for name in feature_cols))
    return df.withColumn("features", array_to_vector(values))
