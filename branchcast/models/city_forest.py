"""One random forest per city, all trained together.

Nodes are keyed by city and tree, so a large city's rows stay distributed across tasks and no
per-city Spark job is launched. Splits are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from branchcast.models.trees import grow_trees
from branchcast.models.votes import with_votes
from branchcast.settings import ForestSettings


def score_by_city(
    training_rows: DataFrame, scoring_rows: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Train a forest per city and add its ``raw_prediction`` to that city's ``scoring_rows``."""
    city = col("city")
    model = grow_trees(training_rows.filter(city.isNotNull()), city, settings)
    return (
        with_votes(scoring_rows.filter(city.isNotNull()), model, city, settings)
        .filter(col("n_votes") > 0)
        .select(
            *scoring_rows.columns,
            (col("vote_total") / settings.trees).alias("raw_prediction"),
        )
    )
