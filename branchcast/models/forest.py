"""Global random forest, trained on all series to model daily and weekly demand seasonality."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_add, lit, posexplode, when

from branchcast.functions.dates import monday_of
from branchcast.functions.hours import explode_hours
from branchcast.functions.numbers import zero_if_null, safe_divide
from branchcast.models.chunks import by_nested_forest
from branchcast.models.features import FEATURES
from branchcast.models.trees import Trees, grow_tree_variants
from branchcast.models.votes import is_broadcastable, with_day_means, with_votes
from branchcast.operators.horizon import with_rounded_prediction
from branchcast.operators.panel import DemandPanel
from branchcast.settings import ForestSettings

MAX_DEPTH = 30
NETWORK = "network"
# Bounds memory use: each chunk holds one grid for every run being trained concurrently.
MAX_CONCURRENT_RUNS = 4

log = logging.getLogger(__name__)


def within_depth_limit(settings: ForestSettings) -> ForestSettings:
    """Cap ``max_depth`` at ``MAX_DEPTH``, logging a warning if it is lowered."""
    if settings.max_depth is not None and settings.max_depth <= MAX_DEPTH:
        return settings
    log.warning(
        "Lowering the depth to %d, the most that the network's forest grows", MAX_DEPTH
    )
    return replace(settings, max_depth=MAX_DEPTH)


def log_forest_settings(panel: DemandPanel, settings: ForestSettings) -> None:
    """Log the row count and settings, as a warning if the forest is smaller than the default."""
    level = logging.WARNING if settings.is_reduced else logging.INFO
    log.log(
        level,
        "Growing a forest on %d rows: %s",
        panel.training_rows,
        settings.describe(),
    )


@dataclass(frozen=True)
class Forest:
    """A trained forest and the metadata needed for inference in later runs.

    Attributes:
        first_week: The Monday of the week with ``week_index`` 1.
        trained_through: The last hour included in the training data.
    """

    model: Trees
    settings: ForestSettings
    first_week: date
    trained_through: datetime

    def score(self, df: DataFrame, output_col: str = "raw_prediction") -> DataFrame:
        """Add the mean prediction across trees as ``output_col``."""
        votes_df = with_votes(df, self.model, lit(NETWORK), self.settings)
        mean = zero_if_null(safe_divide(col("vote_total"), col("n_votes")))
        return votes_df.withColumn(output_col, mean).drop("n_votes", "vote_total")

    def score_days(self, days_df: DataFrame) -> DataFrame:
        """Score every ``hour`` of each day. Broadcastable forests score before the explode."""
        if not is_broadcastable(self.model):
            return self.score(days_df.withColumn("hour", explode_hours()))
        means_df = with_day_means(days_df, self.model, NETWORK, self.settings)
        return means_df.select(
            *days_df.columns, posexplode("means").alias("hour", "raw_prediction")
        )

    def predict_week(self, panel: DemandPanel) -> DataFrame:
        """Predict the first week of the horizon for every series in the training panel."""
        return with_rounded_prediction(self.score_days(panel.first_week_days()))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction, averaged over trees."""
        return dict(zip(FEATURES, self.model.importances()))


def train_forest(panel: DemandPanel, settings: ForestSettings) -> Forest:
    """Train a single forest on the full training table."""
    (forest,) = train_forests(panel, [settings])
    return forest


def train_forests(
    panel: DemandPanel, variants: Sequence[ForestSettings]
) -> list[Forest]:
    """Train one forest per settings variant. Variants may differ only in depth and leaf size."""
    train_df = panel.training_arrays(["branch_id"])
    variants = list(map(within_depth_limit, variants))
    for settings in variants:
        log_forest_settings(panel, settings)
    return [
        Forest(model, settings, monday_of(panel.first_day), panel.trained_through)
        for model, settings in zip(
            grow_tree_variants(train_df, lit(NETWORK), variants), variants
        )
    ]


def train_forests_on(
    panel: DemandPanel, run_dates: Sequence[date], settings: ForestSettings
) -> dict[date, Forest]:
    """Train a forest as of each run date, preparing shared history once per batch of runs."""
    settings = within_depth_limit(settings)
    first_week = monday_of(panel.first_day)
    forests = {}
    day = date_add(lit(first_week), (col("week_index") - 1) * 7 + col("weekday") - 1)
    for batch_dates in batched(sorted(set(run_dates)), MAX_CONCURRENT_RUNS):
        for train_panel in map(panel.on, batch_dates):
            train_panel.require_training_rows()
            log_forest_settings(train_panel, settings)
        train_df = panel.on(batch_dates[-1]).training_arrays(["branch_id"])
        first_run = coalesce(*(when(day < as_of, str(as_of)) for as_of in batch_dates))
        membership_fn = partial(by_nested_forest, forests=list(map(str, batch_dates)))
        (batch_trees,) = grow_tree_variants(
            train_df, first_run, [settings], membership_fn
        )
        for as_of in batch_dates:
            model = batch_trees.only(str(as_of), NETWORK)
            forests[as_of] = Forest(
                model, settings, first_week, panel.on(as_of).trained_through
            )
    return forests


def score_forest(
    panel: DemandPanel, df: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Train a forest on the panel and add ``raw_prediction`` to ``df``."""
    return train_forest(panel, settings).score(df)


def forest_week(panel: DemandPanel, settings: ForestSettings) -> DataFrame:
    """Train a forest and predict the first week of the horizon for every series."""
    return train_forest(panel, settings).predict_week(panel)
