"""Holdout evaluation, feature importance and hyperparameter search for random forests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    try_subtract,
    var_pop,
    when,
)

from branchcast.errors import NoTrainingRowsError
from branchcast.functions.numbers import zero_if_null, safe_divide
from branchcast.models.city_forest import score_by_city
from branchcast.models.features import FEATURES, LABEL
from branchcast.models.forest import (
    Forest,
    log_forest_settings,
    score_forest,
    train_forest,
    train_forests,
)
from branchcast.operators.panel import DemandPanel
from branchcast.operators.skew import materialize_and_join
from branchcast.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    SERIES,
    TEXT,
    schema_of,
    create_small_dataframe,
)
from branchcast.session import run_concurrently
from branchcast.settings import ForestSettings
from branchcast.sources.scratch import materialize

OBSERVATION_COLUMNS = [*SERIES, "hour_ts", LABEL]
IMPORTANCES_SCHEMA = schema_of(
    feature=TEXT,
    importance=DOUBLE,
    importance_rank=INT,
    training_rows=BIGINT,
    label_total=BIGINT,
)
SEARCH_RESULTS_SCHEMA = schema_of(
    max_depth=INT,
    min_leaf_rows=INT,
    n_train=BIGINT,
    n_test=BIGINT,
    rmse=DOUBLE,
    baseline_rmse=DOUBLE,
    is_best=BOOLEAN,
)


@dataclass(frozen=True)
class Holdout:
    """A time-based train/test split that holds out the last ``days`` days of a run's history."""

    panel: DemandPanel
    days: int = 7

    @property
    def earlier(self) -> DemandPanel:
        """The training panel, which ends where the holdout period begins."""
        return self.panel.on(self.panel.run.day(-self.days))

    def rows(self, partition_cols: Sequence[str] = ()) -> DataFrame:
        """Return the rows of the training table that fall in the holdout period."""
        return self.panel.training_table(
            first=self.earlier.run.run_date, together=partition_cols
        )


def squared_error(prediction: Column | str) -> Column:
    """Return the squared difference between ``prediction`` and the order count."""
    return F.pow(try_subtract(prediction, LABEL), 2)


def with_r2(scored_df: DataFrame, prediction_col: str) -> DataFrame:
    """Add ``r2``, computed over rows with a prediction; null if their labels are constant."""
    return with_stored_r2(materialize(scored_df), prediction_col)


def with_stored_r2(scored_df: DataFrame, prediction_col: str) -> DataFrame:
    """Add ``r2`` like ``with_r2``, without materializing. The input must be cheap to scan twice."""
    unexplained_ratio = safe_divide(avg(squared_error(prediction_col)), var_pop(LABEL))
    r2 = when(F.min(LABEL) < F.max(LABEL), 1 - unexplained_ratio)
    (r2_value,) = scored_df.filter(col(prediction_col).isNotNull()).agg(r2).first()
    return scored_df.withColumn("r2", lit(r2_value).cast("double"))


def score_holdout(holdout: Holdout, settings: ForestSettings) -> DataFrame:
    """Return the holdout rows with the forest's ``raw_prediction`` and ``r2``."""
    scored_df = score_forest(holdout.earlier, holdout.rows(), settings)
    return with_r2(
        scored_df.select(*OBSERVATION_COLUMNS, "raw_prediction"), "raw_prediction"
    )


def score_holdout_by_city(holdout: Holdout, settings: ForestSettings) -> DataFrame:
    """Score each city's holdout rows with a forest trained only on that city."""
    train_panel = holdout.earlier
    log_forest_settings(train_panel, settings)
    keys = ["city", "branch_id"]
    scored_df = score_by_city(
        train_panel.training_arrays(keys), holdout.rows(keys), settings
    )
    city_counts_df = train_panel.located_series.groupBy("city").agg(
        (count("*") * train_panel.training_hours).alias("city_training_rows")
    )
    scored_df = materialize_and_join(scored_df, city_counts_df, ["city"])
    return scored_df.select(
        *OBSERVATION_COLUMNS, "city_training_rows", "raw_prediction"
    )


def label_total(panel: DemandPanel) -> int:
    """Return the training table's total order count, computed from the sparse counts."""
    branch_totals_df = panel.past_days.groupBy("branch_id").agg(
        F.sum("day_count").alias("orders")
    )
    branches_with_city_df = panel.branches.filter(col("city").isNotNull())
    total = zero_if_null(F.sum(col("orders") * col("lookup_rows")))
    return (
        branch_totals_df.join(branches_with_city_df, "branch_id").agg(total).first()[0]
    )


def compute_feature_importance(
    panel: DemandPanel, settings: ForestSettings
) -> DataFrame:
    """Train a forest and rank the features by their share of the squared error reduction."""
    importances = train_forest(panel, settings).importances()
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    totals = panel.training_rows, label_total(panel)
    rows = [
        (name, importances[name], rank, *totals)
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(panel.spark, rows, IMPORTANCES_SCHEMA)


def run_grid_search(
    holdout: Holdout,
    settings: ForestSettings,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
) -> DataFrame:
    """Compute the holdout RMSE of each (depth, leaf size) pair. Ties favor the simpler forest."""
    train_panel = holdout.earlier
    spark = holdout.panel.spark
    train_panel.require_training_rows()
    test_df = materialize(holdout.rows().select(*FEATURES, LABEL))
    mean_label = lit(label_total(train_panel) / train_panel.training_rows)
    n_test, baseline = test_df.agg(
        count("*"), sqrt(avg(squared_error(mean_label)))
    ).first()
    if n_test == 0:
        raise NoTrainingRowsError(
            f"no rows to test on from {train_panel.run.run_date} on"
        )

    def compute_rmse(forest: Forest) -> float:
        scored_df = forest.score(test_df)
        # Round so that floating-point summation order cannot break ties between equal forests.
        return round(
            scored_df.agg(sqrt(avg(squared_error("raw_prediction")))).first()[0], 12
        )

    grid = list(product(depths, leaf_sizes))
    variants = [
        replace(settings, max_depth=depth, min_leaf_rows=size) for depth, size in grid
    ]
    rmses = dict(
        zip(
            grid,
            run_concurrently(spark, compute_rmse, train_forests(train_panel, variants)),
        )
    )
    best_params = min(rmses, key=lambda params: (rmses[params], params[0], -params[1]))
    rows = [
        (
            *params,
            train_panel.training_rows,
            n_test,
            rmse,
            baseline,
            params == best_params,
        )
        for params, rmse in rmses.items()
    ]
    return create_small_dataframe(spark, rows, SEARCH_RESULTS_SCHEMA)
