"""Tests that trees match a brute-force reference regardless of how training is partitioned."""

from dataclasses import replace
from datetime import datetime
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, posexplode

from branchcast import ForestSettings
from branchcast.models import evaluation, trees, votes
from branchcast.models.bootstrap import draws
from branchcast.models.features import FEATURES
from branchcast.models.forest import train_forest
from branchcast.models.out_of_bag import out_of_bag_score
from branchcast.models.saved import load_forest, save_forest
from branchcast.schemas import SERIES
from tests.support import to_multiset, count_spark_jobs, to_pandas_df
from tests.test_forest import make_panel_from_counts

SETTINGS = ForestSettings(trees=2, max_depth=5, min_leaf_rows=3)
# The two largest IDs would collide if cast to double.
BRANCHES = [-7, 3, 2**62, 2**62 + 1]


@pytest.fixture(scope="module")
def panel(spark):
    """Return a panel of noisy counts ending at 15:00, with one branch mapped to two cities."""
    rng = np.random.default_rng(0)
    counts = [
        (
            branch,
            service,
            datetime(2024, 2, day, hour),
            int(rng.poisson(base_rate * service + hour)),
        )
        for branch, base_rate in zip(BRANCHES, (3, 9, 1, 200))
        for service in (1, 2)
        for day in range(1, 11)
        for hour in range(6, 16)
    ]
    lookup = [(branch, "Arden") for branch in BRANCHES] + [(3, "Brook")] * 2
    return make_panel_from_counts(spark, counts, lookup)


def fit_brute_force_trees(panel, settings):
    """Fit reference trees; return the training rows and per-tree predictions and feature gains."""
    bootstrap_cols = {
        f"draws_{tree}": draws(tree, settings) for tree in range(settings.trees)
    }
    training_pdf = to_pandas_df(panel.training_table().withColumns(bootstrap_cols))
    features = training_pdf[FEATURES].to_numpy(np.int64)
    labels = training_pdf.order_count.to_numpy()
    predictions = np.zeros((settings.trees, len(training_pdf)))
    gains = np.zeros((settings.trees, 5))

    def grow_node(tree, sample_idx, predict_idx, remaining_depth):
        predictions[tree, predict_idx], splits = labels[sample_idx].mean(), []
        for feature in range(5 if remaining_depth else 0):
            for low, high in pairwise(
                np.unique(features[sample_idx, feature]).tolist()
            ):
                left_idx = sample_idx[features[sample_idx, feature] <= low]
                scaled_mean_diff = labels[left_idx].sum() * len(sample_idx) - labels[
                    sample_idx
                ].sum() * len(left_idx)
                if (
                    scaled_mean_diff
                    and min(len(left_idx), len(sample_idx) - len(left_idx))
                    >= settings.min_leaf_rows
                ):
                    loss = (
                        -(float(scaled_mean_diff) ** 2)
                        / len(left_idx)
                        / (len(sample_idx) - len(left_idx))
                    )
                    splits.append((loss, feature, (low + high) // 2))
        if splits:
            loss, feature, threshold = min(splits)
            gains[tree, feature] -= loss / len(sample_idx)
            for mask in (
                features[:, feature] <= threshold,
                features[:, feature] > threshold,
            ):
                grow_node(
                    tree,
                    sample_idx[mask[sample_idx]],
                    predict_idx[mask[predict_idx]],
                    remaining_depth - 1,
                )

    for tree, col_name in enumerate(bootstrap_cols):
        all_idx = np.arange(len(training_pdf))
        grow_node(
            tree,
            all_idx.repeat(training_pdf[col_name]),
            all_idx,
            settings.max_depth or 30,
        )
    return training_pdf, predictions, gains


def assert_matches_brute_force(forest, panel):
    training_pdf, predictions, gains = fit_brute_force_trees(panel, forest.settings)
    scored_pdf = training_pdf.merge(
        to_pandas_df(forest.score(panel.training_table())), how="left"
    )
    assert list(scored_pdf.raw_prediction) == pytest.approx(
        list(predictions.mean(axis=0))
    )
    expected_importances = (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
    assert list(forest.importances().values()) == pytest.approx(
        list(expected_importances)
    )


@pytest.mark.parametrize("rows_per_subtree", [0, 500, 10**6])
def test_trees_match_brute_force_for_any_subtree_size(
    panel, monkeypatch, rows_per_subtree
):
    monkeypatch.setattr(trees, "ROWS_PER_SUBTREE", rows_per_subtree)
    assert_matches_brute_force(train_forest(panel, SETTINGS), panel)


def test_exploded_training_arrays_match_training_table(panel):
    day_keys = [*SERIES, "weekday", "week_index"]
    halved_df = panel.training_table().withColumn("half", col("order_count") / 2)
    for variant in panel, panel.with_labels(halved_df, "half"):
        hourly_df = variant.training_arrays(["branch_id"]).select(
            *day_keys, posexplode("order_count")
        )
        assert to_multiset(hourly_df) == to_multiset(
            variant.training_table().select(*day_keys, "hour", "order_count")
        )


def test_batched_training_on_fractional_labels_matches_brute_force(panel, monkeypatch):
    monkeypatch.setattr(trees, "TREES_AT_ONCE", 1)
    monkeypatch.setattr(votes, "TREES_AT_ONCE", 1)
    halved_df = panel.training_table().withColumn("half", col("order_count") / 2)
    fractional_panel = panel.with_labels(halved_df, "half")
    assert_matches_brute_force(
        train_forest(fractional_panel, SETTINGS), fractional_panel
    )


def test_feature_importance_distinguishes_adjacent_large_branch_ids(spark):
    counts = [
        (branch, 1, datetime(2024, 2, 11, hour), count)
        for branch, count in zip(BRANCHES[2:], (1, 9))
        for hour in range(24)
    ]
    adjacent_ids_panel = make_panel_from_counts(
        spark, counts, [(branch, "Arden") for branch in BRANCHES]
    )
    importances = {
        row[0]: row[1]
        for row in evaluation.compute_feature_importance(
            adjacent_ids_panel, SETTINGS
        ).collect()
    }
    assert importances == dict.fromkeys(FEATURES, 0) | {"branch_id": 1}


def test_out_of_bag_predictions_match_brute_force(panel):
    training_pdf, predictions, _ = fit_brute_force_trees(panel, SETTINGS)
    oob_mask = training_pdf[["draws_0", "draws_1"]].to_numpy().T == 0
    scored_pdf = training_pdf.merge(
        to_pandas_df(out_of_bag_score(panel, SETTINGS)), how="left"
    )
    assert list(scored_pdf.oob_trees) == list(oob_mask.sum(axis=0))
    totals = scored_pdf.oob_prediction.fillna(0) * scored_pdf.oob_trees
    assert list(totals) == pytest.approx(list((predictions * oob_mask).sum(axis=0)))


def test_save_and_load_preserves_trunks_and_subtrees(
    spark, panel, tmp_path, monkeypatch
):
    monkeypatch.setattr(trees, "ROWS_PER_SUBTREE", 1000)
    save_forest(spark, train_forest(panel, SETTINGS), str(tmp_path))
    loaded_forest = load_forest(spark, str(tmp_path))
    assert loaded_forest.model.trunks.count() and loaded_forest.model.subtrees.count()
    assert_matches_brute_force(loaded_forest, panel)


def test_job_count_does_not_scale_with_depth_for_small_cities(spark, panel):
    def count_jobs_at_depth(depth):
        holdout = evaluation.Holdout(panel)
        settings = replace(SETTINGS, max_depth=depth)
        return count_spark_jobs(
            spark, lambda: evaluation.score_holdout_by_city(holdout, settings)
        )

    assert count_jobs_at_depth(12) <= count_jobs_at_depth(1) + 2


def test_unlimited_depth_trees_match_brute_force(panel):
    assert_matches_brute_force(train_forest(panel, ForestSettings(trees=1)), panel)
