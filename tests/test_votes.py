"""Tests that broadcast scoring of small forests matches the shuffle path used for large ones."""

from dataclasses import replace
from datetime import datetime
from functools import partial

import numpy as np
import pytest

from branchcast import ForestSettings
from branchcast.analytics.backtests import replay_runs
from branchcast.models import evaluation, forest, trees, votes
from branchcast.models.out_of_bag import out_of_bag_score
from branchcast.schemas import BRANCH_CITIES, RECORDED_ORDERS
from branchcast.sources.tables import ParquetHistory
from branchcast.streaming.retraining import RetrainingJob
from tests.support import to_multiset, make_df, get_physical_plan
from tests.test_forest import RUN, make_panel_from_counts
from tests.test_trees import assert_matches_brute_force

SETTINGS = ForestSettings(trees=2, max_depth=4)
CITY_LOOKUP = [(1, "Arden"), (2, "Arden"), (2, "Brook")]


@pytest.fixture(scope="module")
def panel(spark):
    """Return a panel of noisy counts starting on a Thursday and ending at 15:00."""
    rng = np.random.default_rng(1)
    counts = [
        (branch, 1, datetime(2024, 2, day, hour), int(rng.poisson(branch * hour)))
        for branch in (1, 2)
        for day in range(1, 11)
        for hour in range(6, 16)
    ]
    return make_panel_from_counts(spark, counts, CITY_LOOKUP)


@pytest.fixture
def rows_stay_in_place(monkeypatch):
    monkeypatch.setattr(
        votes, "chunked", lambda *_: pytest.fail("rows were sent to subtrees")
    )


def test_broadcast_scoring_avoids_shuffle_and_matches_cogroup_scoring(
    panel, monkeypatch
):
    monkeypatch.setattr(trees, "ROWS_PER_SUBTREE", 400)
    monkeypatch.setattr(votes, "TREES_AT_ONCE", 1)
    model = forest.train_forest(panel, SETTINGS)
    features_df = panel.first_week_hours()
    broadcast_scores_df = model.score(features_df)
    assert "Exchange" not in get_physical_plan(broadcast_scores_df)
    monkeypatch.setattr(votes, "MAX_BROADCAST_NODES", 0)
    cogroup_scores_df = model.score(features_df)
    assert "CoGroups" in get_physical_plan(cogroup_scores_df)
    assert sorted(broadcast_scores_df.collect()) == sorted(cogroup_scores_df.collect())


def test_out_of_bag_predictions_are_stored_at_daily_grain(spark, panel, monkeypatch):
    by_day_df = out_of_bag_score(panel, SETTINGS)
    assert spark.read.parquet(*by_day_df.inputFiles()).count() == 3 * 10
    monkeypatch.setattr(votes, "MAX_BROADCAST_NODES", 0)
    by_hour_df = out_of_bag_score(panel, SETTINGS)
    assert to_multiset(by_day_df.drop("r2")) == to_multiset(by_hour_df.drop("r2"))
    assert by_day_df.first().r2 == pytest.approx(by_hour_df.first().r2, abs=1e-12)


def test_grid_search_draws_bootstrap_samples_once(panel, monkeypatch):
    calls, original_chunked = [], trees.chunked
    monkeypatch.setattr(
        trees, "chunked", lambda *args: calls.append(args) or original_chunked(*args)
    )
    result_df = evaluation.run_grid_search(
        evaluation.Holdout(panel), SETTINGS, [1, 3], [1, 20]
    )
    assert result_df.count() == 4 and len(calls) == 1


def test_forests_with_shared_trunks_match_brute_force(panel, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_PER_SUBTREE", 200)
    hyperparams = (2, 1), (4, 1), (3, 60)
    settings_grid = [
        replace(SETTINGS, max_depth=depth, min_leaf_rows=min_rows)
        for depth, min_rows in hyperparams
    ]
    models = forest.train_forests(panel, settings_grid)
    assert [model.settings for model in models] == settings_grid
    for model in models:
        assert_matches_brute_force(model, panel)


def test_replayed_runs_use_broadcast_scoring(panel, rows_stay_in_place):
    model = partial(forest.forest_week, settings=SETTINGS)
    assert replay_runs(panel, [RUN.day(-4), RUN.day(-3)], model).count() == 2 * 3 * 32


def test_retraining_uses_broadcast_scoring(spark, tmp_path, rows_stay_in_place):
    ready_ts = datetime(2024, 2, 10, 9)
    created_ts = datetime(2024, 2, 12, 9)
    order = dict(
        order_id=1,
        branch_id=1,
        service_type_id=1,
        ready_ts=ready_ts,
        created_ts=created_ts,
    )
    orders_df = make_df(
        spark, [tuple(map(order.get, RECORDED_ORDERS.names))], RECORDED_ORDERS
    )
    lookup_df = make_df(spark, CITY_LOOKUP, BRANCH_CITIES)
    history = ParquetHistory(spark, f"{tmp_path}/runs")
    job = RetrainingJob(spark, f"{tmp_path}/job", RUN, lookup_df, history, SETTINGS)
    job.process(orders_df, 0)
    assert job.result().first().run_rows == 264 + 21
