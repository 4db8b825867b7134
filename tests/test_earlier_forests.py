"""Tests that forests for multiple run dates share preprocessing and match separate fits."""

from datetime import date

import pytest

from branchcast import NoTrainingRowsError
from branchcast.models import forest, trees
from tests.support import to_multiset
from tests.test_whole_days import SETTINGS, make_rising_panel


@pytest.fixture(scope="module")
def panel(spark):
    return make_rising_panel(spark)


def test_forests_trained_on_shared_samples_match_separate_fits(panel, monkeypatch):
    calls, original_chunked = [], trees.chunked
    monkeypatch.setattr(
        trees, "chunked", lambda *args: calls.append(args) or original_chunked(*args)
    )
    monkeypatch.setattr(trees, "ROWS_PER_SUBTREE", 300)
    run_dates = [date(2024, 2, day) for day in (12, 3, 7)]
    models = forest.train_forests_on(panel, run_dates, SETTINGS)
    assert len(calls) == 1
    monkeypatch.undo()
    for run_date in run_dates:
        expected = forest.train_forest(as_of_panel := panel.on(run_date), SETTINGS)
        assert models[run_date].trained_through == expected.trained_through
        assert to_multiset(models[run_date].predict_week(as_of_panel)) == to_multiset(
            expected.predict_week(as_of_panel)
        )


def test_run_date_before_first_order_raises_no_training_rows_error(panel):
    with pytest.raises(NoTrainingRowsError, match="no live order"):
        forest.train_forests_on(panel, [date(2024, 2, 1), date(2024, 2, 7)], SETTINGS)
