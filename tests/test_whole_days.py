"""Tests that training and scoring on per-day arrays is efficient and does not change results."""

from datetime import datetime

import numpy as np
import pytest

from branchcast import ForestSettings
from branchcast.models import forest, votes
from branchcast.models.days import Grid, slice_layer, read_grids, read_piece
from tests.support import to_multiset, get_physical_plan
from tests.test_forest import make_panel_from_counts

SETTINGS = ForestSettings(trees=2, max_depth=3)


def make_rising_panel(spark):
    """Build a panel of rising counts from a Thursday, ending at 15:00. Branch 3 has no city."""
    rng = np.random.default_rng(2)
    counts = [
        (branch, 1, datetime(2024, 2, day, hour), int(rng.poisson(branch * day + hour)))
        for branch in (1, 2, 3)
        for day in (1, 2, 3, 5, 6, 7, 8, 9, 10)
        for hour in range(6, 16)
    ]
    return make_panel_from_counts(
        spark, counts, [(1, "Arden"), (1, "Arden"), (2, "Arden"), (2, "Brook")]
    )


@pytest.fixture(scope="module")
def panel(spark):
    return make_rising_panel(spark)


def test_training_arrays_avoid_range_partitioner_sampling(panel):
    plan = get_physical_plan(panel.training_arrays(["branch_id"]))
    assert "rangepartitioning" not in plan and plan.count("- Exchange ") == 2


def test_scoring_by_day_matches_scoring_by_hour(panel, monkeypatch):
    model = forest.train_forest(panel, SETTINGS)
    hourly_scores = to_multiset(model.score(panel.first_week_hours()))
    assert to_multiset(model.score_days(panel.first_week_days())) == hourly_scores
    monkeypatch.setattr(votes, "MAX_BROADCAST_NODES", 0)
    assert to_multiset(model.score_days(panel.first_week_days())) == hourly_scores


@pytest.mark.parametrize(
    ("kind", "largest", "n_stored"),
    [(np.int8, 15, 158), (np.int8, 127, 316), (np.int16, 300, 315), (float, 9, 315)],
)
def test_grid_serialization_packs_small_integers_losslessly(kind, largest, n_stored):
    grid = Grid([np.arange(size) for size in (5, 1, 7, 3, 3)])
    layer = (np.arange(315) % (largest + 1)).astype(kind).reshape(grid.shape)
    row = grid.cut_out(grid.whole, {"layer": layer})
    assert len(row["layer"][0]) == n_stored
    np.testing.assert_array_equal(
        next(read_grids(row, ["layer"]))[1][0], layer, strict=True
    )
    for box in grid.halves(grid.whole, 0, 2):
        subgrid, (decoded_layer,) = read_piece(grid.piece(box, [layer]))
        assert subgrid.axes[0].tolist() == list(box[0])
        np.testing.assert_array_equal(
            decoded_layer, slice_layer(layer, box), strict=True
        )
