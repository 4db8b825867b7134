"""Test that grid-based training builds the same trees as row-based training, with less work."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, floor, lit, sequence

from branchcast import ForestSettings
from branchcast.models import splits
from branchcast.models.bootstrap import compute_day_draws, day_key, draws
from branchcast.models.days import Grid, joined, read_grids


def sample(services=(1, 2), hours=range(24)):
    """Return a grid, bootstrap weights and noisy counts, with branch 7 in two cities."""
    axes = sorted([*range(20), 7]), services, range(1, 8), hours, range(1, 5)
    grid = Grid(list(map(np.array, axes)))
    rng = np.random.default_rng(0)
    rates = 0.8, grid.axes[0] % 5 + grid.axes[3][:, None, None] / 6
    return grid, *(rng.poisson(rate, grid.shape).astype(np.int8) for rate in rates)


def grow_nodes_and_gains(*training_data, levels=6):
    nodes, gains = splits.grow_subtree(*training_data, levels, 2)
    return nodes.to_pydict(), list(gains)


@pytest.mark.parametrize("rows_per_box", [0, 2_000])
def test_box_based_tree_matches_row_based_tree(monkeypatch, rows_per_box):
    monkeypatch.setattr(splits, "ROWS_PER_BOX", math.inf)
    row_based_tree = grow_nodes_and_gains(*sample())
    monkeypatch.setattr(splits, "ROWS_PER_BOX", rows_per_box)
    assert grow_nodes_and_gains(*sample()) == row_based_tree


def test_only_smaller_sibling_node_is_aggregated(monkeypatch):
    box_sizes, original_sums = [], Grid.sums

    def spy_sums(grid, weights, labels, box):
        box_sizes.append(math.prod(map(len, box)))
        return original_sums(grid, weights, labels, box)

    monkeypatch.setattr(Grid, "sums", spy_sums)
    grow_nodes_and_gains(*sample(), levels=3)
    assert len(box_sizes) == 1 + 1 + 2 and sum(box_sizes) <= 2 * box_sizes[0]


def test_tree_from_merged_uneven_subgrids_matches_full_grid():
    grid, weights, labels = sample()
    early_weeks, late_weeks = grid.halves(grid.whole, 4, 2)
    boxes = *grid.halves(early_weeks, 0, 11), *grid.halves(late_weeks, 1, 1)
    subgrids = [
        grid.cut_out(box, {"drawn": weights, "labels": labels}) for box in boxes
    ]
    merged_grid, layers = joined(
        [next(read_grids(subgrid, ["drawn", "labels"])) for subgrid in subgrids]
    )
    assert grow_nodes_and_gains(merged_grid, *layers) == grow_nodes_and_gains(
        grid, weights, labels
    )


def test_daily_bootstrap_draws_match_hourly_draws(spark):
    settings = ForestSettings()
    row_id = col("id").cast("int")
    days_df = spark.range(20_000).withColumns(
        {
            "city": lit("Arden"),
            "branch_id": floor(row_id / 119),
            "service_type_id": lit(1),
            "weekday": row_id % 7 + 1,
            "week_index": row_id % 17 + 1,
        }
    )
    keys = days_df.select(day_key(3, settings), "week_index").toArrow()
    hours_df = days_df.withColumn("hour", explode(sequence(lit(0), lit(23))))
    expected = hours_df.select(draws(3, settings)).toArrow()[0].to_numpy()
    actual = compute_day_draws(
        *(column.to_numpy() for column in keys.columns), settings
    )
    assert (actual.T.ravel() == expected).all()


def test_constant_features_are_not_aggregated(monkeypatch):
    cardinalities = set()
    original_tally = splits.tally

    def spy_tally(node, rank, values, rows, total):
        cardinalities.add(len(values))
        return original_tally(node, rank, values, rows, total)

    monkeypatch.setattr(splits, "tally", spy_tally)
    nodes, _ = grow_nodes_and_gains(*sample(services=[1], hours=[9]), levels=None)
    assert cardinalities == {20, 7, 4} and set(nodes["feature"]) == {
        splits.LEAF,
        0,
        2,
        4,
    }
