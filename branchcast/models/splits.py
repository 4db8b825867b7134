"""Exact split finding on the bounded subset of rows held by a single task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from branchcast.models.days import Grid, find_run_starts
from branchcast.models.features import FEATURES

LEAF = -1
HISTOGRAM_COLUMNS = ["node", "value", "rows", "total"]
EMPTY_HISTOGRAM = ((),) * len(HISTOGRAM_COLUMNS)
# Below this average node size, one histogram pass over all rows is cheaper than one per region.
ROWS_PER_BOX = 2_000


def tally(
    node: np.ndarray,
    rank: np.ndarray,
    values: np.ndarray,
    rows: np.ndarray,
    total: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Build a histogram of sampled row counts and label sums per node and feature value.

    ``node`` must be sorted ascending. The arrays are returned in ``HISTOGRAM_COLUMNS`` order.
    """
    key = node * len(values)
    key += rank
    if (node[-1] + 1) * len(values) <= 2 * len(key):
        rows, total = np.bincount(key, rows), np.bincount(key, total)
        key = np.flatnonzero(rows > 0)
        rows, total = rows[key], total[key]
    else:
        if (key[1:] < key[:-1]).any():
            order = np.argsort(key, kind="stable")
            key, rows, total = key.take(order), rows.take(order), total.take(order)
        run_ends = np.append(find_run_starts(key)[1:], len(key)) - 1
        rows, total = (
            np.diff(x.cumsum().take(run_ends), prepend=0) for x in (rows, total)
        )
        key = key.take(run_ends)
    node = key // len(values)
    return node, values[key - node * len(values)], rows, total


def find_best_splits(
    histograms: Iterable[tuple], min_leaf_rows: int
) -> dict[str, np.ndarray]:
    """Find the split that most reduces each node's squared error, given one histogram per feature.

    Ties go to the first feature and lowest threshold. ``feature`` is ``LEAF`` if no split has gain.
    After the first feature, any that is constant within every node is skipped and may be passed
    as ``EMPTY_HISTOGRAM``.
    """
    best = {}
    for feature, (node, value, rows, total) in enumerate(histograms):
        if best and len(node) <= len(best["score"]):
            continue
        starts = find_run_starts(node)
        node_rows = np.add.reduceat(rows, starts)
        node_total = np.add.reduceat(total, starts)
        n_left = rows.cumsum() - (node_rows.cumsum() - node_rows)[node]
        left_total = total.cumsum() - (node_total.cumsum() - node_total)[node]
        n_right = (n := node_rows[node]) - n_left
        score = (
            (left_total * n - node_total[node] * n_left) ** 2
            / n_left
            / np.maximum(n_right, 1)
        )
        score *= np.minimum(n_left, n_right) >= min_leaf_rows
        split_idx = np.flatnonzero(score == np.maximum.reduceat(score, starts)[node])
        split_idx = split_idx[find_run_starts(node[split_idx])]
        low = value[split_idx]
        high = value.take(split_idx + 1, mode="clip")
        candidate = {
            "score": score[split_idx],
            "feature": np.where(score[split_idx] > 0, feature, LEAF),
            "threshold": (low & high) + ((low ^ high) >> 1),
            "left_rows": n_left[split_idx],
            "left_total": left_total[split_idx],
        }
        is_better = candidate["score"] > best.get("score", -1)
        best = {
            key: np.where(is_better, new, best.get(key, new))
            for key, new in candidate.items()
        }
    return {
        "gain": best.pop("score") / node_rows,
        "rows": node_rows,
        "total": node_total,
        **best,
    }


def _iter_level_splits_from_rows(
    node: np.ndarray,
    ranks: Sequence[np.ndarray],
    rows: np.ndarray,
    total: np.ndarray,
    values: Sequence[np.ndarray],
    min_leaf_rows: int,
) -> Iterator[dict]:
    """Yield each level's best splits from ``Grid.drawn_rows``, handling its nodes in one pass."""
    while len(node):
        histograms = (
            (
                tally(node, rank, bins, rows, total)
                if len(bins) > 1 or not feature
                else EMPTY_HISTOGRAM
            )
            for feature, (rank, bins) in enumerate(zip(ranks, values))
        )
        yield (best := find_best_splits(histograms, min_leaf_rows))
        feature, threshold = best["feature"], best["threshold"]
        is_split = feature != LEAF
        sizes = np.diff(find_run_starts(node), append=len(node))
        goes_left = np.zeros(len(node), bool)
        for feature_idx in np.unique(feature[is_split]):
            limit = values[feature_idx].searchsorted(threshold, "right") * (
                feature == feature_idx
            )
            goes_left |= ranks[feature_idx] < limit.astype(
                ranks[feature_idx].dtype
            ).repeat(sizes)
        left = np.flatnonzero(goes_left)
        right = np.flatnonzero(is_split.repeat(sizes) & ~goes_left)
        node = (is_split.cumsum() - 1).take(
            node.take(idx := np.concatenate([left, right]))
        )
        node[len(left) :] += is_split.sum()
        ranks, rows, total = (
            [rank.take(idx) for rank in ranks],
            rows.take(idx),
            total.take(idx),
        )


def _iter_level_splits(
    grid: Grid, sample_counts: np.ndarray, labels: np.ndarray, min_leaf_rows: int
) -> Iterator[dict]:
    """Yield each level's best splits, with all left children ordered before all right children.

    Uses histogram subtraction: only the smaller sibling is aggregated, and its sums are
    subtracted from the parent's to get the larger sibling's.
    """
    regions, parent_sums = [grid.whole], None
    while sizes := [math.prod(map(len, region)) for region in regions]:
        if sum(sizes) < len(regions) * max(ROWS_PER_BOX, sum(map(len, grid.values))):
            sampled_rows = grid.drawn_rows(sample_counts, labels, regions)
            yield from _iter_level_splits_from_rows(
                *sampled_rows, grid.values, min_leaf_rows
            )
            return
        if parent_sums is None:
            sums = grid.sums(sample_counts, labels, grid.whole)[None]
        else:
            sums = np.concatenate([parent_sums, parent_sums])
            for left in range(len(parent_sums)):
                smaller, larger = sorted(
                    [left, left + len(parent_sums)], key=sizes.__getitem__
                )
                sums[smaller] = grid.sums(sample_counts, labels, regions[smaller])
                sums[larger] -= sums[smaller]
        yield (best := find_best_splits(grid.tallies(sums), min_leaf_rows))
        splits = zip(regions, best["feature"].tolist(), best["threshold"].tolist())
        child_pairs = [grid.halves(*split) for split in splits if split[1] != LEAF]
        regions = [pair[side] for side in (0, 1) for pair in child_pairs]
        parent_sums = sums[best["feature"] != LEAF]


def grow_subtree(
    grid: Grid,
    sample_counts: np.ndarray,
    labels: np.ndarray,
    levels: int | None,
    min_leaf_rows: int,
) -> tuple[pa.Table, np.ndarray]:
    """Grow a subtree from a small node's sample and return its nodes and the gain per feature."""
    tree_levels = []
    gains = np.zeros(len(FEATURES))
    n_nodes = 0
    for best in islice(
        _iter_level_splits(grid, sample_counts, labels, min_leaf_rows), levels
    ):
        feature = best["feature"]
        threshold = best["threshold"]
        is_split = feature != LEAF
        n_nodes = n_nodes + len(is_split)
        child = is_split.cumsum() - 1
        n_splits = is_split.sum()
        gains += np.bincount(feature[is_split], best["gain"][is_split], len(FEATURES))
        level = {
            "feature": feature,
            "threshold": threshold * is_split,
            "left": (n_nodes + child) * is_split,
            "to_right": n_splits * is_split,
            "mean": best["total"] / best["rows"] * ~is_split,
        }
        tree_levels.append(level)
    rows, total = (
        np.concatenate(
            [best[left_key][is_split], (best[parent_key] - best[left_key])[is_split]]
        )
        for parent_key, left_key in (("rows", "left_rows"), ("total", "left_total"))
    )
    zeros = np.zeros(len(rows), np.int64)
    tree_levels.append(
        dict.fromkeys(level, zeros) | {"feature": zeros + LEAF, "mean": total / rows}
    )
    return (
        pa.table(
            {name: np.concatenate([x[name] for x in tree_levels]) for name in level}
        ),
        gains,
    )


def predict_subtree(nodes: pa.Table, rows: pa.Table) -> np.ndarray:
    """Traverse the subtree and return the mean label of the leaf that each row reaches."""
    feature, threshold, left, right_offset, mean = (
        column.to_numpy() for column in nodes.columns
    )
    values = np.stack([rows[name].to_numpy() for name in FEATURES])
    node = np.zeros(len(rows), np.int64)
    active_rows = np.arange(len(rows))
    while len(active_rows := active_rows[feature[node[active_rows]] != LEAF]):
        current = node[active_rows]
        goes_right = values[feature[current], active_rows] > threshold[current]
        node[active_rows] = (
            left[current].astype(np.int64) + goes_right * right_offset[current]
        )
    return mean[node]
