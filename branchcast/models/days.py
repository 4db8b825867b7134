"""Dense grid representation of a task's training days, with one axis per feature.

The training table contains every hour of every series, so the grid has barely more cells than the
table has rows. A tree node's rows form a *box*, with one index range per axis. Applying a split
only narrows a range, and computing a histogram takes a few sums over a slice. Feature values do
not need to be stored per cell.
"""

from __future__ import annotations

import math
import pickle
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from branchcast.functions.hours import HOURS_PER_DAY
from branchcast.models.features import FEATURES, HOUR

Box = tuple[range, ...]

_SIZE_BYTES = 8


def _move_branch_axis_last(per_feature: Sequence) -> tuple:
    return *per_feature[1:], per_feature[0]


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def slice_layer(layer: np.ndarray, box: Box) -> np.ndarray:
    """Return a view of the layer restricted to ``box``."""
    return layer[_move_branch_axis_last([slice(span.start, span.stop) for span in box])]


def _pack_nibbles(layer: np.ndarray) -> np.ndarray:
    """Flatten a layer, splitting int8 values into nibbles packed two per byte.

    Small random values compress several times faster this way. High nibbles are stored only if at
    least one is nonzero.
    """
    if layer.dtype != np.int8:
        return layer.ravel()
    flat = np.zeros(layer.size + layer.size % 2, np.uint8)
    flat[: layer.size].reshape(layer.shape)[...] = layer.view(np.uint8)
    first, second = flat.reshape(2, -1)
    low = first & 15 | second * 16
    return low if flat.max() < 16 else np.concatenate([low, first >> 4 | second & 240])


def _unpack_nibbles(packed: np.ndarray, shape: Sequence[int]) -> np.ndarray:
    """Invert ``_pack_nibbles``. Layers are signed, so uint8 identifies nibble-packed data."""
    if packed.dtype != np.uint8:
        return packed.reshape(shape)
    half_size = ((size := math.prod(shape)) + 1) // 2
    low = packed[:half_size]
    high = packed[half_size:]
    unpacked = np.empty((2, half_size), np.uint8)
    np.bitwise_and(low, 15, out=unpacked[0])
    np.right_shift(low, 4, out=unpacked[1])
    if len(high):
        unpacked[0] |= high * 16
        unpacked[1] |= high & 240
    return unpacked.ravel()[:size].view(np.int8).reshape(shape)


class Grid:
    """A grid over ``FEATURES`` with ascending ``axes``. A *layer* holds one value per cell.

    A branch appears on its axis once per copy of its days, that is, once per city.

    Attributes:
        values: The deduplicated values of each axis.
        whole: The box covering all cells.
    """

    def __init__(self, axes: Sequence[np.ndarray]) -> None:
        self.axes = [axis.astype(np.int64, copy=False) for axis in axes]
        self._first = find_run_starts(self.axes[0])
        self.values = [self.axes[0].take(self._first), *self.axes[1:]]
        self.whole = tuple(range(len(axis)) for axis in axes)
        self.shape = _move_branch_axis_last(list(map(len, axes)))

    def layer(self, by_hour: np.ndarray) -> np.ndarray:
        """View an (hours, day slots) matrix as a layer, with slots assigned by ``build_grid``."""
        day_shape = *self.shape[: HOUR - 1], *self.shape[HOUR:]
        return np.moveaxis(by_hour.reshape(-1, *day_shape), 0, HOUR - 1)

    def halves(self, box: Box, feature: int, threshold: int) -> list[Box]:
        """Split a box on a feature threshold and return the left and right child boxes."""
        start = box[feature].start
        stop = box[feature].stop
        split_index = bisect_right(self.axes[feature], threshold, start, stop)
        spans = range(start, split_index), range(split_index, stop)
        return [(*box[:feature], span, *box[feature + 1 :]) for span in spans]

    def cut_out(self, box: Box, layers: Mapping[str, np.ndarray]) -> pa.Table:
        """Encode a box's axes and layers as a single-row Arrow table for ``read_grids``."""
        arrays = {
            name: axis[span.start : span.stop]
            for name, axis, span in zip(FEATURES, self.axes, box)
        }
        arrays |= {
            name: _pack_nibbles(slice_layer(layer, box))
            for name, layer in layers.items()
        }
        columns = [
            pa.ListArray.from_arrays(np.int32([0, len(x)]), x) for x in arrays.values()
        ]
        return pa.table(columns, names=list(arrays))

    def piece(self, box: Box, layers: Sequence[np.ndarray]) -> bytes:
        """Serialize a box for ``read_piece``. Cheaper than a table when there are many boxes."""
        axes = [axis[span.start : span.stop] for axis, span in zip(self.axes, box)]
        payload = pickle.dumps(
            (axes, [_pack_nibbles(slice_layer(layer, box)) for layer in layers]),
            protocol=5,
        )
        return len(payload).to_bytes(_SIZE_BYTES) + pa.compress(
            payload, "zstd", asbytes=True
        )

    def sums(self, draws: np.ndarray, labels: np.ndarray, box: Box) -> np.ndarray:
        """Return a box's sample counts and label sums for all ``values``, in feature order."""
        counts = slice_layer(draws, box)
        labels = slice_layer(labels, box)
        sums = []
        dtype = np.int32 if labels.itemsize <= 2 else float
        axes = list(range(counts.ndim - 1))
        for layer in counts, np.multiply(counts, labels, dtype=dtype):
            flat = layer.reshape(-1, layer.shape[-1])
            sum_over_branches = flat.sum(axis=1).reshape(layer.shape[:-1])
            marginals = [
                flat.sum(axis=0),
                *(np.einsum(sum_over_branches, axes, [axis]) for axis in axes),
            ]
            padded = [np.zeros(len(axis)) for axis in self.axes]
            for axis_sums, span, marginal in zip(padded, box, marginals):
                axis_sums[span.start : span.stop] = marginal
            sums += [np.add.reduceat(padded[0], self._first), *padded[1:]]
        return np.concatenate(sums).reshape(2, -1)

    def tallies(self, sums: np.ndarray) -> Iterator[tuple]:
        """Convert several nodes' ``sums`` into one histogram per feature, in ``tally`` format."""
        start = 0
        for values in self.values:
            counts, label_sums = (
                sums[:, :, start : start + len(values)].swapaxes(0, 1).reshape(2, -1)
            )
            node_ids = (indices := np.flatnonzero(counts > 0)) // len(values)
            yield node_ids, values.take(indices - node_ids * len(values)), counts.take(
                indices
            ), label_sums.take(indices)
            start += len(values)

    def drawn_rows(
        self, draws: np.ndarray, labels: np.ndarray, boxes: Sequence[Box]
    ) -> tuple:
        """Return the box index, feature ranks, draw count and label sum of each sampled cell.

        Cells are ordered by box, then by branch.
        """
        cell_indices = np.arange(draws.size).reshape(self.shape)
        cells_by_box = [
            np.moveaxis(slice_layer(cell_indices, box), -1, 0).ravel() for box in boxes
        ]
        is_sampled = draws.take(indices := np.concatenate(cells_by_box)) > 0
        node_ids = (
            np.arange(len(boxes))
            .repeat(list(map(len, cells_by_box)))
            .compress(is_sampled)
        )
        indices, ranks = indices.compress(is_sampled), []
        for values, axis in zip(self.values, self.axes):
            ranks.append(
                values.searchsorted(axis).astype(np.min_scalar_type(len(values)))
            )
        *other_ranks, branch_ranks = (
            x.take(indices)
            for x in np.meshgrid(*_move_branch_axis_last(ranks), indexing="ij")
        )
        counts = draws.take(indices).astype(float)
        return (
            node_ids,
            [branch_ranks, *other_ranks],
            counts,
            counts * labels.take(indices),
        )


def build_grid(features: Sequence[np.ndarray]) -> tuple[Grid, np.ndarray, int]:
    """Return the grid for these ``DAY_FEATURES``, each day's slot index and the slot count."""
    ranks, values = zip(*(pd.factorize(feature, sort=True) for feature in features))
    keys = np.ravel_multi_index(ranks, list(map(len, values)))
    run_starts = find_run_starts(keys.take(order := np.argsort(keys, kind="stable")))
    occurrence = np.empty_like(keys)
    branch_repeats = np.zeros(len(values[0]), keys.dtype)
    occurrence[order] = np.arange(len(keys)) - run_starts.repeat(
        np.diff(run_starts, append=len(keys))
    )
    np.maximum.at(branch_repeats, ranks[0], occurrence + 1)
    axes = [values[0].repeat(branch_repeats), *values[1:]]
    coords = [
        (branch_repeats.cumsum() - branch_repeats).take(ranks[0]) + occurrence,
        *ranks[1:],
    ]
    shape = _move_branch_axis_last(list(map(len, axes)))
    axes.insert(HOUR, np.arange(HOURS_PER_DAY))
    return (
        Grid(axes),
        np.ravel_multi_index(_move_branch_axis_last(coords), shape),
        np.prod(shape),
    )


def read_grids(
    table: pa.Table, layer_names: Sequence[str]
) -> Iterator[tuple[Grid, list[np.ndarray]]]:
    """Decode the grid and the named layers from each row produced by ``Grid.cut_out``."""
    columns = [table[name] for name in (*FEATURES, *layer_names)]
    for row_index in range(len(table)):
        arrays = [column[row_index].values.to_numpy() for column in columns]
        grid = Grid(arrays[: len(FEATURES)])
        yield grid, [
            _unpack_nibbles(packed, grid.shape) for packed in arrays[len(FEATURES) :]
        ]


def read_piece(serialized: bytes) -> tuple[Grid, list[np.ndarray]]:
    """Deserialize a grid and its layers from ``Grid.piece`` output.

    The payload is unpickled, so it must come from the same job.
    """
    payload = pa.decompress(
        serialized[_SIZE_BYTES:], int.from_bytes(serialized[:_SIZE_BYTES]), "zstd"
    )
    axes, layers = pickle.loads(payload)
    grid = Grid(axes)
    return grid, [_unpack_nibbles(layer, grid.shape) for layer in layers]


def joined(
    subgrids: Sequence[tuple[Grid, list[np.ndarray]]],
) -> tuple[Grid, list[np.ndarray]]:
    """Merge several grids and their layers into one, filling missing cells with zero."""
    grids, layers = zip(
        *sorted(subgrids, key=lambda subgrid: subgrid[0].axes[0][[0, -1]].tolist())
    )
    branches, *other_axes = map(np.concatenate, zip(*(grid.axes for grid in grids)))
    merged_grid = Grid([np.sort(branches), *map(np.unique, other_axes)])
    start = 0
    merged_layers = [
        np.zeros(merged_grid.shape, np.result_type(*{x.dtype for x in xs}))
        for xs in zip(*layers)
    ]
    for grid, source_layers in zip(grids, layers):
        indexer = (...,)
        if grid.shape[:-1] != merged_grid.shape[:-1]:
            indexer = np.ix_(*map(np.searchsorted, merged_grid.axes[1:], grid.axes[1:]))
        for layer, source_layer in zip(merged_layers, source_layers):
            layer[(*indexer, slice(start, start + grid.shape[-1]))] = source_layer
        start += grid.shape[-1]
    if (branches != merged_grid.axes[0]).any():
        merged_layers = [
            layer.take(np.argsort(branches), axis=-1) for layer in merged_layers
        ]
    return merged_grid, merged_layers
