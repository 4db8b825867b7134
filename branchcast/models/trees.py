"""Distributed training of exact regression trees on tables of any size.

The large nodes of all trees, their *trunks*, are split level by level: each task builds a partial
histogram for the smaller of two siblings, and the other sibling's histogram is derived by
subtraction from the parent's. The rows of all smaller nodes are then shuffled once, and each such
node is trained in a single task as a *subtree*. Both phases apply the same split criterion to exact
sums, so the trees depend neither on the cutoff between the phases nor on the partitioning.

Rows are stored and shuffled as grids, and a node is always a slice of a grid. A node is identified
by its path from the root, such as ``"LRR"``. Subtrees stay in a persisted table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegralType, StructType

from branchcast.errors import SettingsError
from branchcast.functions.hours import HOURS_PER_DAY
from branchcast.functions.numbers import zero_if_null, safe_divide
from branchcast.models.bootstrap import compute_day_draws, day_key
from branchcast.models.chunks import (
    FOREST_KEY,
    ForestMembershipFn,
    by_forest,
    chunked,
    map_chunks,
    downcast_array,
    downcast_columns,
    serialize_table,
    unpack,
)
from branchcast.models.days import (
    Box,
    Grid,
    slice_layer,
    joined,
    build_grid,
    read_grids,
    read_piece,
)
from branchcast.models.features import DAY_FEATURES, FEATURES, LABEL
from branchcast.models.splits import LEAF, find_best_splits, grow_subtree
from branchcast.operators.skew import spread
from branchcast.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    TEXT,
    extend_schema,
    schema_of,
    create_small_dataframe,
)
from branchcast.session import run_concurrently
from branchcast.settings import ForestSettings
from branchcast.sources.scratch import materialize, scratch_folder, scratch_scope

DAYS_PER_CHUNK = 100_000
ROWS_PER_SUBTREE = 1_500_000
TREES_AT_ONCE = 20
# Task startup costs more than aggregating a chunk, so each task reads many chunks sequentially.
ROWS_PER_PASS = 40_000_000
# Number of packed hours that take roughly the space of one regular row.
HOURS_PER_ROW = 8
# Fractional labels are quantized to this step so that their sums are exact in any order.
LABEL_STEP = 2.0**-20

NODE_SCHEMA = schema_of(forest=TEXT, tree=INT, node=TEXT)
PACKED_NODE_SCHEMA = extend_schema(NODE_SCHEMA, packed=BinaryType())
TRUNK_SCHEMA = extend_schema(
    NODE_SCHEMA, feature=INT, threshold=BIGINT, mean=DOUBLE, gain=DOUBLE
)
SPLIT_SCHEMA = extend_schema(
    TRUNK_SCHEMA, rows=DOUBLE, total=DOUBLE, left_rows=DOUBLE, left_total=DOUBLE
)
PARTIAL_HISTOGRAM_SCHEMA = extend_schema(PACKED_NODE_SCHEMA, parent=TEXT)
LEVEL_SCHEMA = extend_schema(SPLIT_SCHEMA, packed=BinaryType())
SUBTREE_SCHEMA = extend_schema(
    PACKED_NODE_SCHEMA, n_nodes=BIGINT, gains=ArrayType(DOUBLE)
)
HISTOGRAM_DTYPE = np.dtype(
    [("feature", "i1"), ("value", "<i8"), ("rows", "<f8"), ("total", "<f8")]
)

Node = tuple[str, int, str]


@dataclass(frozen=True)
class Trees:
    """Fitted trees of one or more forests, as ``TRUNK_SCHEMA`` and ``SUBTREE_SCHEMA`` tables."""

    trunks: DataFrame
    subtrees: DataFrame

    def save(self, path: str) -> None:
        """Write both tables to a new directory as Parquet."""
        self.trunks.write.parquet(f"{path}/trunks")
        self.subtrees.write.parquet(f"{path}/subtrees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Trees:
        """Load trees written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/trunks").select(*TRUNK_SCHEMA.names),
            spark.read.parquet(f"{path}/subtrees").select(*SUBTREE_SCHEMA.names),
        )

    def only(self, forest: str, new_name: str) -> Trees:
        """Return the trees of one forest, with the forest renamed to ``new_name``."""
        tables = (
            df.where(col("forest") == forest) for df in (self.trunks, self.subtrees)
        )
        return Trees(*(df.withColumn("forest", lit(new_name)) for df in tables))

    def count_nodes(self) -> int:
        """Count the nodes of all trees, including leaves."""
        return (
            self.trunks.count()
            + self.subtrees.agg(zero_if_null(F.sum("n_nodes"))).first()[0]
        )

    def importances(self) -> list[float]:
        """Return each feature's share of the squared error reduction, averaged over trees."""

        def sum_sorted(name: str) -> Column:
            values = sort_array(collect_list(name))
            return aggregate(values, lit(0.0), lambda acc, x: acc + x).alias(name)

        tree_keys = ["forest", "tree"]
        tree_gain = F.sum("gain").over(
            Window.partitionBy(*tree_keys)
            .orderBy("feature")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        shares = dict(
            self.subtrees.select(
                *tree_keys, posexplode("gains").alias("feature", "gain")
            )
            .union(
                self.trunks.where(col("feature") != LEAF).select(
                    *tree_keys, "feature", "gain"
                )
            )
            .groupBy(*tree_keys, "feature")
            .agg(sum_sorted("gain"))
            .withColumn("share", safe_divide(col("gain"), tree_gain))
            .groupBy("feature")
            .agg(sum_sorted("share"))
            .collect()
        )
        total = math.fsum(shares.values()) or 1.0
        return [shares.get(feature, 0.0) / total for feature in range(len(FEATURES))]


def children(node: Node) -> list[Node]:
    """Return the left and right children of a node."""
    return [(*node[:2], node[2] + side) for side in "LR"]


def descend(
    grid: Grid, root: Node, splits: dict[Node, tuple]
) -> Iterator[tuple[Node, Box]]:
    """Route a grid through ``splits`` from ``root``, yielding each terminal node and its box."""
    stack = [(root, grid.whole)]
    while stack:
        node, box = stack.pop()
        feature, threshold, *_ = splits.get(node, (LEAF, 0))
        if feature == LEAF:
            yield node, box
        else:
            child_boxes = zip(children(node), grid.halves(box, feature, threshold))
            stack += [
                (child, child_box)
                for child, child_box in child_boxes
                if child_box[feature]
            ]


def _build_grids(
    days: pa.Table,
    trees: Sequence[int],
    settings: ForestSettings,
    members: ForestMembershipFn,
) -> pa.Table:
    """Build one grid per forest, with a label layer and a bootstrap weight layer per tree.

    Cells without data are never sampled.
    """
    counts = days[LABEL].combine_chunks()
    weeks = days["week_index"].to_numpy()
    first_hour = days["hour"].to_numpy()
    hours = np.arange(HOURS_PER_DAY, dtype=np.int32)[:, None]
    has_row = (hours >= first_hour) & (
        hours < first_hour + counts.value_lengths().to_numpy()
    )
    counts = counts.flatten().to_numpy()
    if counts.dtype.kind == "f":
        counts = np.rint(counts / LABEL_STEP) * LABEL_STEP
    labels = np.zeros(has_row.shape, (counts := downcast_array(counts)).dtype)
    labels.T[has_row.T] = counts
    by_hour, grids = {LABEL: labels}, {}
    for tree in map(str, trees):
        by_hour[tree] = (
            compute_day_draws(days[tree].to_numpy(), weeks, settings) * has_row
        )
    features = [days[name].to_numpy() for name in DAY_FEATURES]
    for forest, indices in members(days):
        grid, positions, n_positions = build_grid(
            [values.take(indices) for values in features]
        )
        day_idx, has_day = np.zeros(n_positions, np.intp), np.zeros(n_positions, bool)
        day_idx[positions], has_day[positions] = indices, True
        layers = {
            name: grid.layer(x.take(day_idx, axis=1) * has_day)
            for name, x in by_hour.items()
        }
        grids[forest] = grid.cut_out(grid.whole, layers)
    return pa.concat_tables(grids.values()).append_column(FOREST_KEY, [list(grids)])


def _descend_trees(
    record: dict, trunks: dict[Node, tuple], trees: Sequence[int]
) -> Iterator[tuple]:
    """Run ``descend`` on a chunk for each tree, yielding ``(node, box, grid, weights, labels)``."""
    chunk = unpack(record["packed"])
    grids = read_grids(chunk, [LABEL, *map(str, trees)])
    for forest, (grid, (labels, *tree_weights)) in zip(
        chunk[FOREST_KEY].to_pylist(), grids
    ):
        for tree, weights in zip(trees, tree_weights):
            for node, box in descend(grid, (forest, tree, ""), trunks):
                yield node, box, grid, weights, labels


def _partial_histograms(
    record: dict, level: Broadcast, trees: Sequence[int]
) -> Iterator[tuple]:
    """Yield a chunk's sample counts and label sums per feature value for each node to scan."""
    trunks, nodes_to_scan, _ = level.value
    for node, box, grid, weights, labels in _descend_trees(record, trunks, trees):
        if node in nodes_to_scan:
            histogram = np.empty(
                sum(sizes := list(map(len, grid.values))), HISTOGRAM_DTYPE
            )
            histogram["feature"] = np.arange(len(sizes)).repeat(sizes)
            histogram["value"] = np.concatenate(grid.values)
            histogram["rows"], histogram["total"] = grid.sums(weights, labels, box)
            yield *node, histogram.compress(histogram["rows"] > 0).tobytes(), node[2][
                :-1
            ]


def _merge_histograms(bins: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Sum signed histogram bins by feature and value, dropping those with no sampled rows.

    ``bins`` must be sorted by feature and value.
    """
    feature, value = bins["feature"], bins["value"]
    is_new_key = np.concatenate(
        [[True], (feature[1:] != feature[:-1]) | (value[1:] != value[:-1])]
    )
    merged = bins.take(group_starts := np.flatnonzero(is_new_key))
    for name in "rows", "total":
        merged[name] = np.add.reduceat(bins[name] * signs, group_starts)
    return merged.compress(merged["rows"] > 0)


def _find_best_split(histogram: np.ndarray, min_leaf_rows: int) -> dict:
    per_feature = np.split(
        histogram, histogram["feature"].searchsorted(range(1, len(FEATURES)))
    )
    stats = (
        (np.zeros(len(x), int), x["value"], x["rows"], x["total"]) for x in per_feature
    )
    best = {
        name: value.item()
        for name, value in find_best_splits(stats, min_leaf_rows).items()
    }
    return {**best, "mean": best["total"] / best["rows"], "packed": histogram.tobytes()}


def _split_level(
    histograms: DataFrame, level: Broadcast, min_leaf_rows: int
) -> DataFrame:
    """Split a level's large nodes using the histograms of each parent and one of its children."""
    schema = to_arrow_schema(LEVEL_SCHEMA)

    def split_group(key: tuple, group: pa.Table) -> pa.Table:
        parent, (*_, large_nodes), splits = (
            tuple(part.as_py() for part in key),
            level.value,
            [],
        )
        if not (
            nodes := [
                node for node in (parent, *children(parent)) if node in large_nodes
            ]
        ):
            return schema.empty_table()
        paths = group["node"].to_pylist()
        payloads = group["packed"].to_pylist()
        bins = np.frombuffer(b"".join(payloads), HISTOGRAM_DTYPE)
        scanned_path = max(paths, key=len)
        sizes = [len(payload) // HISTOGRAM_DTYPE.itemsize for payload in payloads]
        bins = bins.take(order := np.lexsort((bins["value"], bins["feature"])))
        is_scanned = np.repeat([path == scanned_path for path in paths], sizes).take(
            order
        )
        for node in nodes:
            signs = (
                is_scanned if node[2] == scanned_path else np.where(is_scanned, -1, 1)
            )
            split = _find_best_split(_merge_histograms(bins, signs), min_leaf_rows)
            splits.append(dict(zip(NODE_SCHEMA.names, node)) | split)
        return pa.Table.from_pylist(splits, schema)

    return histograms.groupBy("forest", "tree", "parent").applyInArrow(
        split_group, LEVEL_SCHEMA
    )


def _child_stats(split: Row) -> Iterator[tuple[Node, float, float]]:
    """Yield each child of a ``SPLIT_SCHEMA`` row with its sample count and label sum."""
    if split.feature != LEAF:
        left, right = children(split[:3])
        yield left, split.left_rows, split.left_total
        yield right, split.rows - split.left_rows, split.total - split.left_total


@scratch_scope()
def _split_trunks(
    chunks: DataFrame, roots: set[Node], settings: ForestSettings
) -> list[Row]:
    """Return a ``SPLIT_SCHEMA`` row for every node that is too large for one task."""
    large_nodes, nodes_to_scan, splits, parents = roots, roots, {}, None
    while large_nodes:
        ancestors = {
            (forest, tree, path[:n])
            for forest, tree, path in large_nodes
            for n in range(len(path))
        }
        rules = {
            node: (splits[node].feature, splits[node].threshold) for node in ancestors
        }
        level = chunks.sparkSession.sparkContext.broadcast(
            (rules, nodes_to_scan, large_nodes)
        )
        active_forests = lit(sorted({forest for forest, _, _ in large_nodes}))
        map_fn = partial(
            _partial_histograms,
            level=level,
            trees=sorted({tree for _, tree, _ in large_nodes}),
        )
        histograms = map_chunks(
            chunks.where(arrays_overlap("sizes.forest", active_forests)),
            map_fn,
            PARTIAL_HISTOGRAM_SCHEMA,
        )
        if parents is not None:
            histograms = histograms.union(
                parents.select(*PACKED_NODE_SCHEMA.names, col("node").alias("parent"))
            )
        parents = materialize(_split_level(histograms, level, settings.min_leaf_rows))
        large_nodes, nodes_to_scan = set(), set()
        for split in parents.select(*SPLIT_SCHEMA.names).collect():
            splits[split[:3]] = split
            for child, rows, total in _child_stats(split):
                if (
                    len(child[2]) != settings.max_depth
                    and total
                    and rows > ROWS_PER_SUBTREE
                ):
                    large_nodes.add(child)
                    nodes_to_scan.add(min(_child_stats(split), key=itemgetter(1))[0])
    return list(splits.values())


def _build_trunks(splits: Iterable[Row], max_depth: int | None) -> dict:
    """Map splits above ``max_depth`` and their leaves to ``(feature, threshold, mean, gain)``."""
    trunks = {}
    for split in splits:
        if len(split.node) < (max_depth or math.inf):
            trunks[split[:3]] = split.feature, split.threshold, split.mean, split.gain
            for child, rows, total in _child_stats(split):
                if len(child[2]) == max_depth or total == 0:
                    trunks[child] = LEAF, 0, total / rows, 0.0
    return trunks


def _partial_samples(
    record: dict, trunks: Broadcast, trees: Sequence[int]
) -> Iterator[tuple]:
    """Yield a chunk's slice of the bootstrap sample for each subtree root."""
    for node, box, grid, weights, labels in _descend_trees(record, trunks.value, trees):
        if node not in trunks.value and slice_layer(weights, box).any():
            yield *node, grid.piece(box, [weights, labels])


def _grow_subtrees(samples: DataFrame, settings: ForestSettings) -> DataFrame:
    schema = to_arrow_schema(SUBTREE_SCHEMA)

    def fit_subtree(group: pa.Table) -> pa.Table:
        (key,) = group.select(NODE_SCHEMA.names).slice(0, 1).to_pylist()
        grid, layers = joined(list(map(read_piece, group["packed"].to_pylist())))
        remaining_depth = settings.max_depth and settings.max_depth - len(key["node"])
        nodes, gains = grow_subtree(
            grid, *layers, remaining_depth, settings.min_leaf_rows
        )
        packed = serialize_table(
            downcast_columns(nodes, ["feature", "threshold", "left", "to_right"])
        )
        record = {**key, "packed": packed, "n_nodes": len(nodes), "gains": gains}
        return pa.Table.from_pylist([record], schema)

    return samples.groupBy(*NODE_SCHEMA.names).applyInArrow(fit_subtree, SUBTREE_SCHEMA)


def _grow_tree_batch(
    chunks: DataFrame,
    n_rows: dict[str, int],
    trees: Sequence[int],
    folders: dict[ForestSettings, str],
    min_leaf_rows: int,
) -> dict[ForestSettings, dict]:
    """Fit a batch of trees for the variants with one leaf size; write subtrees and return trunks.

    A split does not depend on the levels below it, so the deepest trunks contain all the others.
    """
    trunks = {
        variant: {} for variant in folders if variant.min_leaf_rows == min_leaf_rows
    }
    deepest = max(trunks, key=lambda variant: variant.max_depth or math.inf)
    large_forests = (
        name
        for name, n in n_rows.items()
        if n * deepest.sample_fraction > ROWS_PER_SUBTREE
    )
    splits = _split_trunks(
        chunks, {(name, tree, "") for name in large_forests for tree in trees}, deepest
    )
    estimated_rows = sum(n_rows.values()) * len(trees) // HOURS_PER_ROW
    for settings in trunks:
        trunks[settings] = _build_trunks(splits, settings.max_depth)
        trunks_bc = chunks.sparkSession.sparkContext.broadcast(trunks[settings])
        samples = map_chunks(
            chunks,
            partial(_partial_samples, trunks=trunks_bc, trees=trees),
            PACKED_NODE_SCHEMA,
        )
        subtrees = _grow_subtrees(
            spread(samples, NODE_SCHEMA.names, estimated_rows), settings
        )
        subtrees.write.mode("append").parquet(folders[settings])
    return trunks


def grow_trees(
    training_df: DataFrame, forest: Column, settings: ForestSettings
) -> Trees:
    """Fit one forest per value of ``forest``, which must be a non-null string column.

    A row's label is a count, or an array of its day's hourly counts starting at ``hour``. Counts
    must be non-negative. Training is fastest on whole days that are clustered by branch.
    """
    (trees,) = grow_tree_variants(training_df, forest, [settings])
    return trees


def grow_tree_variants(
    training_df: DataFrame,
    forest: Column,
    variants: Sequence[ForestSettings],
    members: ForestMembershipFn = by_forest,
) -> list[Trees]:
    """Fit trees as in ``grow_trees`` for several settings that share bootstrap samples.

    Args:
        variants: Settings that differ only in depth and leaf size.
        members: Selects each forest's rows from a chunk. Rows shared by forests are sampled once.
    """
    if (
        len({replace(variant, max_depth=None, min_leaf_rows=1) for variant in variants})
        != 1
    ):
        raise SettingsError(
            "give one or more settings that differ only in depth and leaf size"
        )
    label_type = training_df.schema[LABEL].dataType
    is_array = isinstance(label_type, ArrayType)
    labels = col(LABEL) if is_array else array(LABEL)
    if not isinstance(label_type.elementType if is_array else label_type, IntegralType):
        labels = labels.cast("array<double>")
    spark = training_df.sparkSession
    settings = variants[0]
    trunks = {variant: [] for variant in variants}
    folders = {variant: scratch_folder(spark) for variant in trunks}
    for trees in batched(range(settings.trees), TREES_AT_ONCE):
        keys = (day_key(tree, settings).alias(str(tree)) for tree in trees)
        days = training_df.select(
            forest.alias(FOREST_KEY), *FEATURES, labels.alias(LABEL), *keys
        )
        to_grids = partial(
            _build_grids, trees=trees, settings=settings, members=members
        )
        packed = chunked(days, DAYS_PER_CHUNK, to_grids, members)
        with scratch_scope():
            chunks = materialize(packed)
            sizes = chunks.select(inline("sizes")).groupBy("forest")
            n_rows = dict(sizes.agg(F.sum("rows") * HOURS_PER_DAY).collect())
            n_cores = spark.sparkContext.defaultParallelism
            tasks_per_core = max(
                1, math.ceil(sum(n_rows.values()) / ROWS_PER_PASS / n_cores)
            )
            fit_batch = partial(
                _grow_tree_batch,
                chunks.coalesce(tasks_per_core * n_cores),
                n_rows,
                trees,
                folders,
            )
            for batch_trunks in run_concurrently(
                spark, fit_batch, {variant.min_leaf_rows for variant in variants}
            ):
                for variant, nodes in batch_trunks.items():
                    trunks[variant] += [
                        (*node, *split) for node, split in nodes.items()
                    ]
    subtrees = {
        variant: spark.read.schema(SUBTREE_SCHEMA).parquet(path)
        for variant, path in folders.items()
    }
    return [
        Trees(
            create_small_dataframe(spark, trunks[variant], TRUNK_SCHEMA),
            subtrees[variant],
        )
        for variant in variants
    ]
