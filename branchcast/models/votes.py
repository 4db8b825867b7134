"""Score rows with persisted trees.

Small models are broadcast. For larger models the rows are shuffled to their subtrees, so no machine
has to hold the whole model. Both strategies produce the same per-tree predictions (*votes*).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftleft
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from branchcast.functions.hours import HOURS_PER_DAY
from branchcast.llm.batches import prepare_workers
from branchcast.models.bootstrap import is_out_of_bag
from branchcast.models.chunks import (
    FOREST_KEY,
    by_forest,
    chunked,
    sum_chunk_rows,
    coalesce_batches,
    map_chunks,
    concat_promoted_tables,
    downcast_columns,
    serialize_table,
    unpack,
)
from branchcast.models.days import slice_layer, build_grid
from branchcast.models.features import DAY_FEATURES, FEATURES
from branchcast.models.splits import LEAF, predict_subtree
from branchcast.models.trees import (
    NODE_SCHEMA,
    PACKED_NODE_SCHEMA,
    TREES_AT_ONCE,
    Node,
    Trees,
    children,
    descend,
)
from branchcast.operators.skew import spread
from branchcast.schemas import BIGINT, DOUBLE, extend_schema
from branchcast.settings import ForestSettings
from branchcast.sources.scratch import materialize, materialize_measured

SUBTREE_BATCH_SCHEMA = extend_schema(PACKED_NODE_SCHEMA, chunk=BIGINT, n_rows=BIGINT)
ROWS_PER_CHUNK = 1_000_000
ROWS_PER_BATCH = 10_000
MAX_BROADCAST_NODES = 100_000


def is_broadcastable(model: Trees) -> bool:
    """Return whether the whole model is small enough to broadcast."""
    return model.count_nodes() <= MAX_BROADCAST_NODES


def _collect_trunk_nodes(model: Trees) -> dict[Node, tuple]:
    return {row[:3]: row[3:] for row in model.trunks.collect()}


def broadcast_nodes(model: Trees) -> Broadcast:
    """Broadcast each node's feature, threshold and mean. Assumes ``is_broadcastable(model)``."""
    nodes = _collect_trunk_nodes(model)
    for *root, packed in model.subtrees.select(*PACKED_NODE_SCHEMA.names).collect():
        subtree = list(zip(*(column.to_pylist() for column in unpack(packed).columns)))
        stack = [(tuple(root), 0)]
        while stack:
            node, position = stack.pop()
            feature, threshold, left, right_offset, mean = subtree[position]
            nodes[node] = feature, threshold, mean
            if feature != LEAF:
                stack += zip(children(node), (left, left + right_offset))
    return model.trunks.sparkSession.sparkContext.broadcast(nodes)


def _route_rows(
    chunk: pa.Table, trunks: Broadcast, trees: Sequence[int]
) -> Iterator[tuple[Node, np.ndarray]]:
    """Route a chunk through each trunk in tree order, yielding terminal nodes and row indices."""
    values = [chunk[name].to_numpy() for name in FEATURES]
    forests = list(by_forest(chunk))
    for bit, tree in enumerate(trees):
        should_score = (chunk["voters"].to_numpy() & (1 << bit)) > 0
        stack = [
            ((forest, tree, ""), indices.compress(should_score[indices]))
            for forest, indices in forests
        ]
        while stack:
            node, indices = stack.pop()
            feature, threshold, *_ = trunks.value.get(node, (LEAF, 0))
            if len(indices) and feature == LEAF:
                yield node, indices
            elif len(indices):
                is_left = values[feature].take(indices) <= threshold
                stack += zip(
                    children(node),
                    (indices.compress(is_left), indices.compress(~is_left)),
                )


def _build_subtree_batches(
    record: dict, trunks: Broadcast, trees: Sequence[int]
) -> Iterator[tuple]:
    """Yield a serialized feature batch for each subtree that a chunk's rows reach."""
    chunk = unpack(record["packed"])
    features = chunk.select(FEATURES)
    for node, indices in _route_rows(chunk, trunks, trees):
        if node not in trunks.value:
            yield *node, serialize_table(features.take(indices)), record["chunk"], len(
                indices
            )


def _score_subtree_batches(batches: pa.Table, subtree: pa.Table) -> pa.Table:
    """Replace each batch's features with the subtree's votes. An unsampled tree has no votes."""
    if not len(batches) or not len(subtree):
        return batches.slice(0, 0)
    nodes = unpack(subtree["packed"][0].as_py())
    sizes = batches["n_rows"].to_numpy()
    payloads = []
    starts = np.flatnonzero(np.diff(sizes.cumsum() // ROWS_PER_CHUNK)) + 1
    for indices in np.split(np.arange(len(sizes)), starts):
        votes = predict_subtree(
            nodes,
            concat_promoted_tables(
                map(unpack, batches["packed"].take(indices).to_pylist())
            ),
        )
        for batch_votes in np.split(votes, sizes[indices].cumsum()[:-1]):
            payloads.append(serialize_table(pa.table({"vote": batch_votes})))
    field = batches.schema.field("packed")
    return batches.set_column(
        SUBTREE_BATCH_SCHEMA.names.index("packed"),
        field,
        pa.array(payloads, field.type),
    )


def _add_chunk_votes(
    chunk: pa.Table,
    subtree_votes: dict,
    trunks: Broadcast,
    trees: Sequence[int],
    schema: pa.Schema,
) -> pa.Table:
    """Add trunk leaf votes and ``subtree_votes`` to each row's vote count and total."""
    n_votes, total = (
        chunk[name].to_numpy().copy() for name in ("n_votes", "vote_total")
    )
    for node, indices in _route_rows(chunk, trunks, trees):
        if node in subtree_votes:
            total[indices] += unpack(subtree_votes[node])["vote"].to_numpy()
        elif node in trunks.value:
            total[indices] += trunks.value[node][2]
        else:
            continue
        n_votes[indices] += 1
    columns = {name: chunk[name] for name in schema.names}
    scored = pa.table(columns | {"n_votes": n_votes, "vote_total": total})
    return pa.Table.from_batches(scored.to_batches(ROWS_PER_BATCH)).cast(schema)


def _aggregate_votes(
    chunks: DataFrame,
    scored_batches: DataFrame,
    trunks: Broadcast,
    trees: Sequence[int],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def merge_votes(chunk_group: pa.Table, batches: pa.Table) -> pa.Table:
        nodes = zip(*(batches[name].to_pylist() for name in NODE_SCHEMA.names))
        votes = dict(zip(nodes, batches["packed"].to_pylist()))
        return _add_chunk_votes(
            unpack(chunk_group["packed"][0].as_py()), votes, trunks, trees, arrow_schema
        )

    return (
        chunks.groupBy("chunk")
        .cogroup(scored_batches.groupBy("chunk"))
        .applyInArrow(merge_votes, schema)
    )


def _score_with_broadcast(
    scoring_df: DataFrame, nodes: Broadcast, trees: Sequence[int], schema: StructType
) -> DataFrame:
    prepare_workers(scoring_df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, ROWS_PER_CHUNK):
            chunk = downcast_columns(chunk, FEATURES)
            yield from _add_chunk_votes(
                chunk, {}, nodes, trees, arrow_schema
            ).to_batches()

    return scoring_df.mapInArrow(score_partition, schema)


def with_day_means(
    days: DataFrame, model: Trees, forest: str, settings: ForestSettings
) -> DataFrame:
    """Add ``means``: the mean vote for each hour of the day, or 0 if there are no votes.

    Assumes ``is_broadcastable(model)``. Each leaf's vote is added to a whole box of the day grid
    at once, in the same order as in ``with_votes``.
    """
    prepare_workers(days.sparkSession)
    nodes = broadcast_nodes(model)
    schema = extend_schema(days.schema, means=ArrayType(DOUBLE))
    arrow_schema = to_arrow_schema(schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, ROWS_PER_CHUNK // HOURS_PER_DAY):
            grid, positions, n_positions = build_grid(
                [chunk[name].to_numpy() for name in DAY_FEATURES]
            )
            total = np.zeros((HOURS_PER_DAY, n_positions))
            n_votes = 0
            layer = grid.layer(total)
            for tree in range(settings.trees):
                if (root := (forest, tree, "")) in nodes.value:
                    n_votes += 1
                    for leaf, box in descend(grid, root, nodes.value):
                        slice_layer(layer, box)[...] += nodes.value[leaf][2]
            means = total.T[positions].ravel() / max(n_votes, 1)
            means_by_day = pa.FixedSizeListArray.from_arrays(means, HOURS_PER_DAY)
            scored = chunk.append_column("means", means_by_day).cast(arrow_schema)
            yield from scored.to_batches(ROWS_PER_BATCH)

    return days.mapInArrow(score_partition, schema)


def with_votes(
    rows: DataFrame,
    model: Trees,
    forest: Column,
    settings: ForestSettings,
    out_of_bag: bool = False,
) -> DataFrame:
    """Score each row with the trees of its ``forest``, adding ``n_votes`` and ``vote_total``.

    Votes are summed in tree order so that floating-point results are exactly reproducible.

    Args:
        out_of_bag: Use only the trees whose bootstrap samples exclude the row.
    """
    use_broadcast = is_broadcastable(model)
    sc = rows.sparkSession.sparkContext
    trunks = (
        broadcast_nodes(model)
        if use_broadcast
        else sc.broadcast(_collect_trunk_nodes(model))
    )
    rows = rows.withColumns({"n_votes": lit(0), "vote_total": lit(0.0)})
    for trees in batched(range(settings.trees), TREES_AT_ONCE):
        tree_flags = (
            is_out_of_bag(tree, settings) if out_of_bag else lit(True) for tree in trees
        )
        tree_bitmask = sum(
            shiftleft(flag.cast("int"), bit) for bit, flag in enumerate(tree_flags)
        )
        scoring_df = rows.withColumns({FOREST_KEY: forest, "voters": tree_bitmask})
        if use_broadcast:
            rows = _score_with_broadcast(scoring_df, trunks, trees, rows.schema)
            rows = materialize(rows) if trees[-1] + 1 < settings.trees else rows
            continue
        packed = chunked(scoring_df, ROWS_PER_CHUNK)
        chunks, metrics = materialize_measured(
            packed.withColumn("chunk", monotonically_increasing_id()),
            n_rows=sum_chunk_rows(),
        )
        repartition = partial(spread, expanded_rows=metrics["n_rows"] * len(trees))
        batches = map_chunks(
            chunks,
            partial(_build_subtree_batches, trunks=trunks, trees=trees),
            SUBTREE_BATCH_SCHEMA,
        )
        subtrees = model.subtrees.where(col("tree").isin(*trees)).select(
            *PACKED_NODE_SCHEMA.names
        )
        scored_batches = (
            repartition(batches, NODE_SCHEMA.names)
            .groupBy(*NODE_SCHEMA.names)
            .cogroup(
                repartition(subtrees, NODE_SCHEMA.names).groupBy(*NODE_SCHEMA.names)
            )
            .applyInArrow(_score_subtree_batches, SUBTREE_BATCH_SCHEMA)
        )
        by_chunk = repartition(
            chunks.select("chunk", "packed"), ["chunk"]
        ), repartition(scored_batches, ["chunk"])
        rows = _aggregate_votes(*by_chunk, trunks, trees, rows.schema)
    return rows
