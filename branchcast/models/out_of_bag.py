"""Out-of-bag (OOB) evaluation: each tree scores the rows excluded from its bootstrap sample."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, get, lit, posexplode, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from branchcast.functions.dates import hours_of
from branchcast.functions.hours import HOURS_PER_DAY
from branchcast.functions.numbers import safe_divide
from branchcast.models.bootstrap import compute_day_draws, day_key
from branchcast.models.chunks import coalesce_batches
from branchcast.models.days import slice_layer, build_grid
from branchcast.models.evaluation import OBSERVATION_COLUMNS, with_stored_r2
from branchcast.models.features import DAY_FEATURES, LABEL
from branchcast.models.forest import NETWORK, Forest, train_forest
from branchcast.models.trees import DAYS_PER_CHUNK, TREES_AT_ONCE, descend
from branchcast.models.votes import (
    ROWS_PER_BATCH,
    broadcast_nodes,
    is_broadcastable,
    with_votes,
)
from branchcast.operators.panel import DemandPanel
from branchcast.schemas import DOUBLE, INT, extend_schema
from branchcast.settings import ForestSettings
from branchcast.sources.scratch import materialize

VOTE_COLUMNS = ["n_votes", "vote_total"]


def _add_daily_vote_arrays(
    chunk: pa.Table, nodes: dict, settings: ForestSettings
) -> pa.Table:
    """Add ``VOTE_COLUMNS`` as arrays aligned with the labels, scoring each leaf region in bulk."""
    grid, cell_idx, n_cells = build_grid(
        [chunk[name].to_numpy() for name in DAY_FEATURES]
    )
    hourly_votes = np.empty((HOURS_PER_DAY, n_cells))
    weeks = chunk["week_index"].to_numpy()
    n_votes, total = (
        np.zeros((HOURS_PER_DAY, len(chunk)), dtype) for dtype in (np.int32, float)
    )
    vote_layer = grid.layer(hourly_votes)
    for tree in range(settings.trees):
        if (root := (NETWORK, tree, "")) in nodes:
            for leaf, region in descend(grid, root, nodes):
                slice_layer(vote_layer, region).fill(nodes[leaf][2])
            is_oob = (
                compute_day_draws(chunk[str(tree)].to_numpy(), weeks, settings) == 0
            )
            n_votes += is_oob
            for hour in range(HOURS_PER_DAY):
                total[hour] += hourly_votes[hour].take(cell_idx) * is_oob[hour]
    lengths = chunk[LABEL].combine_chunks().value_lengths().to_numpy()
    label_idx = (
        np.arange(HOURS_PER_DAY, dtype=np.int32) - chunk["hour"].to_numpy()[:, None]
    )
    has_label = (label_idx >= 0) & (label_idx < lengths[:, None])
    offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    for name, values in zip(VOTE_COLUMNS, (n_votes, total)):
        chunk = chunk.append_column(
            name, pa.ListArray.from_arrays(offsets, values.T[has_label])
        )
    return chunk


def _compute_votes_by_day(panel: DemandPanel, forest: Forest) -> DataFrame:
    """Compute and materialize OOB votes at daily grain, exploding to hourly rows only on read."""
    days_df = panel.training_arrays(["branch_id"])
    settings = forest.settings
    schema = extend_schema(
        days_df.schema, n_votes=ArrayType(INT), vote_total=ArrayType(DOUBLE)
    )
    nodes_bc = broadcast_nodes(forest.model)
    arrow_schema = to_arrow_schema(schema)
    chunk_size = DAYS_PER_CHUNK * TREES_AT_ONCE // max(settings.trees, TREES_AT_ONCE)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, chunk_size):
            scored = _add_daily_vote_arrays(chunk, nodes_bc.value, settings).select(
                schema.names
            )
            yield from scored.cast(arrow_schema).to_batches(ROWS_PER_BATCH)

    bootstrap_keys = {
        str(tree): day_key(tree, settings) for tree in range(settings.trees)
    }
    day = date_add(
        lit(forest.first_week), (col("week_index") - 1) * 7 + col("weekday") - 1
    )
    hours = F.slice(hours_of(day), col("hour") + 1, size(LABEL))
    return (
        materialize(
            days_df.withColumns(bootstrap_keys).mapInArrow(score_partition, schema)
        )
        .select("*", posexplode(hours).alias("position", "hour_ts"))
        .withColumns(
            {name: get(name, col("position")) for name in (LABEL, *VOTE_COLUMNS)}
        )
    )


def _compute_votes_by_hour(panel: DemandPanel, forest: Forest) -> DataFrame:
    train_df = panel.training_table(together=["branch_id"]).drop("iso_year", "iso_week")
    votes_df = with_votes(
        train_df, forest.model, lit(NETWORK), forest.settings, out_of_bag=True
    )
    return materialize(votes_df.select(*OBSERVATION_COLUMNS, *VOTE_COLUMNS))


def out_of_bag_score(panel: DemandPanel, settings: ForestSettings) -> DataFrame:
    """Train a forest and return each training row's OOB prediction with the overall ``r2``."""
    forest = train_forest(panel, settings)
    vote_fn = (
        _compute_votes_by_day
        if is_broadcastable(forest.model)
        else _compute_votes_by_hour
    )
    scored_df = vote_fn(panel, forest).select(
        *OBSERVATION_COLUMNS,
        col("n_votes").alias("oob_trees"),
        safe_divide(col("vote_total"), col("n_votes")).alias("oob_prediction"),
        lit(settings.trees).alias("n_trees"),
    )
    return with_stored_r2(scored_df, "oob_prediction")
