"""Distributed connected components, and tiling of pairwise comparisons to find missing edges."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    when,
    xxhash64,
)

from branchcast.llm.batches import prepare_workers
from branchcast.operators.skew import join_skewed
from branchcast.sources.scratch import materialize

EDGE_SCHEMA = "node long, other long"
ARROW_BATCHES_PER_UNION = 100


def compute_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return a spanning forest that links each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "other": nodes[root[is_child]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, ARROW_BATCHES_PER_UNION):
        edges = pa.Table.from_batches(batch_group)
        yield from compute_spanning_edges(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        ).to_batches()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component_id) for every non-root node in ``edges``.

    A component's root is its smallest node, which also serves as the component ID.

    ``edges`` must have non-null ``node`` and ``other`` columns. Each iteration contracts edges
    within partitions, reconnects each node's neighbours to the smallest of them, and applies one
    round of pointer jumping. Long chains shrink geometrically, and no task needs to hold an
    entire component.
    """
    prepare_workers(edges.sparkSession)
    while True:
        edges = materialize(
            edges.hint("rebalance", "other").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        parents = materialize(
            edges.groupBy("node").agg(
                F.min("other").alias("parent"), F.max("other").alias("last")
            )
        )
        grandparents = parents.select(
            col("node").alias("parent"), col("parent").alias("above")
        )
        conflicting_parents = parents.filter(col("parent") != col("last")).select(
            "parent"
        )
        non_root_parents = (
            parents.select("parent")
            .distinct()
            .join(grandparents, "parent", "left_semi")
        )
        if conflicting_parents.union(non_root_parents).count() == 0:
            return parents.select("node", col("parent").alias("component_id"))
        rewired_edges = join_skewed(edges, parents.drop("last"), ["node"]).select(
            coalesce(nullif("other", "parent"), "node").alias("node"), "parent"
        )
        edges = join_skewed(rewired_edges, grandparents, ["parent"], "left").select(
            "node", coalesce("above", "parent").alias("other")
        )


def tile_unresolved_pairs(
    members: DataFrame, group_cols: Sequence[str], key_col: str, chunk_size: Column
) -> DataFrame:
    """Split groups into bounded-size tiles that cover each unresolved pair exactly once.

    Pairs in which both members are ``settled`` need no comparison. Each group is hash-partitioned
    on ``key_col`` into open (unsettled) and settled chunks of about ``chunk_size`` members, and
    each open chunk forms a tile with itself and with every other chunk. The cost is therefore
    linear in the group size when only a few members are unsettled.

    Returns:
        One row per member and tile, with the member's ``chunk`` and the tile's chunk pair
        (``low``, ``high``).
    """
    chunk_counts = members.groupBy(*group_cols).agg(
        ceil(count_if(~col("settled")) / chunk_size).alias("open_chunks"),
        ceil(count_if("settled") / chunk_size).alias("settled_chunks"),
    )
    n_open = col("open_chunks")
    n_settled = col("settled_chunks")
    key_hash = xxhash64(key_col)
    chunk = when(col("settled"), n_open + pmod(key_hash, n_settled)).otherwise(
        pmod(key_hash, n_open)
    )
    n_partners = when(col("settled"), n_open).otherwise(n_open + n_settled)
    return (
        join_skewed(members, materialize(chunk_counts.filter(n_open > 0)), group_cols)
        .withColumns(
            {"chunk": chunk, "partner": explode(sequence(lit(0), n_partners - 1))}
        )
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
        .drop("partner", "open_chunks", "settled_chunks")
    )
