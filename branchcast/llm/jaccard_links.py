"""Count each document's links (direct matches) in the Jaccard join without enumerating the pairs.

The join skips pairs that are already connected, so links are counted afterwards, within each
component and once per distinct shingle set. By the triangle inequality, sets within half the
maximum Jaccard distance of their component's centre all match each other, so a single sum counts
them. Only the remaining sets are compared pairwise with the rest, in size-banded tiles. A tight
cluster takes linear work; a loose one takes quadratic work, distributed over tiles of bounded size.

Edge cases: as in ``jaccard_join``. A row with no words or a null id has no links, and duplicate
rows match each other. Empty input gives an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from branchcast.functions.numbers import zero_if_null
from branchcast.llm.batches import TextBatch, apply_text_kernel
from branchcast.llm.components import tile_unresolved_pairs
from branchcast.llm.jaccard_join import JaccardSettings, find_jaccard_components
from branchcast.llm.shingles import find_similar_pairs, compute_shingle_sets
from branchcast.operators.skew import join_skewed, spread, materialize_and_join
from branchcast.sources.scratch import materialize

COMPONENT_KEYS = ["component_id"]
CELL_KEYS = [*COMPONENT_KEYS, "band"]
TILE_KEYS = [*CELL_KEYS, "low", "high"]


def _compute_shingles(words: int, texts: TextBatch) -> list[list[np.ndarray]]:
    return [
        [shingles.view(np.int64) for shingles in compute_shingle_sets(texts, words)]
    ]


def _deduplicate_sets(members: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return one row per distinct shingle set, with its row count in ``copies``.

    Sets near their component's centre are flagged ``settled`` and all match each other. The centre
    is the set with the most copies, with ties broken by minimum ``doc_id``. Sets and centres are
    selected by ``row`` id to avoid shuffling shingle arrays in the aggregations.
    """
    digest_groups = materialize(
        members.filter(col("n_shingles") > 0)
        .groupBy(*COMPONENT_KEYS, "digest")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("id"),
            F.min("row").alias("row"),
        )
    )
    sets = join_skewed(members, digest_groups.select("row", "copies"), ["row"]).drop(
        "row"
    )
    centre_row = F.min(struct(-col("copies"), "id", "digest", "row"))["row"].alias(
        "row"
    )
    centres = materialize_and_join(
        members,
        digest_groups.groupBy(*COMPONENT_KEYS).agg(centre_row).select("row"),
        ["row"],
    )
    intersection_size = size(array_intersect("shingles", "centre")).cast("long")
    union_size = col("n_shingles") + size("centre") - intersection_size
    is_near_centre = 200 * intersection_size >= (100 + settings.percent) * union_size
    centres = centres.select(*COMPONENT_KEYS, col("shingles").alias("centre"))
    return (
        materialize_and_join(sets, centres, COMPONENT_KEYS)
        .withColumn("settled", is_near_centre)
        .drop("centre")
    )


def _count_tile_links(percent: int, tile: pa.Table) -> pa.Table:
    """Return (digest, links) counts for one tile.

    A pair can appear in two bands, so it is counted only in the band of its smaller set.
    """
    chunk, low, high, band, sizes, copies = (
        tile[name].to_numpy()
        for name in ("chunk", "low", "high", "band", "n_shingles", "copies")
    )
    in_band = sizes < 1 << int(band[0])
    pair_mask = np.outer(chunk == low, chunk == high) & (in_band | in_band[:, None])
    sets = [shingles.values.to_numpy().view(np.uint64) for shingles in tile["shingles"]]
    adjacency = find_similar_pairs(
        sets, np.triu(pair_mask, 1) if low[0] == high[0] else pair_mask, percent
    )
    link_counts = adjacency @ copies + copies @ adjacency
    return pa.table({"digest": tile["digest"], "links": link_counts}).filter(
        link_counts > 0
    )


def _count_set_links(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return (digest, n_links): the number of other rows that match a row with each set."""
    core_sizes = (
        sets.filter("settled")
        .groupBy(*COMPONENT_KEYS)
        .agg(F.sum("copies").alias("core_rows"))
    )
    n_known_links = when(col("settled"), col("core_rows")).otherwise(col("copies")) - 1
    known_counts = materialize_and_join(sets, core_sizes, COMPONENT_KEYS).select(
        "digest", n_known_links.alias("links")
    )
    banded = sets.withColumn("band", explode(settings.bands(col("n_shingles"))))
    tiles = spread(
        tile_unresolved_pairs(
            banded, CELL_KEYS, "digest", settings.capacity(col("band"))
        ),
        TILE_KEYS,
    )
    tile_counts = tiles.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: _count_tile_links(settings.percent, tile),
        "digest string, links long",
    )
    return (
        known_counts.union(tile_counts)
        .groupBy("digest")
        .agg(F.sum("links").alias("n_links"))
    )


def count_links(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``find_jaccard_components`` output plus ``n_links``, the exact direct match count."""
    components = materialize(find_jaccard_components(docs, settings))
    clusters = materialize(
        components.groupBy(*COMPONENT_KEYS).count().filter("count > 1").drop("count")
    )
    clustered_ids = join_skewed(
        components, clusters, COMPONENT_KEYS, "left_semi"
    ).select("doc_id", *COMPONENT_KEYS)
    texts = docs.select(col("doc_id").cast("long"), "text")
    shingles = apply_text_kernel(
        partial(_compute_shingles, settings.words), "value array<long>", "text"
    )["value"]
    digest = concat_ws(":", xxhash64("shingles"), xxhash64(lit(1), "shingles"))
    members = materialize(
        materialize_and_join(texts, clustered_ids.distinct(), ["doc_id"])
        .select("doc_id", *COMPONENT_KEYS, shingles.alias("shingles"))
        .withColumns({"n_shingles": size("shingles").cast("long"), "digest": digest})
        .withColumn("row", monotonically_increasing_id())
    )
    link_counts = _count_set_links(
        materialize(_deduplicate_sets(members, settings)), settings
    )
    with_counts = materialize_and_join(
        members.drop("shingles"), link_counts, ["digest"], "left"
    )
    singletons = join_skewed(components, clusters, COMPONENT_KEYS, "left_anti").select(
        *components.columns, lit(0)
    )
    return with_counts.select(
        *components.columns, zero_if_null("n_links").alias("n_links")
    ).union(singletons)
