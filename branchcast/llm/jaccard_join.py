"""Exact Jaccard similarity self-join of documents, based on word shingles.

Documents are compared in tiles within a size band. Hashed bitmaps give an upper bound on each
pair's overlap, so only documents with a remaining candidate pair have their full text shuffled to
the tile for exact intersection. Three steps avoid quadratic growth in the number of tiles without
introducing false negatives:

1. Deduplication: of the documents with identical shingle sets, only the lowest id is compared.
2. Prefix filtering: with shingles in a global order, rarest first, two similar sets must share a
   shingle in their prefixes. Such sets get the same blocking key, or *hub*. Each (hub, band) group
   is a *cell*, which is split into tiles.
3. Leader comparison: a cell too large for one tile is first compared, chunk by chunk, with its most
   representative member. Only members still unconnected are then compared with the whole cell.

Edge cases: a null text, or one without words, has an empty set and matches nothing. Texts are never
truncated. Every input row produces an output row; rows with the same ``doc_id`` are one graph node,
and a row with a null id has no matches and no component. Empty input gives an empty result. Only
``doc_id`` and ``text`` are read, so other columns cannot cause name collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, compress, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lead,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from branchcast.errors import SettingsError
from branchcast.llm.batches import (
    TextBatch,
    apply_text_kernel,
    prepare_workers,
    slice_by_bytes,
    sanitize_text,
)
from branchcast.llm.components import connected_components, tile_unresolved_pairs
from branchcast.llm.shingles import (
    bitmap,
    merge_linked_labels,
    has_candidate_match,
    compute_shingle_sets,
)
from branchcast.operators.skew import join_skewed, spread
from branchcast.sources.scratch import materialize

COUNTING_BATCH_BYTES = 4 << 20
COMMON_SHINGLE_MIN_DOCS = 3
ROWS_PER_RESULT_BATCH = 10_000
# Bitmaps are much smaller than texts, so one task can prefilter a cell of this many chunks.
MAX_PREFILTER_CHUNKS = 8
CELL_KEYS = ["hub", "band"]
MEMBER_COLUMNS = ["tile", "doc_id", "settled"]


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and partitioning settings. Only ``words`` and ``percent`` affect the result.

    Attributes:
        words: Words per shingle. Text is split on ASCII whitespace, and A-Z is lowercased.
        percent: Minimum Jaccard similarity for a match, as a percentage.
        tile_documents: Approximate maximum number of documents on one side of a tile.
        tile_shingles: Approximate maximum number of shingles on one side of a tile, unless a
            single text has more.
        max_common: Maximum number of common shingles to order last. Bounds the broadcast size.
    """

    words: int = 5
    percent: int = 80
    tile_documents: int = 256
    tile_shingles: int = 1 << 20
    max_common: int = 1 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.percent <= 100:
            raise SettingsError("percent must be from 1 to 100")
        if (
            min(self.words, self.tile_documents, self.tile_shingles, self.max_common)
            < 1
        ):
            raise SettingsError("words, tile sizes and max_common must be at least 1")

    def smallest_partner(self, size: Column) -> Column:
        """Return the minimum size of a set that can match a set of the given size."""
        return floor((size * self.percent + 99) / 100)

    def bands(self, size: Column) -> Column:
        """Return the power-of-two size bands that can hold matches of equal or smaller size."""
        return sequence(
            *(length(F.bin(n)) for n in (self.smallest_partner(size), size))
        )

    def capacity(self, band: Column) -> Column:
        """Return the document count per tile side for sets of fewer than ``2 ** band`` shingles."""
        docs_within_budget = ceil(self.tile_shingles / F.pow(lit(2), band))
        return least(docs_within_budget, lit(self.tile_documents))


class CommonShingles(NamedTuple):
    """Frequent shingles sorted by hash, with their document counts and hubs."""

    shingles: np.ndarray
    counts: np.ndarray
    hubs: np.ndarray


def _find_repeated_shingles(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shingles that are frequent within a batch, with their count and minimum ``doc_id``."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], COUNTING_BATCH_BYTES):
            sets = compute_shingle_sets(TextBatch(batch["text"][rows]), words)
            shingles = np.concatenate(sets).view(np.int64)
            ordered = np.sort(shingles)
            lag = COMMON_SHINGLE_MIN_DOCS - 1
            repeated = pa.array(ordered[lag:][ordered[lag:] == ordered[:-lag]])
            doc_ids = np.repeat(
                batch["doc_id"][rows].to_numpy(), [len(s) for s in sets]
            )
            postings = pa.table({"shingle": shingles, "doc_id": doc_ids})
            postings = postings.filter(pc.is_in(postings["shingle"], repeated))
            totals = postings.group_by("shingle", use_threads=False).aggregate(
                [("doc_id", "count"), ("doc_id", "min")]
            )
            yield from totals.rename_columns(["shingle", "count", "hub"]).to_batches()


def _find_common_shingles(
    texts: DataFrame, settings: JaccardSettings
) -> CommonShingles:
    """Collect the most frequent shingles in the corpus. They affect blocking, not the result."""
    batch_counts = texts.mapInArrow(
        partial(_find_repeated_shingles, settings.words),
        "shingle long, count long, hub long",
    )
    totals = materialize(
        batch_counts.groupBy("shingle").agg(
            F.sum("count").alias("count"), F.min("hub").alias("hub")
        )
    )
    if (keep_fraction := settings.max_common / max(totals.count(), 1)) < 1:
        (cutoff,) = totals.approxQuantile(
            "count", [1 - keep_fraction], max(keep_fraction / 10, 1e-6)
        )
        totals = totals.filter(col("count") > cutoff).limit(settings.max_common)
    shingles, counts, hubs = (column.to_numpy() for column in totals.toArrow().columns)
    order = np.argsort(shingles.view(np.uint64))
    return CommonShingles(shingles.view(np.uint64)[order], counts[order], hubs[order])


def _summarize_shingle_sets(
    settings: JaccardSettings, common_broadcast: Broadcast, texts: TextBatch
) -> list[list]:
    """Return the size, digest, bitmap, rare-shingle fraction and prefix of each text's set.

    Rare shingles in the prefix are returned as they are, and common ones as their hubs.
    """
    common = common_broadcast.value
    columns = [[] for _ in range(6)]
    for shingles in compute_shingle_sets(texts, settings.words):
        size = len(shingles)
        prefix_len = size - -(-size * settings.percent // 100) + 1
        idx = common.shingles.searchsorted(shingles)
        is_common = idx < len(common.shingles)
        is_common[is_common] = common.shingles[idx[is_common]] == shingles[is_common]
        rare, hubs = shingles[~is_common], idx[:0]
        if len(rare) < prefix_len:
            idx = idx[is_common]
            least_common = idx[
                np.argsort(common.counts[idx], kind="stable")[: prefix_len - len(rare)]
            ]
            hubs = np.unique(common.hubs[least_common])
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        signature = bitmap(shingles, size).tobytes()
        rarity = len(rare) / max(size, 1)
        row = size, digest, signature, rarity, rare[:prefix_len].view(np.int64), hubs
        for column, value in zip(columns, row):
            column.append(value)
    return columns


def _assign_cells(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return (hub, band, doc_id, rarity) rows such that any two matching sets share a cell."""
    size = col("n_shingles")
    size_window = Window.partitionBy("shingle").orderBy(size)
    has_candidate = (
        F.lag(size).over(size_window) >= settings.smallest_partner(size)
    ) | (size >= settings.smallest_partner(lead(size).over(size_window)))
    # Use a rare shingle's minimum doc_id as its hub, so the many shingles that two texts share
    # collapse into one blocking key.
    rare_hubs = (
        sets.select("doc_id", size, "rarity", explode("rare").alias("shingle"))
        .withColumn("has_partner", has_candidate)
        .filter("has_partner")
        .select(
            F.min("doc_id").over(Window.partitionBy("shingle")),
            "doc_id",
            size,
            "rarity",
        )
    )
    common_hubs = sets.select(explode("hubs").alias("hub"), "doc_id", size, "rarity")
    return (
        common_hubs.union(rare_hubs)
        .select("hub", explode(settings.bands(size)).alias("band"), "doc_id", "rarity")
        .distinct()
    )


def _build_leader_tiles(members: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build one tile per cell chunk, replicating the cell's leader (lowest rarity) into each."""
    cells = members.groupBy(*CELL_KEYS).agg(
        count("*").alias("size"),
        F.min(struct("rarity", "doc_id"))["doc_id"].alias("leader"),
    )
    n_chunks = ceil(col("size") / settings.capacity(col("band")))
    is_leader = col("doc_id") == col("leader")
    assigned_chunk = array(pmod(xxhash64("doc_id"), n_chunks))
    chunks = when(is_leader, sequence(lit(0), n_chunks - 1)).otherwise(assigned_chunk)
    return (
        join_skewed(members, materialize(cells.filter(col("size") > 1)), CELL_KEYS)
        .withColumn("chunk", explode(chunks))
        .select(
            xxhash64(*CELL_KEYS, "chunk").alias("tile"),
            "doc_id",
            is_leader.alias("settled"),
            when(n_chunks > 1, struct(*CELL_KEYS)).alias("split_cell"),
            when(n_chunks <= MAX_PREFILTER_CHUNKS, xxhash64(*CELL_KEYS)).alias(
                "screen"
            ),
        )
    )


def _to_record_batches(
    rows: Iterator[tuple], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, ROWS_PER_RESULT_BATCH):
        yield pa.record_batch([list(column) for column in zip(*batch_rows)], names)


def _prefilter_cells(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose bitmap has a candidate match in their cell. Input must be sorted by cell."""

    def iter_candidates() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, cell in groupby(rows, itemgetter(0)):
            _, sizes, signatures, *members = zip(*cell)
            yield from compress(
                zip(*members), has_candidate_match(signatures, np.array(sizes), percent)
            )

    return _to_record_batches(iter_candidates(), MEMBER_COLUMNS)


def _prefilter_members(
    sets: DataFrame, tiles: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the tile members that pass the bitmap prefilter and need a full-text comparison.

    Most dropped members share only a phrase or a passage. Cells too large to prefilter keep all
    their members.
    """
    can_prefilter = isnotnull("screen")
    with_bitmaps = join_skewed(
        sets, tiles.filter(can_prefilter).select("screen", *MEMBER_COLUMNS), ["doc_id"]
    )
    partitioned = spread(
        with_bitmaps.select("screen", "n_shingles", "bitmap", *MEMBER_COLUMNS),
        ["screen"],
    )
    unfiltered = tiles.filter(~can_prefilter).select(*MEMBER_COLUMNS)
    candidates = partitioned.sortWithinPartitions("screen").mapInArrow(
        partial(_prefilter_cells, settings.percent), unfiltered.schema
    )
    return materialize(candidates.union(unfiltered))


def _link_tiles(
    settings: JaccardSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Return each row's minimum connected id in its tile and whether it connects to a settled row.

    Input must be sorted by tile, with ``settled`` rows first.
    """

    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                keys = (batch[name][rows].to_pylist() for name in MEMBER_COLUMNS)
                yield from zip(
                    *keys,
                    compute_shingle_sets(
                        TextBatch(batch["text"][rows]), settings.words
                    ),
                )

    def iter_results() -> Iterator[tuple]:
        for _, tile in groupby(iter_members(), itemgetter(0)):
            tile_ids, doc_ids, settled, sets = zip(*tile)
            labels = np.where(settled, 0, np.arange(len(doc_ids)))
            labels = merge_linked_labels(sets, labels, settings.percent)
            min_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
            np.minimum.at(min_ids, labels, doc_ids)
            is_resolved = (labels == labels[0]) & settled[0]
            yield from zip(
                tile_ids, doc_ids, min_ids[labels].tolist(), is_resolved.tolist()
            )

    return _to_record_batches(iter_results(), ["tile", "doc_id", "other", "settled"])


def _compare(
    texts: DataFrame, tiles: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Compare documents within each tile. Shuffles texts, which are half the size of their sets."""
    with_text = join_skewed(texts, tiles.select(*MEMBER_COLUMNS), ["doc_id"])
    ordered = spread(with_text, ["tile"]).sortWithinPartitions(
        "tile", desc("settled"), "doc_id"
    )
    schema = "tile long, doc_id long, other long, settled boolean"
    return materialize(ordered.mapInArrow(partial(_link_tiles, settings), schema))


def _find_near_duplicate_edges(
    texts: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return enough (doc_id, other) edges to connect all matches among the distinct ``sets``."""
    tiles = materialize(
        _build_leader_tiles(materialize(_assign_cells(sets, settings)), settings)
    )
    edges = _compare(texts, _prefilter_members(sets, tiles, settings), settings)
    split_tiles = tiles.filter(col("settled") & isnotnull("split_cell"))
    member_status = materialize(
        edges.join(split_tiles.select("tile", "split_cell.*"), "tile")
        .groupBy(*CELL_KEYS, "doc_id")
        .agg(bool_or("settled").alias("settled"))
    )
    if member_status.filter(~col("settled")).count():
        unresolved = tile_unresolved_pairs(
            member_status, CELL_KEYS, "doc_id", settings.capacity(col("band"))
        )
        unresolved = unresolved.withColumn("tile", xxhash64(*CELL_KEYS, "low", "high"))
        edges = edges.union(_compare(texts, materialize(unresolved), settings))
    return edges.select("doc_id", "other")


def find_jaccard_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns (doc_id, n_shingles, component_id), where ``component_id`` is the minimum ``doc_id`` in
    the component.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    texts = rows.filter(isnotnull("doc_id"))
    common_broadcast = spark.sparkContext.broadcast(
        _find_common_shingles(texts, settings)
    )
    schema = "n_shingles long, digest binary, bitmap binary, rarity float, "
    schema += "rare array<long>, hubs array<long>"
    summary_col = apply_text_kernel(
        partial(_summarize_shingle_sets, settings, common_broadcast), schema, "text"
    ).alias("set")
    summaries = materialize(
        rows.select("doc_id", summary_col).select("doc_id", "set.*")
    )
    common_broadcast.unpersist()

    sets = summaries.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    digest_groups = sets.groupBy("digest").agg(
        F.min("doc_id").alias("other"), count("*").alias("n")
    )
    sets = join_skewed(
        sets, materialize(digest_groups.filter("n > 1").drop("n")), ["digest"], "left"
    )
    is_canonical = isnull("other") | (col("other") == col("doc_id"))
    duplicate_edges = sets.filter(~is_canonical).select("doc_id", "other")
    edges = _find_near_duplicate_edges(
        texts, sets.filter(is_canonical), settings
    ).union(duplicate_edges)
    components = connected_components(
        edges.filter("doc_id != other").toDF("node", "other")
    )
    return join_skewed(
        summaries.select("doc_id", "n_shingles"),
        components.withColumnRenamed("node", "doc_id"),
        ["doc_id"],
        "left",
    ).withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Retained rows are deduplicated on (doc_id, text). Rows with a null id are always kept.
    """
    components = find_jaccard_components(docs, settings).filter(isnotnull("doc_id"))
    is_canonical = F.min("component_id") == col("doc_id")
    doc_status = components.groupBy("doc_id").agg(
        is_canonical.alias("stays"), count("*").alias("n")
    )
    duplicates = materialize(doc_status.filter(~col("stays") | (col("n") > 1)))
    deduplicated = join_skewed(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.count():
        repeated_rows = join_skewed(docs, repeated_ids, ["doc_id"], "left_semi")
        deduplicated = deduplicated.union(
            repeated_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema)
