"""Near-duplicate detection for embeddings using random-projection LSH and sorted windows.

Each pass hashes vectors to the sign bits of random projections and sorts by the hash, which places
similar vectors close together (Charikar, 2002). Each vector is compared with a bounded window of
following rows, and verified pairs from all passes are merged into connected components. The passes
shuffle 32-byte sketches of additional sign bits; full vectors are joined in only for windows that
contain a similar sketch.

The number of passes is chosen so that a matching pair shares a hash prefix in at least one pass
with the target recall. Rows with the same prefix form a bucket (the ``run`` column). In dense
regions a bucket can exceed the window size and is then compared exhaustively in tiles, so the
recall holds for any distribution of vectors.

A window cannot cover all neighbours of a vector in a large group, so links are then counted exactly
within each component. Core members, those within half the threshold angle of the centroid, all
match each other by the triangle inequality. Only non-core members are compared with the rest, in
tiles.

Edge cases: a vector matches nothing if it is null, empty or zero, contains a null or non-finite
value, or has a null ``vec_id``. Rows without an ID have no component and are kept. Vectors of
different dimensions never match. Every input row produces an output row, and duplicate rows match
each other. Empty input produces empty output. Only ``vec_id`` and ``embedding`` are read, so other
columns cannot cause name collisions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from branchcast.errors import SettingsError
from branchcast.functions.numbers import constant_array, zero_if_null
from branchcast.llm.batches import list_array, sizes_to_offsets, prepare_workers
from branchcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    tile_unresolved_pairs,
    compute_spanning_edges,
)
from branchcast.llm.spans import let
from branchcast.operators.skew import join_skewed, spread, materialize_and_join
from branchcast.sources.scratch import materialize

WORD_BITS = 63
SKETCH_WORDS = 4
# False-negative rate of the sketch prefilter for a pair exactly at the similarity threshold.
SKETCH_MISS_PROBABILITY = 1e-6
# Prevents floating-point error from classifying a vector on the core boundary as a core member.
CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class ProjectionSettings:
    """Similarity threshold and LSH search parameters.

    Attributes:
        min_cosine: Minimum cosine similarity for a match, computed in double precision.
        window: Number of following rows that each vector is compared with per pass.
        recall: Target probability of finding an isolated pair exactly at ``min_cosine``.
        block: Number of vectors that a task compares at once.
        seed: Random seed for the projections.
    """

    min_cosine: float = 0.95
    window: int = 256
    recall: float = 0.999
    block: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise SettingsError("min_cosine and recall must lie between 0 and 1")
        if not 1 <= self.window <= self.block:
            raise SettingsError("window must be at least 1 and at most block")

    def run_bits(self, n_vectors: int) -> int:
        """Return the hash prefix length that limits the average bucket to half a window."""
        return math.ceil(math.log2(max(n_vectors / self.window, 1))) + 1

    def passes(self, n_vectors: int) -> int:
        """Return the pass count for a pair at ``min_cosine`` to collide with probability ``recall``."""
        if n_vectors <= self.window:
            return 1
        bit_match_prob = 1 - math.acos(self.min_cosine) / math.pi
        collision_prob = bit_match_prob ** self.run_bits(n_vectors)
        return math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob))

    def sketch_limit(self) -> int:
        """Return the maximum Hamming distance between the sketches of a candidate pair.

        A matching pair exceeds it with probability at most ``SKETCH_MISS_PROBABILITY``.
        """
        bits = SKETCH_WORDS * WORD_BITS
        flip_prob = math.acos(self.min_cosine) / math.pi
        pmf = (
            math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
            for n in range(bits)
        )
        return sum(cdf < 1 - SKETCH_MISS_PROBABILITY for cdf in accumulate(pmf))


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalized rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=2)
def _generate_hyperplanes(dimensions: int, n_words: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((n_words, dimensions, WORD_BITS))


def _pack_projection_signs(vector_col: str, n_words: int, seed: int) -> Column:
    """Pack the signs of a vector's random projections into integers of ``WORD_BITS`` bits each."""

    def pack_signs(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        packed = np.empty((len(vectors), n_words), np.int64)
        bit_values = 1 << np.arange(WORD_BITS)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            unit_vectors = _normalize_rows(vectors.take(rows))
            for word_index, planes in enumerate(
                _generate_hyperplanes(length, n_words, seed)
            ):
                packed[rows, word_index] = (unit_vectors @ planes > 0) @ bit_values
        return list_array(packed.ravel(), n_words * np.arange(len(vectors) + 1))

    return arrow_udf(pack_signs, "array<long>")(vector_col)


def _build_pass_keys(points: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Return (key, sketch, point, run) for each point and pass.

    ``run`` is the bucket ID, made up of the pass number and the leading sign bits of the key.
    """
    n_points = points.count()
    n_passes = settings.passes(n_points)
    packed_signs = _pack_projection_signs(
        "embedding", SKETCH_WORDS + n_passes, settings.seed
    )
    signs_per_pass = posexplode(F.slice("words", SKETCH_WORDS + 1, n_passes)).alias(
        "pass", "signs"
    )
    # Spark sorts fastest on a single leading integer, so store the pass in the key's high bits.
    pass_bits = n_passes.bit_length()
    pass_prefix = shiftleft(col("pass").cast("long"), WORD_BITS - pass_bits)
    return (
        materialize(points.select("point", packed_signs.alias("words")))
        .select(
            "point", F.slice("words", 1, SKETCH_WORDS).alias("sketch"), signs_per_pass
        )
        .select(
            (pass_prefix + shiftright("signs", pass_bits)).alias("key"),
            "sketch",
            "point",
        )
        .withColumn(
            "run",
            shiftright("key", WORD_BITS - pass_bits - settings.run_bits(n_points)),
        )
    )


def _sort_sketches(keys: DataFrame) -> DataFrame:
    """Return (point, sketch), range-partitioned and sorted by pass and then by hash."""
    sort_cols = ["key", "sketch", "point"]
    sorted_keys = (
        keys.select(*sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return sorted_keys.select("point", "sketch")


def screen_slice(
    settings: ProjectionSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (point, place) for rows of a sorted partition with a similar sketch within a window.

    Rows in the first and last windows are always kept, as they may match rows in other partitions.
    """
    window = settings.window
    max_distance = settings.sketch_limit()
    offset = 0
    points = np.empty(0, np.int64)
    is_candidate = np.empty(0, bool)
    sketches = np.empty((SKETCH_WORDS, 0), np.uint64)
    for batch in batches:
        batch_sketches = (
            batch["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, SKETCH_WORDS)
        )
        sketches = np.ascontiguousarray(np.hstack([sketches, batch_sketches.T]))
        points = np.append(points, batch["point"].to_numpy())
        is_candidate = np.append(
            is_candidate, offset + np.arange(len(is_candidate), len(points)) < window
        )
        for lag in range(1, min(window + 1, len(points))):
            differing_bits = np.bitwise_count(sketches[:, lag:] ^ sketches[:, :-lag])
            is_similar = differing_bits.sum(axis=0, dtype=np.uint16) <= max_distance
            is_candidate[lag:] |= is_similar
            is_candidate[:-lag] |= is_similar
        n_finished = max(len(points) - window, 0)
        if len(indices := np.flatnonzero(is_candidate[:n_finished])):
            yield pa.record_batch({"point": points[indices], "place": offset + indices})
        points = points[n_finished:]
        is_candidate = is_candidate[n_finished:]
        sketches = sketches[:, n_finished:]
        offset += n_finished
    if len(points):
        yield pa.record_batch(
            {"point": points, "place": offset + np.arange(len(points))}
        )


def _find_candidates(keys: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Return (point, rank) for rows that pass the sketch prefilter; rank is global across passes."""
    candidates = materialize(
        _sort_sketches(keys)
        .mapInArrow(partial(screen_slice, settings), "point long, place long")
        .withColumn("slice", spark_partition_id())
    )
    sizes = dict(candidates.groupBy("slice").agg(F.max("place") + 1).collect())
    offsets = sizes_to_offsets(
        [sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))]
    )
    rank = constant_array(offsets.tolist(), "long")[col("slice")] + col("place")
    return candidates.select("point", rank.alias("rank"))


def _find_window_edges(
    points: DataFrame, keys: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Return spanning edges for the pairs in each window that meet the cosine threshold."""

    def compare_block(block: pa.Table) -> pa.Table:
        unit_vectors = _normalize_rows(block["embedding"])
        ids = block["point"].to_numpy()
        ranks = block["rank"].to_numpy()
        in_window = (ranks > ranks[:, None]) & (
            ranks <= ranks[:, None] + settings.window
        )
        left, right = np.nonzero(
            in_window & (unit_vectors @ unit_vectors.T >= settings.min_cosine)
        )
        return compute_spanning_edges(ids[left], ids[right])

    # Replicate each block's first rows into the previous block, whose windows extend over them.
    rank = col("rank")
    first_block = floor(greatest(rank - settings.window, lit(0)) / settings.block)
    blocks = explode(sequence(first_block, floor(rank / settings.block)))
    block_vectors = (
        _find_candidates(keys, settings)
        .join(points.select("point", "embedding"), "point")
        .withColumns({"length": size("embedding"), "block": blocks})
    )
    block_key = ["length", "block"]
    return (
        spread(block_vectors, block_key)
        .groupBy(*block_key)
        .applyInArrow(compare_block, EDGE_SCHEMA)
    )


def _find_oversized_bucket_members(
    keys: DataFrame, assignments: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Return (run, point, group, settled) for buckets too large for one window.

    Members of a bucket's largest group are marked ``settled`` because they are already connected.
    """
    oversized_buckets = (
        keys.groupBy("run").count().filter(col("count") > settings.window + 1)
    )
    members = materialize(
        materialize_and_join(
            keys.select("run", "point"),
            oversized_buckets.select("run"),
            ["run"],
            "left_semi",
        )
        .join(assignments, "point", "left")
        .withColumn("group", coalesce("group", "point"))
    )
    sizes = members.groupBy("run", "group").count()
    largest_groups = sizes.groupBy("run").agg(
        F.max(struct("count", "group"))["group"].alias("largest")
    )
    is_settled = (col("group") == col("largest")).alias("settled")
    return materialize_and_join(members, largest_groups, ["run"]).select(
        "run", "point", "group", is_settled
    )


def _find_bucket_edges(
    points: DataFrame, members: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Return spanning edges between groups that have a matching pair in an oversized bucket."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        unit_vectors = _normalize_rows(tile["embedding"])
        groups = tile["group"].to_numpy()
        chunk, low, high = (tile[name].to_numpy() for name in ("chunk", "low", "high"))
        left, right = chunk == low, chunk == high
        is_match = unit_vectors[left] @ unit_vectors[right].T >= settings.min_cosine
        left_indices, right_indices = np.nonzero(
            is_match & (groups[left, None] != groups[right])
        )
        return compute_spanning_edges(
            groups[left][left_indices], groups[right][right_indices]
        )

    tile_vectors = (
        tile_unresolved_pairs(members, ["run"], "point", lit(settings.block))
        .join(points.select("point", "embedding"), "point")
        .select("run", "low", "high", "chunk", "group", "embedding")
        .withColumn("length", size("embedding"))
    )
    tile_key = ["length", "run", "low", "high"]
    return (
        spread(tile_vectors, tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare_tile, EDGE_SCHEMA)
    )


def _assign_groups(points: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Return (point, group) for every matched point except each group's root (smallest point)."""
    keys = _build_pass_keys(points, settings)
    assignments = connected_components(_find_window_edges(points, keys, settings)).toDF(
        "point", "group"
    )
    missed_edges = materialize(
        _find_bucket_edges(
            points,
            _find_oversized_bucket_members(keys, assignments, settings),
            settings,
        )
    )
    if missed_edges.count():
        return connected_components(missed_edges.union(assignments)).toDF(
            "point", "group"
        )
    return assignments


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _normalize_vector(vector: Column) -> Column:
    """L2-normalize a vector without overflow. A zero vector yields an array of nulls."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: transform(values, lambda x: try_divide(x, denominator)),
        )

    vector = vector.cast("array<double>")
    scaled = divide_elements(vector, greatest(array_max(vector), -array_min(vector)))
    return let(
        scaled, lambda values: divide_elements(values, sqrt(_dot(values, values)))
    )


def _mark_core_members(members: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Set ``settled`` for members close enough to their group's centroid to all match each other."""
    coordinates = members.select(
        "group", posexplode(_normalize_vector(col("embedding"))).alias("axis", "x")
    )
    axis_sums = coordinates.groupBy("group", "axis").agg(F.sum("x").alias("x"))
    centroid = _normalize_vector(
        sort_array(collect_list(struct("axis", "x")))["x"]
    ).alias("centre")
    cosine = _dot(_normalize_vector(col("embedding")), col("centre"))
    half_angle_cosine = math.sqrt((1 + settings.min_cosine) / 2)
    return (
        join_skewed(
            members, materialize(axis_sums.groupBy("group").agg(centroid)), ["group"]
        )
        .withColumn("settled", zero_if_null(cosine) >= half_angle_cosine + CORE_MARGIN)
        .drop("centre")
    )


def _count_non_core_links(
    members: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Return (point, rim_links): each point's matching row count, excluding core-to-core pairs."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        unit_vectors = _normalize_rows(tile["embedding"])
        copies = tile["copies"].to_numpy()
        chunk, low, high = (tile[name].to_numpy() for name in ("chunk", "low", "high"))
        left, right = chunk == low, chunk == high
        is_match = unit_vectors[left] @ unit_vectors[right].T >= settings.min_cosine
        is_match = np.triu(is_match, 1) if low[0] == high[0] else is_match
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] += is_match @ copies[right]
        link_counts[right] += copies[left] @ is_match
        return pa.table({"point": tile["point"], "links": link_counts}).filter(
            link_counts > 0
        )

    tile_key = ["group", "low", "high"]
    tiles = spread(
        tile_unresolved_pairs(members, ["group"], "point", lit(settings.block)),
        tile_key,
    )
    partial_counts = tiles.groupBy(*tile_key).applyInArrow(
        count_tile_links, "point long, links long"
    )
    return partial_counts.groupBy("point").agg(F.sum("links").alias("rim_links"))


def _find_linked_points(points: DataFrame, settings: ProjectionSettings) -> DataFrame:
    """Return (digest, n_links, component_id) for each distinct vector that matches another."""
    assignments = _assign_groups(points, settings)
    roots = assignments.select(col("group").alias("point"), "group").distinct()
    members = materialize(points.join(assignments.union(roots), "point"))
    members = materialize(_mark_core_members(members, settings))
    group_stats = members.groupBy("group").agg(
        F.min("vec_id").alias("component_id"),
        F.sum(when(col("settled"), col("copies"))).alias("core_rows"),
    )
    guaranteed_links = (
        when(col("settled"), col("core_rows")).otherwise(col("copies")) - 1
    )
    return (
        join_skewed(members.drop("embedding"), materialize(group_stats), ["group"])
        .join(_count_non_core_links(members, settings), "point", "left")
        .select(
            "digest",
            (guaranteed_links + zero_if_null("rim_links")).alias("n_links"),
            "component_id",
        )
    )


def find_embedding_components(
    embeddings: DataFrame, settings: ProjectionSettings = ProjectionSettings()
) -> DataFrame:
    """Cluster near-duplicate embeddings and return (vec_id, n_links, component_id, kept) per row.

    ``n_links`` is the number of other rows that match directly, ``component_id`` is the smallest
    ``vec_id`` in the connected component, and ``kept`` is true for the row with that ID.
    """
    prepare_workers(embeddings.sparkSession)
    vector = col("embedding")
    is_valid = (
        isnotnull("vec_id")
        & forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        & exists(vector, lambda x: x != 0)
    )
    digest = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    hashed_rows = embeddings.select(
        col("vec_id").cast("long"), vector, when(is_valid, digest).alias("digest")
    )
    points = materialize(
        hashed_rows.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            any_value(vector).alias("embedding"),
        )
        .withColumn("point", monotonically_increasing_id())
    )
    exact_duplicates = points.filter(col("copies") > 1).select(
        "digest", col("copies") - 1, "vec_id"
    )
    matches = (
        _find_linked_points(points, settings).union(exact_duplicates).groupBy("digest")
    )
    matches = matches.agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return join_skewed(
        hashed_rows.drop("embedding"), materialize(matches), ["digest"], "left"
    ).select(
        "vec_id",
        zero_if_null("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
