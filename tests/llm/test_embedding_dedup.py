"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from branchcast import SettingsError
from branchcast.llm.embedding_dedup import (
    ProjectionSettings,
    find_embedding_components,
    screen_slice,
)
from branchcast.llm.queries import near_duplicate_embeddings, read_table
from tests.llm.support import brute_force_components, table, with_conflicting_columns
from tests.support import to_multiset


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - vectors * (vectors * noise).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(matrix):
    adjacency = units(matrix) @ units(matrix).T >= 0.95
    roots = brute_force_components(range(len(matrix)), adjacency.item)
    return to_multiset(
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in roots.items()
    )


def test_link_counts_are_exact_for_clusters_larger_than_window(spark):
    rng = np.random.default_rng(0)
    specs = [(400, 0.05), (200, 0.17), (60, 0.0), (3, 0.1), (300, 9.0)]
    clusters = [
        units(rng.normal(size=(1, 32))) + rng.normal(0, s / 32**0.5, (n, 32))
        for n, s in specs
    ]
    angles = np.arange(0, 2 * math.pi, 0.1)
    ring = np.pad(np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 30)])
    matrix = rng.permutation(np.concatenate([*clusters, clusters[1][:20], ring]))
    settings = ProjectionSettings(window=16, block=64)
    actual = find_embedding_components(
        make_embeddings(spark, enumerate(matrix.tolist())), settings
    )
    assert to_multiset(actual) == brute_force_duplicates(matrix)


def test_matches_isolated_pairs_only_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = units(rng.normal(size=(4000, 64)))
    noise = rng.normal(size=(4000, 64))
    orthogonal = units(noise - base * (base * noise).sum(axis=1, keepdims=True))
    cosine = np.repeat([[0.950001], [0.949999]], 2000, axis=0)
    matrix = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    actual = find_embedding_components(
        make_embeddings(spark, enumerate(matrix.tolist()))
    )
    matched_rows = actual.filter("n_links > 0").collect()
    assert all(row.component_id == row.vec_id % 4000 < 2000 for row in matched_rows)
    assert len(matched_rows) / 4000 > 0.99


def test_finds_isolated_pairs_in_sparse_cluster(spark):
    rng = np.random.default_rng(4)
    cluster = rotate_vectors(
        rng, np.tile(units(rng.normal(size=(1, 64))), (1200, 1)), 0.88**0.5
    )
    near_duplicates = rotate_vectors(rng, cluster[:300], 0.9501)
    matrix = np.concatenate([cluster, near_duplicates, rng.normal(size=(500, 64))])
    settings = ProjectionSettings(window=4, block=128)
    actual = find_embedding_components(
        make_embeddings(spark, enumerate(matrix.tolist())), settings
    )
    assert to_multiset(actual) == brute_force_duplicates(matrix)


def test_matches_outlier_to_single_neighbour_in_dense_cluster(spark):
    rng = np.random.default_rng(5)
    centre = units(rng.normal(size=(1, 64)))
    orthogonal = rotate_vectors(rng, np.tile(centre, (600, 1)), 0)
    inner, outer = (
        math.cos(angle) * centre + math.sin(angle) * orthogonal for angle in (0.1, 0.4)
    )
    matrix = np.concatenate([inner, outer[:50]])
    settings = ProjectionSettings(window=4, block=128)
    actual = find_embedding_components(
        make_embeddings(spark, enumerate(matrix.tolist())), settings
    )
    assert to_multiset(actual) == brute_force_duplicates(matrix)


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_screen_slice_keeps_only_boundary_rows_and_similar_neighbours(batch_rows):
    settings = ProjectionSettings(window=10)
    sketches = np.random.default_rng(2).integers(0, 2**63, (200, 4))
    limit = settings.sketch_limit()
    for src, dst, bit_flips in [
        (30, 40, limit),
        (60, 71, 0),
        (90, 91, limit + 1),
        (5, 15, 0),
    ]:
        sketches[dst] = sketches[src] ^ [0, (1 << bit_flips) - 1, 0, 0]
    arrow_table = pa.table(
        {"point": 1000 + np.arange(200), "sketch": sketches.tolist()}
    )
    actual = pa.Table.from_batches(
        screen_slice(settings, arrow_table.to_batches(batch_rows))
    ).to_pydict()
    positions = [*range(10), 15, 30, 40, *range(190, 200)]
    assert actual == {
        "point": [1000 + position for position in positions],
        "place": positions,
    }


def test_window_spans_partitions_smaller_than_window_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = np.random.default_rng(3)
    matrix = np.tile(units(rng.normal(size=(100, 32))), (2, 1)) + rng.normal(
        0, 0.035, (200, 32)
    )
    actual = find_embedding_components(
        make_embeddings(session, enumerate(matrix.tolist()))
    )
    assert to_multiset(actual) == brute_force_duplicates(matrix)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
    ]
    rows += [
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
    ]
    assert to_multiset(
        find_embedding_components(make_embeddings(spark, rows))
    ) == to_multiset(
        [(i, 0, i, True) for i in [*range(12), None, 23, 24]]
        + [(i, 3, 20, i == 20) for i in (20, 20, 21, 22)]
    )


def test_empty_input(spark):
    assert find_embedding_components(make_embeddings(spark, [])).collect() == []


def test_pass_count_grows_slowly_with_row_count():
    empty, medium, large = (ProjectionSettings().passes(n) for n in (0, 10**5, 10**9))
    assert 1 == empty < medium < large < 5 * medium
    with pytest.raises(SettingsError):
        ProjectionSettings(window=0)


def test_near_duplicate_embeddings_query_matches_brute_force(spark, sample_dir):
    vectors = read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    expected = brute_force_duplicates(np.array([row.embedding for row in vectors]))
    assert to_multiset(near_duplicate_embeddings(spark, sample_dir)) == expected
