"""Tests for connected components and candidate pair tiling."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit

from branchcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    tile_unresolved_pairs,
)
from tests.llm.support import table


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that no single task sees a whole component."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_finds_chain_and_star_components_across_partitions(spark, many_partitions):
    chain = random.Random(1).sample(range(-100, 200), 300)
    edges = [
        *pairwise(chain),
        *((1999, leaf) for leaf in range(1000, 1999)),
        (5000, 5000),
    ]
    actual = dict(connected_components(table(spark, edges * 2, EDGE_SCHEMA)).collect())
    assert actual == dict.fromkeys(range(-99, 200), -100) | dict.fromkeys(
        range(1001, 2000), 1000
    )


def test_empty_input(spark):
    assert connected_components(table(spark, [], EDGE_SCHEMA)).collect() == []


def test_each_unresolved_pair_appears_in_exactly_one_bounded_tile(spark):
    rows = [(1, key, key >= 25) for key in range(200)] + [
        (2, key, True) for key in range(50)
    ]
    members_df = table(spark, rows, "family int, key long, settled boolean")
    tiles = defaultdict(list)
    for row in tile_unresolved_pairs(members_df, ["family"], "key", lit(10)).collect():
        tiles[row.family, row.low, row.high].append((row.key, row.chunk))
    pair_counts = Counter(
        (a, b)
        for (_, low, high), tile in tiles.items()
        for (a, chunk_a), (b, chunk_b) in combinations(sorted(tile), 2)
        if {chunk_a, chunk_b} == {low, high}
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(200), 2) if a < 25
    )
    assert max(map(len, tiles.values())) < 45
