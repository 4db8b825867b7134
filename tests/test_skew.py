"""Tests for the skew-handling operators, forcing code paths normally used only for large data."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from branchcast.operators import skew
from branchcast.operators.skew import (
    join_skewed,
    cross_join_distinct_with_count,
    running_total,
    materialize_and_join,
)
from branchcast.plans import demand, forecast, orders
from tests.support import to_multiset, count_spark_jobs, get_physical_plan


@pytest.fixture
def limits(monkeypatch):
    """Return a function that overrides the size thresholds at which operators switch strategy."""

    def set_thresholds(**thresholds):
        for name, value in thresholds.items():
            monkeypatch.setattr(skew, name, value)

    return set_thresholds


@pytest.fixture
def only_hot_keys_fit(limits):
    limits(MAX_BROADCAST_BYTES=500, HOT_KEY_ROWS=200)


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def rows(cluster_like):
    """Return a skewed DataFrame in which 50% of rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 97 END"
    return cluster_like.range(4000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture(scope="module")
def side(cluster_like):
    return cluster_like.range(61).selectExpr(
        "nullif(id, 60) % 50 AS key", "string(id) AS label"
    )


def largest_partition_share(df):
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(rows, side, only_hot_keys_fit, how):
    joined_df = join_skewed(rows, side, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(rows.join(side, "key", how))
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(joined_df)


def test_distributes_hot_key_across_partitions(rows, side, only_hot_keys_fit):
    assert largest_partition_share(rows.join(side, "key", "left")) > 0.5
    joined_df = join_skewed(rows, side, ["key"], "left")
    assert largest_partition_share(joined_df) < 0.2


def test_distributes_duplicate_rows_across_partitions(rows, side, only_hot_keys_fit):
    joined_df = join_skewed(rows.select("key"), side, ["key"], "left")
    assert largest_partition_share(joined_df) < 0.2


def test_skips_broadcast_above_size_threshold(rows, side, limits):
    limits(MAX_BROADCAST_BYTES=0, HOT_KEY_ROWS=200)
    joined_df = join_skewed(rows, side, ["key"])
    assert to_multiset(joined_df) == to_multiset(rows.join(side, "key"))
    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salts_join_key_skewed_on_both_sides(cluster_like, only_hot_keys_fit, how):
    left_df = cluster_like.range(1600, numPartitions=16).selectExpr(
        "IF(id % 10 = 0, nullif(id, 10), 0) AS key", "'clash' AS salt"
    )
    right_df = cluster_like.range(50).selectExpr(
        "IF(id < 40, 0, id) AS key", "id AS label"
    )
    joined_df = join_skewed(left_df, right_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", how))
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.5


def test_broadcasts_right_side_when_measured_size_is_small(rows, side):
    assert "BroadcastHashJoin" in get_physical_plan(join_skewed(rows, side, ["key"]))


@pytest.mark.parametrize("spare_bytes", [0, -1])
def test_broadcasts_materialized_side_only_within_threshold(
    rows, side, limits, spare_bytes
):
    limits(MAX_BROADCAST_BYTES=skew._measure_bytes(side) + spare_bytes)
    joined_df = materialize_and_join(rows, side, ["key"])
    assert to_multiset(joined_df) == to_multiset(rows.join(side, "key"))
    assert ("Broadcast" in get_physical_plan(joined_df)) == (spare_bytes == 0)


def test_materialized_side_is_written_and_measured_in_one_job(spark, rows, side):
    assert (
        count_spark_jobs(spark, lambda: materialize_and_join(rows, side, ["key"])) == 1
    )


def test_materialize_and_join_handles_empty_right_side(rows, side):
    for empty_df in (side.limit(0), side.filter("key < 0").distinct()):
        assert materialize_and_join(rows, empty_df, ["key"], "left").count() == 4000


@pytest.mark.parametrize("max_inline", [2, 3])
def test_cross_join_returns_all_pairs_with_or_without_inlining(
    cluster_like, limits, max_inline
):
    limits(MAX_INLINE_VALUES=max_inline)
    values_df = cluster_like.range(9).selectExpr("id % 3 AS value")
    joined_df, n_values = cross_join_distinct_with_count(
        cluster_like.range(20), values_df
    )
    assert n_values == 3
    assert to_multiset(joined_df) == to_multiset(
        [(row_id, value) for row_id in range(20) for value in range(3)]
    )
    assert ("Join" in get_physical_plan(joined_df)) == (max_inline < 3)


def test_running_total_accumulates_across_partitions(rows):
    non_null_df = rows.dropna()
    result_df = running_total(non_null_df, ["key"], [desc("id")], col("id"), "total")
    ids_by_key = {}
    for row_id, key in sorted(non_null_df.collect(), reverse=True):
        ids_by_key.setdefault(key, []).append(row_id)
    expected = [
        pair for ids in ids_by_key.values() for pair in zip(ids, accumulate(ids))
    ]
    assert to_multiset(result_df.select("id", "total")) == to_multiset(expected)


def test_running_total_without_grouping_keys(rows):
    numbered_df = running_total(rows, [], ["id"], lit(1), "position")
    assert all(row.position == row.id + 1 for row in numbered_df.collect())
