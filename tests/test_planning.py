"""Test reports that avoid self-joining or collecting a city's branches against naive versions."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from branchcast.analytics.new_branches import match_peers_by_city
from branchcast.plans import demand, demand_sql
from branchcast.schemas import BIGINT, INT, TEXT, schema_of
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_order,
    write_input_tables,
)

MEMBERS_SCHEMA = schema_of(
    branch_id=BIGINT, city=TEXT, service_type_id=INT, recent_orders=BIGINT
)
TOTALS_SCHEMA = schema_of(
    city=TEXT, service_type_id=INT, week_index=INT, city_total=BIGINT
)


def allocate_by_largest_remainder(total, weights):
    weights = weights if any(weights) else [1] * len(weights)
    quotas = [Fraction(total * weight, sum(weights)) for weight in weights]
    allocations = [int(quota) for quota in quotas]
    by_remainder = sorted(
        range(len(weights)), key=lambda i: (allocations[i] - quotas[i], i)
    )
    for i in by_remainder[: total - sum(allocations)]:
        allocations[i] += 1
    return allocations


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write input tables for branches with random active periods and up to five shared cities each."""
    rng = random.Random(5)
    orders, lookup = [], []
    for branch in range(120):
        lookup += [(branch, rng.choice("AAABBCDEFG")) for _ in range(rng.randrange(6))]
        opened_ts = datetime(2020, 9, 21) + timedelta(rng.randrange(130))
        for _ in range(rng.randrange(1, 40)):
            ready_ts = opened_ts + timedelta(hours=rng.randrange(60 * 24))
            orders.append(make_order(len(orders), ready_ts, branch, rng.choice([1, 2])))
    data_dir = tmp_path_factory.mktemp("tangled")
    return write_input_tables(data_dir, delivery_orders=orders, branch_cities=lookup)


def test_peers_are_deduplicated_across_shared_cities(spark, tangled_dir):
    forecast_df = demand.new_branch_forecast(spark, tangled_dir)
    assert_matches_sql(forecast_df, demand_sql.NEW_BRANCH_FORECAST, tangled_dir)
    assert {row.basis for row in forecast_df.collect()} == {"city", "network"}


def test_grouping_branches_by_active_period_preserves_demand_index(spark, tangled_dir):
    index_df = demand.like_for_like_demand_index(spark, tangled_dir)
    assert_matches_sql(index_df, demand_sql.LIKE_FOR_LIKE_DEMAND_INDEX, tangled_dir)


def test_forecast_is_empty_without_established_branches(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, delivery_orders=[make_order(1, "2021-01-04 10:00")]
    )
    assert demand.new_branch_forecast(spark, data_dir).isEmpty()


def test_peer_join_distributes_skewed_city_across_partitions(spark):
    new_branches_df = (
        spark.range(400).coalesce(1).selectExpr("id AS footprint", "'Arden' AS city")
    )
    peers_df = spark.range(50).selectExpr("id AS peer", "'Arden' AS city")
    partition_sizes = to_multiset(
        match_peers_by_city(new_branches_df, peers_df).selectExpr(
            "spark_partition_id()"
        )
    )
    assert (
        partition_sizes.total() == 400 * 50
        and max(partition_sizes.values()) < partition_sizes.total() / 4
    )
