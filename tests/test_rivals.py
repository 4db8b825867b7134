"""Tests for the forest's challenger models and branch clustering on small edge-case inputs."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from branchcast.models.clusters import (
    cluster_branches,
    fill_empty_clusters,
    build_weekly_profiles,
)
from branchcast.plans import models
from branchcast.plans.defaults import RUN
from tests.messy_data import build_messy_tables
from tests.support import (
    to_multiset,
    make_df,
    make_order,
    to_pandas_df,
    write_input_tables,
)


def make_hourly_orders(hours_by_branch):
    """Build one Monday order for each hour listed for each branch."""
    return [
        make_order(1, datetime(2021, 1, 4, hour), branch)
        for branch, hours in hours_by_branch.items()
        for hour in hours
    ]


@pytest.mark.parametrize(
    "query", [models.lagged_demand_model, models.daily_forecast_intervals]
)
def test_holdout_week_does_not_leak_into_predictions(spark, messy_dir, tmp_path, query):
    tables = build_messy_tables()
    tables["delivery_orders"] += [make_order(1, "2021-01-08 00:00")] * 300
    baseline_df, spiked_df = (
        query(spark, input_dir)
        for input_dir in (messy_dir, write_input_tables(tmp_path, **tables))
    )
    assert to_multiset(baseline_df) != to_multiset(spiked_df)
    assert to_multiset(baseline_df.drop("order_count", "actual")) == to_multiset(
        spiked_df.drop("order_count", "actual")
    )
    assert to_pandas_df(baseline_df).notna().all(axis=None)


def test_clusters_match_reference_profiles(spark, messy_dir):
    counts = {}
    for order_id, ready_ts, branch, service, cancelled_ts, *_ in build_messy_tables()[
        "delivery_orders"
    ]:
        has_required_fields = None not in (order_id, ready_ts, branch, service)
        if (
            has_required_fields
            and not cancelled_ts
            and RUN.since <= ready_ts.date() < RUN.run_date
        ):
            counts.setdefault(branch, np.zeros(168))[
                ready_ts.weekday() * 24 + ready_ts.hour
            ] += 1
    profiles = {
        branch: hourly_counts / hourly_counts.sum()
        for branch, hourly_counts in counts.items()
    }

    rows = models.branch_profile_clusters(spark, messy_dir).collect()
    members = {row.cluster_id: [] for row in rows}
    for row in rows:
        members[row.cluster_id].append(row.branch_id)
    centroids = {
        cluster_id: np.mean([profiles[b] for b in ids], axis=0)
        for cluster_id, ids in members.items()
    }
    assert {row.branch_id: row.demand for row in rows} == {
        b: n.sum() for b, n in counts.items()
    }
    assert len(members) == 5 and all(
        cluster_id == min(ids) for cluster_id, ids in members.items()
    )
    for row in rows:
        distances = {
            cluster_id: np.linalg.norm(profiles[row.branch_id] - c)
            for cluster_id, c in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-12)
        assert min(distances, key=distances.get) == row.cluster_id


def test_one_cluster_per_profile_when_few_are_distinct(spark):
    orders = make_hourly_orders(
        {1: [9, 10], 2: [9, 10] * 3, 3: [9], 4: [20], 5: [20] * 7, 6: [9] * 2}
    )
    clusters_df = cluster_branches(make_df(spark, orders)).select(
        "branch_id", "cluster_id", "distance"
    )
    assert to_multiset(clusters_df) == to_multiset(
        [(1, 1, 0), (2, 1, 0), (3, 3, 0), (6, 3, 0), (4, 4, 0), (5, 4, 0)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_branches(make_df(spark, [])).isEmpty()


def test_reassigns_farthest_profile_to_empty_cluster(spark):
    orders = make_hourly_orders({1: [9], 2: [9], 3: [9, 9, 10], 4: [20], 5: [20, 20]})
    single_cluster_df = build_weekly_profiles(make_df(spark, orders)).withColumn(
        "cluster", lit(1)
    )
    result_df = fill_empty_clusters(single_cluster_df, 2).select("branch_id", "cluster")
    assert dict(result_df.collect()) == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0}
