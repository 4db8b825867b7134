"""K-means clustering of branches by weekly demand profile."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    hour,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    struct,
    to_date,
    transform,
    weekday,
    when,
    zip_with,
)

from branchcast.functions.hours import HOURS_PER_DAY, sum_by_hour
from branchcast.session import run_concurrently
from branchcast.sources.scratch import materialize

PROFILES_PER_TASK = 100_000
MIN_TASKS = 4


def build_weekly_profiles(demand: DataFrame) -> DataFrame:
    """Compute each branch's total ``demand`` and weekly ``profile`` of 168 hourly demand shares."""
    empty_day = array_repeat(lit(0).cast("long"), HOURS_PER_DAY)
    hourly_counts = concat(
        *(coalesce(col("by_weekday")[day], empty_day) for day in range(7))
    )
    return (
        demand.withColumns({"hour": hour("ready_ts"), "one": lit(1)})
        .groupBy("branch_id", weekday(to_date("ready_ts")).alias("weekday"))
        .agg(count("*").alias("demand"), sum_by_hour("one").alias("by_hour"))
        .groupBy("branch_id")
        .agg(
            F.sum("demand").alias("demand"),
            map_from_entries(collect_list(struct("weekday", "by_hour"))).alias(
                "by_weekday"
            ),
        )
        .select(
            "branch_id",
            "demand",
            transform(hourly_counts, lambda n: n / col("demand")).alias("profile"),
        )
    )


def _with_vector(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(col("profile")))


def _euclidean_distance(left: str, right: str) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and centroid ``distance``, broadcasting only one centroid per cluster."""
    centroid = transform(
        sort_array(collect_list(struct("slot", "share"))), lambda s: s.share
    )
    centroids = (
        assignments.select(
            "cluster", "branch_id", posexplode("profile").alias("slot", "share")
        )
        .groupBy("cluster", "slot")
        .agg(avg("share").alias("share"), F.min("branch_id").alias("cluster_id"))
        .groupBy("cluster", "cluster_id")
        .agg(centroid.alias("mean"))
    )
    return assignments.join(broadcast(centroids), "cluster").withColumn(
        "distance", _euclidean_distance("profile", "mean")
    )


def _fit_best_k_means(
    points: DataFrame, n_points: int, n_clusters: int, n_init: int
) -> KMeansModel:
    """Fit k-means ``n_init`` times and return the model with the lowest training cost.

    Fixed partitioning and sort order make each fit reproducible.
    """
    n_partitions = max(MIN_TASKS, math.ceil(n_points / PROFILES_PER_TASK))
    points = _with_vector(
        points.repartition(n_partitions, "branch_id").sortWithinPartitions("branch_id")
    )

    def fit(seed: int) -> KMeansModel:
        # MLlib fails if initialization finds too few centroids; each init step adds at least one.
        return KMeans(
            k=n_clusters,
            initSteps=n_clusters,
            weightCol="weight",
            predictionCol="cluster",
            maxIter=100,
            tol=1e-6,
            seed=seed,
        ).fit(points)

    models = run_concurrently(points.sparkSession, fit, range(n_init))
    return min(models, key=lambda model: round(model.summary.trainingCost, 9))


def fill_empty_clusters(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Fill each empty cluster with the profile farthest from its current centroid.

    k-means can return fewer clusters than requested. Clusters of identical profiles are not split.
    """
    used_clusters = {
        row.cluster for row in assignments.select("cluster").distinct().collect()
    }
    for empty_cluster in sorted(set(range(n_clusters)) - used_clusters):
        splittable = (
            assignments.groupBy("cluster")
            .agg((F.min("profile") != F.max("profile")).alias("is_mixed"))
            .filter("is_mixed")
        )
        candidates = _with_distances(assignments).join(
            broadcast(splittable), "cluster", "left_semi"
        )
        farthest = candidates.orderBy(
            desc(F.round("distance", 12)), "branch_id"
        ).first()
        if farthest is None:
            break
        should_reassign = col("profile") == lit(farthest.profile)
        assignments = assignments.withColumn(
            "cluster", when(should_reassign, empty_cluster).otherwise(col("cluster"))
        )
    return assignments


def cluster_branches(
    demand: DataFrame, n_clusters: int = 5, n_init: int = 4
) -> DataFrame:
    """Assign each branch to a cluster and compute its distance to the centroid.

    ``cluster_id`` is the smallest branch ID in the cluster.
    """
    profiles = materialize(build_weekly_profiles(demand))
    points = materialize(
        profiles.groupBy("profile").agg(
            count("*").alias("weight"), F.min("branch_id").alias("branch_id")
        )
    )
    n_points = points.count()
    if n_points <= n_clusters:
        cluster_by_profile = points.select("profile", col("branch_id").alias("cluster"))
        assignments = profiles.join(broadcast(cluster_by_profile), "profile")
    else:
        model = _fit_best_k_means(points, n_points, n_clusters, n_init)
        assignments = fill_empty_clusters(
            model.transform(_with_vector(profiles)), n_clusters
        )
    return _with_distances(assignments).select(
        "branch_id", "demand", "cluster_id", "distance"
    )
