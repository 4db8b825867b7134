"""Cold-start forecasts for branches with insufficient history, based on established peers.

A new branch's peers are the established branches that share a city with it. A pairwise join
would be quadratic in a large city, so peers are aggregated per city instead. This overcounts
peers that share multiple cities with the new branch. Only the correction needs a pairwise join,
which runs on *footprints*: the distinct sets of cities that branches map to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    every,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from branchcast.functions.dates import explode_date_range, iso_weekday, midnight
from branchcast.functions.numbers import zero_if_null
from branchcast.operators.lookup import distinct_branch_cities
from branchcast.operators.orders import demand_orders
from branchcast.operators.skew import (
    join_skewed,
    spread,
    materialize_and_join,
    cross_join_distinct,
)
from branchcast.schemas import BRANCH_SERVICE
from branchcast.settings import RunSettings
from branchcast.sources.scratch import materialize

WEEKDAY_COLUMNS = [f"weekday_{day}" for day in range(1, 8)]
MEASURE_COLUMNS = ["n_peers", *WEEKDAY_COLUMNS]


def _sum_measures(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "service_type_id").agg(
        *(F.sum(m).alias(m) for m in MEASURE_COLUMNS)
    )


def _aggregate_recent_demand(
    orders: DataFrame, run: RunSettings, weeks: int
) -> DataFrame:
    """Return recent demand by weekday and an ``is_new`` flag for all branch-service combinations."""
    ready_ts = col("ready_ts")
    start_ts = midnight(run.day(-7 * weeks))
    weekday = when(
        (ready_ts >= start_ts) & (ready_ts < midnight(run.run_date)),
        iso_weekday(ready_ts),
    )
    weekday_counts = materialize(
        demand_orders(orders, run.since)
        .withColumn("weekday", weekday)
        .groupBy(*BRANCH_SERVICE)
        .agg(
            (F.min(ready_ts) >= start_ts).alias("is_new"),
            *(
                count_if(col("weekday") == i).alias(c)
                for i, c in enumerate(WEEKDAY_COLUMNS, start=1)
            ),
        )
    )
    branches = weekday_counts.groupBy("branch_id").agg(every("is_new").alias("is_new"))
    return (
        cross_join_distinct(branches, weekday_counts.select("service_type_id"))
        .join(weekday_counts.drop("is_new"), BRANCH_SERVICE, "left")
        .withColumn("n_peers", lit(1))
    )


def _hash_city_sets(members: DataFrame) -> DataFrame:
    """Compute a 128-bit hash and the size of each branch's set of cities."""
    hash_parts = (F.hex(bit_xor(xxhash64(lit(salt), "city"))) for salt in (1, 2))
    return members.groupBy("branch_id").agg(
        concat_ws("-", *hash_parts).alias("footprint"), count("*").alias("n_cities")
    )


def match_peers_by_city(new_footprints: DataFrame, peers: DataFrame) -> DataFrame:
    """Join new footprints to peers on city, partitioning by footprint to avoid skew on city."""
    return join_skewed(spread(new_footprints, ["footprint"]), peers, ["city"])


def _count_duplicate_matches(footprint_cities: DataFrame) -> DataFrame:
    """Return (new, established) footprint pairs with a ``surplus``: shared cities beyond the first.

    Such a pair always shares a city other than the new footprint's hot key (its city with the most
    peer footprints), so the hot key is excluded from the pairwise join and looked up afterwards.
    """
    multi_city = footprint_cities.filter(col("n_cities") > 1)
    peers = multi_city.filter(~col("is_new")).select(
        col("footprint").alias("peer"), "city"
    )
    new_footprints = materialize_and_join(
        multi_city.filter("is_new"), peers.groupBy("city").count(), ["city"]
    )
    hot_keys = new_footprints.groupBy("footprint").agg(
        F.max(struct("count", "city")).city.alias("crowded")
    )
    peer_city_flags = peers.select(
        "peer", col("city").alias("crowded"), lit(1).alias("in_crowded")
    )
    without_hot_keys = new_footprints.join(hot_keys, "footprint").filter(
        col("city") != col("crowded")
    )
    return (
        match_peers_by_city(without_hot_keys, peers)
        .groupBy("footprint", "crowded", "peer")
        .agg(count("*").alias("elsewhere"))
        .join(peer_city_flags, ["peer", "crowded"], "left")
        .withColumn("surplus", col("elsewhere") + zero_if_null("in_crowded") - 1)
        .filter(col("surplus") > 0)
        .select("footprint", "peer", "surplus")
    )


def _compute_peer_totals(
    established: DataFrame, footprint_cities: DataFrame
) -> DataFrame:
    """Sum the measures over distinct peers for each new footprint and service."""
    by_footprint = _sum_measures(established, "footprint")
    by_city = _sum_measures(
        by_footprint.join(footprint_cities.filter(~col("is_new")), "footprint"), "city"
    )
    gross_totals = materialize_and_join(
        footprint_cities.filter("is_new"), by_city, ["city"]
    )
    overcounted = _count_duplicate_matches(footprint_cities).join(
        by_footprint.withColumnRenamed("footprint", "peer"), "peer"
    )
    corrections = overcounted.withColumns(
        {m: -col("surplus") * col(m) for m in MEASURE_COLUMNS}
    )
    return _sum_measures(
        gross_totals.unionByName(corrections, allowMissingColumns=True), "footprint"
    )


def forecast_new_branches(
    orders: DataFrame, lookup: DataFrame, run: RunSettings, weeks: int = 4
) -> DataFrame:
    """Forecast each horizon day as mean peer demand for branches less than ``weeks`` weeks old.

    ``basis`` is ``city``, or ``network`` when a branch has no peers and falls back to the mean of
    all established branches.
    """
    members = distinct_branch_cities(lookup)
    demand = materialize(
        _aggregate_recent_demand(orders, run, weeks).join(
            _hash_city_sets(members), "branch_id", "left"
        )
    )
    demand_with_city = demand.join(members, "branch_id")
    footprint_cities = materialize(
        demand_with_city.select("footprint", "n_cities", "is_new", "city").distinct()
    )
    established = demand.filter(~col("is_new"))
    measures = struct(*MEASURE_COLUMNS)
    city_totals = _compute_peer_totals(established, footprint_cities).select(
        "footprint", "service_type_id", measures.alias("in_city")
    )
    network_totals = _sum_measures(established).select(
        "service_type_id", measures.alias("in_network")
    )

    new_branches = demand.filter("is_new").select(*BRANCH_SERVICE, "footprint")
    new_branches = materialize_and_join(
        new_branches, city_totals, ["footprint", "service_type_id"], "left"
    )
    new_branches = materialize_and_join(
        new_branches, network_totals, ["service_type_id"]
    )
    peer_totals = coalesce("in_city", "in_network")
    weekday_demand = get(
        array(*(peer_totals[c] for c in WEEKDAY_COLUMNS)), F.weekday("forecast_date")
    )
    return new_branches.withColumn(
        "forecast_date", explode_date_range(run.run_date, run.last_day)
    ).select(
        *BRANCH_SERVICE,
        "forecast_date",
        when(col("in_city").isNotNull(), "city").otherwise("network").alias("basis"),
        peer_totals.n_peers.alias("n_peers"),
        (zero_if_null(weekday_demand) / (weeks * peer_totals.n_peers)).alias(
            "forecast"
        ),
    )
