"""Joins, row expansion and running totals that stay parallel under data skew."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from branchcast.functions.numbers import zero_if_null
from branchcast.schemas import create_small_dataframe
from branchcast.sources.scratch import materialize, materialize_measured

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_INLINE_VALUES = 1024
MAX_HOT_KEYS = 1024
HOT_KEY_ROWS = 1_000_000
SAMPLED_ROWS_PER_HOT_KEY = 100
ROWS_PER_TASK = 4_000_000
HELD_ROWS_PER_TASK = 1_000_000


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(
    rows: DataFrame, keys: Sequence[str], expanded_rows: int | None = None
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, sizing partitions for the expanded row count if known.

    Adaptive query execution sizes partitions by their input, so it would use too few tasks for a
    small table that explodes into a large one or is expensive to process per row.
    """
    if expanded_rows is None:
        return rows.repartition(_shuffle_partitions(rows), *keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(expanded_rows / ROWS_PER_TASK)), *keys
    )


def spread_by_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition stored ``rows`` by row count, so partitions are small enough to group or sort.

    Spark sizes scan partitions by bytes and shuffle partitions by configuration. Neither limits
    the rows per task for a highly compressed table.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(rows.count() / HELD_ROWS_PER_TASK)), *keys
    )


def _value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind), 16
        )
    if isinstance(kind, ArrayType):
        header_bytes = lit(16).cast("long")
        return zero_if_null(
            aggregate(
                value,
                header_bytes,
                lambda acc, x: acc + _value_bytes(x, kind.elementType),
            )
        )
    return (
        zero_if_null(octet_length(value)) + 8
        if isinstance(kind, StringType | BinaryType)
        else 8
    )


def _total_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of numeric, datetime, string, binary and nested columns."""
    return zero_if_null(F.sum(lit(_value_bytes(struct(*rows.columns), rows.schema))))


def _measure_bytes(rows: DataFrame) -> int:
    return rows.agg(_total_bytes(rows)).first()[0]


def _find_hot_keys(rows: DataFrame, key: Column) -> list[int]:
    """Sample ``rows`` for the most frequent keys with an estimated ``HOT_KEY_ROWS`` rows or more."""
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = (
        rows.select(key.alias("value"))
        .sample(fraction, seed=0)
        .groupBy("value")
        .count()
    )
    hot_keys = counts.filter(col("count") >= HOT_KEY_ROWS * fraction).orderBy(
        desc("count")
    )
    return [row.value for row in hot_keys.take(MAX_HOT_KEYS)]


def join_skewed(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``rows`` may be skewed on the join keys.

    ``right`` is broadcast if its measured size is small enough. Otherwise only its hot-key rows
    are broadcast, so that just the remaining keys are shuffled. If that subset is also too large,
    the hot keys are salted. Sampling for hot keys affects only the join strategy, never the
    result.
    """
    return _join_by_size(rows, right, _measure_bytes(right), list(keys), how)


def materialize_and_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_skewed``, materializing and measuring an expensive ``right`` in one pass."""
    right, stats = materialize_measured(right, size=_total_bytes(right))
    return _join_by_size(rows, right, stats["size"], list(keys), how)


def _join_by_size(
    rows: DataFrame, right: DataFrame, right_bytes: int, keys: list[str], how: str
) -> DataFrame:
    if right_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(right), keys, how)
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    hot_hashes = _find_hot_keys(rows, key_hash)
    if not hot_hashes:
        return rows.join(right, keys, how)
    is_hot = key_hash.isin(hot_hashes)
    if _measure_bytes(right.filter(is_hot)) <= MAX_BROADCAST_BYTES:
        hot_joined = rows.filter(is_hot).join(
            broadcast(right.filter(is_hot)), keys, how
        )
    else:
        hot_joined = _join_salted(rows.filter(is_hot), right.filter(is_hot), keys, how)
    return hot_joined.unionByName(
        rows.filter(~is_hot).join(right.filter(~is_hot), keys, how)
    )


def _join_salted(
    rows: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a salted join, replicating ``right`` once per salt value.

    The salt is derived from the row's partition ID. Unlike a hash, this can distribute duplicate
    rows, and unlike a random number, it is stable across task retries.
    """
    n_salts = _shuffle_partitions(rows)
    salt_col = "salt".ljust(1 + max(map(len, [*rows.columns, *right.columns])), "_")
    salted = rows.withColumn(salt_col, spark_partition_id() % n_salts)
    replicated = right.withColumn(salt_col, explode(sequence(lit(0), lit(n_salts - 1))))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def cross_join_distinct(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Cross join ``rows`` with the distinct values of the single-column DataFrame ``values``."""
    joined, _ = cross_join_distinct_with_count(rows, values)
    return joined


def cross_join_distinct_with_count(
    rows: DataFrame, values: DataFrame
) -> tuple[DataFrame, int]:
    """Return the result of ``cross_join_distinct`` and the number of distinct values.

    A short list, such as the network's services, is exploded from an array literal to avoid a
    join. A longer one uses a salted join with as many salts as there are shuffle partitions.
    """
    (field,) = values.schema
    values = values.distinct()
    collected = [row[0] for row in values.limit(MAX_INLINE_VALUES + 1).collect()]
    if len(collected) <= MAX_INLINE_VALUES:
        literal = lit(sorted(collected)).cast(f"array<{field.dataType.simpleString()}>")
        return rows.withColumn(field.name, explode(literal)), len(collected)
    n_salts = _shuffle_partitions(rows)
    salted = rows.withColumn("lane", pmod(F.hash(*rows.columns), lit(n_salts)))
    replicated = values.withColumn("lane", explode(sequence(lit(0), lit(n_salts - 1))))
    return salted.join(replicated, "lane").drop("lane"), values.count()


def _partition_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Compute each partition's offset from earlier partitions. Only its first group can have one."""
    totals = partitioned.groupBy("slice", *group_cols).agg(
        F.sum(value).alias("carried")
    )
    last_groups = (
        totals.groupBy("slice").agg(F.max(struct(*group_cols, "carried"))).collect()
    )
    running_totals, offsets = Counter(), []
    for (_, (*group, total)), (next_partition_id, _) in pairwise(sorted(last_groups)):
        running_totals[tuple(group)] += total
        offsets.append((next_partition_id, *group, running_totals[tuple(group)]))
    return create_small_dataframe(partitioned.sparkSession, offsets, totals.schema)


def running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` within each group, for groups of any size.

    A plain window sorts a whole group in one task. Instead, this range-partitions the rows,
    computes a running sum per partition and adds offsets from a broadcast table with one row per
    partition. The partitions are materialized first, because sampled range boundaries can differ
    between evaluations. ``sort_cols`` must leave no ties, and ``group_cols`` must not be null.
    """
    partition_keys = [*group_cols, "slice"]
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *sort_cols).withColumn(
            "slice", spark_partition_id()
        )
    )
    window = Window.partitionBy(*partition_keys).orderBy(*sort_cols)
    return (
        partitioned.join(
            broadcast(_partition_offsets(partitioned, group_cols, value)),
            partition_keys,
            "left",
        )
        .withColumn(output_col, zero_if_null("carried") + F.sum(value).over(window))
        .drop("slice", "carried")
    )
