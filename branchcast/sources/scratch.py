"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from branchcast.errors import SettingsError
from branchcast.sources.files import SharedPath

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="branchcast-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir``, deleted on scope or application exit."""
    root = SharedPath(spark, _checkpoint_root(spark))
    return str(root.new_temporary_folder("branchcast", _scope.get()))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Long-running jobs must use this to avoid accumulating scratch data.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch Parquet table and return a scan of it.

    Unlike a cache, the table survives executor loss, uses no memory, supports column pruning
    for each reader and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and observe aggregate metrics during the write, without an extra job."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_exprs)), observation.get
