"""Parquet tables with atomic writes.

Spark's built-in append and overwrite modes move files one by one, so an interrupted job leaves
partial output. Here every write goes to a new folder and becomes visible only once a small commit
file references it::

    <table>/data/<write>/part=<partition>/*.parquet
    <table>/commits/<number>.json       the folders that make up each partition

Small writes to a partition are merged as they accumulate, so the number of folders in a commit
grows logarithmically with the number of writes. Upserts are stored as a merge-on-read delta.
Files are never deleted, so readers of an older commit are unaffected. Only one application may
write to a table at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from threading import Lock
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from branchcast.errors import WriteError
from branchcast.operators import skew
from branchcast.schemas import (
    BOOLEAN,
    BRANCH_SERVICE,
    FORECAST,
    check_schema,
    conform_to_schema,
    extend_schema,
)
from branchcast.session import run_concurrently
from branchcast.sources.files import SharedPath

FOLDERS_PER_MERGE = 8
# Up to this many runs, one filtered scan per run is cheaper than a full shuffle and sort.
MAX_SEPARATE_RUNS = 16
# Default partition for rows whose partition expression is null.
NO_PARTITION = "none"


@dataclass(frozen=True)
class Commit:
    """A table snapshot and the ID of the last input batch it includes.

    Rows in the optional ``delta`` folder override all base rows with the same ``key``.
    """

    number: int = 0
    last_batch: int = -1
    columns: str = ""
    folders: dict[str, list[str]] = field(default_factory=dict)
    key: str | None = None
    delta: str | None = None


def _generation(folder: str) -> int:
    """Return the number of times the rows in this folder have been merged."""
    return int(folder.split("/")[1].partition("-")[2] or 0)


def _file_name(commit_number: int) -> str:
    return f"{commit_number:012d}.json"


def _partition_name(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(NO_PARTITION))


class Table:
    """A Parquet table that is created on first write and reads as empty until then.

    Args:
        partition: Low-cardinality expression, such as a date or week. Each partition can be read
            or overwritten independently. By default the table has a single partition.
        rebalance: Rebalance rows by partition before writing. Worth the shuffle when a write
            touches many partitions, as every task would otherwise write a file to each.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
        rebalance: bool = False,
    ) -> None:
        self._rebalance = rebalance
        self.spark = spark
        self.schema = schema
        self._root = SharedPath(spark, path)
        self._partition_value = lit(partition)
        self._partition = _partition_name(self._partition_value)
        self._commits = self._root / "commits"
        self._commit_lock = Lock()
        self._known = Commit()

    def current(self) -> Commit:
        """Return the latest commit; raise ``SchemaError`` if it does not fit the declared schema.

        Commit numbers are contiguous, so the latest is found without listing all commits.
        """
        commit = self._known
        number, step = commit.number, 1
        while step:
            if (self._commits / _file_name(number + step)).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > commit.number:
            commit = Commit(**(self._commits / _file_name(number)).read_json())
            check_schema(
                StructType.fromDDL(commit.columns), self.schema, str(self._root)
            )
            self._known = commit
        return commit

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._root.is_folder() and self.current().number > 0

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch ID, or a later one, has been committed."""
        return batch <= self.current().last_batch

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that ``rows`` belong to."""
        values = rows.select(self._partition_value.alias("value")).distinct()
        return sorted(
            {row[0] for row in values.select(_partition_name(col("value"))).collect()}
        )

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current snapshot's Parquet folders, optionally limited to ``partitions``."""
        return self._paths(self.current(), partitions)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``."""
        commit = self.current()
        partitions = None if partitions is None else list(partitions)
        base_df = self._scan(self._paths(commit, partitions))
        if commit.delta is None:
            return base_df
        delta_df = self._delta(commit)
        upserts_df = delta_df.filter(~col("is_removed")).drop("is_removed")
        if partitions is not None:
            upserts_df = upserts_df.filter(self._partition.isin(partitions))
        unchanged_df = skew.join_skewed(
            base_df, delta_df.select(commit.key), [commit.key], "anti"
        )
        return upserts_df.unionByName(unchanged_df)

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append ``rows`` and return a scan of the written data."""
        return self.replace(rows, partitions=[], batch=batch)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        batch: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Atomically drop the given partitions (all by default) and add ``rows``.

        Args:
            batch: Batch ID stored with the commit, so that a replayed batch can be detected.
            check: Validates the written rows before the commit, and may raise to abort the write.

        Returns:
            A scan of the written rows.
        """
        if partitions is not None:
            self._require_no_delta()
        new_folders = self._write(conform_to_schema(rows, self.schema, str(self._root)))
        written_df = self._scan(
            f"{self._root}/{folder}" for folder in new_folders.values()
        )
        if check is not None:
            check(written_df)
        self._commit(new_folders, partitions, batch)
        return written_df

    def append_partitions(self, partition_dfs: Mapping[str, DataFrame]) -> None:
        """Atomically append one DataFrame per partition, which avoids a shuffle and sort."""
        self._require_no_delta()
        folder = self._new_folder()

        def write_partition(name: str) -> str:
            writer = conform_to_schema(
                partition_dfs[name], self.schema, str(self._root)
            ).write
            target = f"{folder}/part={name}"
            writer.option("maxRecordsPerFile", skew.HELD_ROWS_PER_TASK)
            writer.parquet(str(self._root / target))
            return target

        self._commit(
            dict(
                zip(
                    partition_dfs,
                    run_concurrently(self.spark, write_partition, partition_dfs),
                )
            ),
            [],
            None,
        )

    def upsert(self, changes: DataFrame, key: str) -> None:
        """Atomically upsert ``changes``, each replacing or deleting all rows with the same ``key``.

        ``changes`` must have one row per key, with the table's columns plus ``is_removed``. Only
        the changes since the last ``compact`` are written; the base data is not read.
        """
        changes = conform_to_schema(
            changes, extend_schema(self.schema, is_removed=BOOLEAN), str(self._root)
        )
        with self._commit_lock:
            previous = self.current()
            if previous.key not in (None, key):
                raise WriteError(
                    f"{self._root} has pending changes by {previous.key}; compact it first"
                )
            if previous.delta is not None:
                changes = changes.unionByName(
                    self._delta(previous).join(changes, key, "anti")
                )
            folder = f"{self._new_folder()}/delta"
            changes.write.parquet(str(self._root / folder))
            self._publish(
                replace(previous, number=previous.number + 1, key=key, delta=folder)
            )

    def compact(self) -> None:
        """Rewrite the table with its pending delta applied, so that reads no longer need a join."""
        if self.current().delta is not None:
            self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned folders, which are safe to delete while no job is running."""
        data_dir = self._root / "data"
        write_dirs = [data_dir / name for name in data_dir.names()]
        all_folders = {
            f"{write_dir}/{name}"
            for write_dir in write_dirs
            for name in write_dir.names()
        }
        return sorted(
            all_folders - {*self.folders(), f"{self._root}/{self.current().delta}"}
        )

    def _require_no_delta(self) -> None:
        if self.current().delta is not None:
            raise WriteError(f"{self._root} has pending changes; compact it first")

    def _commit(
        self,
        new_folders: dict[str, str],
        partitions: Iterable[str] | None,
        batch: int | None,
    ) -> None:
        with self._commit_lock:
            previous = self.current()
            dropped = set(previous.folders if partitions is None else partitions)
            folders = {
                name: paths
                for name, paths in previous.folders.items()
                if name not in dropped
            }
            for name, folder in new_folders.items():
                folders[name] = [*folders.get(name, []), folder]
            last_batch = previous.last_batch if batch is None else batch
            self._publish(
                Commit(previous.number + 1, last_batch, folders=self._merged(folders))
            )

    def _publish(self, commit: Commit) -> None:
        content = asdict(replace(commit, columns=self.schema.toDDL()))
        self._commits.publish_json(_file_name(commit.number), content)

    def _paths(self, commit: Commit, partitions: Iterable[str] | None) -> list[str]:
        names = sorted(commit.folders if partitions is None else set(partitions))
        return [
            f"{self._root}/{path}"
            for name in names
            for path in commit.folders.get(name, [])
        ]

    def _delta(self, commit: Commit) -> DataFrame:
        schema = extend_schema(self.schema, is_removed=BOOLEAN)
        return self.spark.read.schema(schema).parquet(f"{self._root}/{commit.delta}")

    def _merged(
        self, folders: dict[str, list[str]], generation: int = 0
    ) -> dict[str, list[str]]:
        """Merge each partition's last ``FOLDERS_PER_MERGE`` folders if they share a generation."""
        full_tier = [generation] * FOLDERS_PER_MERGE
        tails = {name: paths[-FOLDERS_PER_MERGE:] for name, paths in folders.items()}
        to_merge = [
            name
            for name, tail in tails.items()
            if list(map(_generation, tail)) == full_tier
        ]
        if not to_merge:
            return folders
        rows = self._scan(
            f"{self._root}/{folder}" for name in to_merge for folder in tails[name]
        )
        new_folders = self._write(rows, generation + 1)
        merged_folders = {
            name: [*folders[name][:-FOLDERS_PER_MERGE], new_folders[name]]
            for name in to_merge
        }
        return self._merged(folders | merged_folders, generation + 1)

    def _new_folder(self, generation: int = 0) -> str:
        if set(self._root.names()) - {"commits", "data"}:
            raise WriteError(
                f"{self._root} holds other files; a table needs a folder of its own"
            )
        return f"data/{uuid4().hex}-{generation}"

    def _write(self, rows: DataFrame, generation: int = 0) -> dict[str, str]:
        folder = self._new_folder(generation)
        target = self._root / folder
        rows = rows.withColumn("part", self._partition)
        if self._rebalance:
            rows = rows.hint("rebalance", "part")
        rows.write.partitionBy("part").parquet(str(target))
        return {
            name.removeprefix("part="): f"{folder}/{name}" for name in target.names()
        }

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)


class ForecastHistory(Protocol):
    """Storage interface for published forecast runs. Every write is atomic."""

    def run_dates(self) -> set[date]:
        """Return the run dates that have rows."""

    def read(self, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the history, optionally limited to ``run_dates``."""

    def append(self, rows: DataFrame) -> DataFrame:
        """Append and return ``rows``, creating the table if it does not exist."""

    def replace_run(self, rows: DataFrame, run_date: date) -> DataFrame:
        """Overwrite all data for ``run_date`` with ``rows`` and return them."""


class ParquetHistory:
    """A Parquet-backed ``ForecastHistory``, partitioned by run date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, FORECAST, col("run_date"))

    def run_dates(self) -> set[date]:
        """Return the run dates that have rows, using the commit file instead of a scan."""
        return {date.fromisoformat(name) for name in self.table.current().folders}

    def read(self, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the history, optionally limited to ``run_dates``."""
        return self.table.read(None if run_dates is None else map(str, run_dates))

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return a scan of the written data."""
        return self.table.append(rows)

    def append_stored(self, rows: DataFrame) -> None:
        """Atomically append all runs from a materialized table, which is scanned several times."""
        run_dates = rows.select("run_date").distinct().take(MAX_SEPARATE_RUNS + 1)
        if len(run_dates) > MAX_SEPARATE_RUNS:
            self.append(skew.spread_by_size(rows, ["run_date", *BRANCH_SERVICE]))
            return
        matches_run_date = col("run_date").eqNullSafe
        partition_dfs = {
            str(day or NO_PARTITION): rows.filter(matches_run_date(day))
            for (day,) in run_dates
        }
        self.table.append_partitions(partition_dfs)

    def replace_run(self, rows: DataFrame, run_date: date) -> DataFrame:
        """Overwrite the ``run_date`` partition and return a scan of the written data."""
        return self.table.replace(rows, [str(run_date)])
