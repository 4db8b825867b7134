"""Replay of a stored table through a streaming job, for backfills and dry runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date, when

from branchcast.schemas import BIGINT, LOCAL_TIME
from branchcast.sources.files import SharedPath
from branchcast.sources.scratch import scratch_folder
from branchcast.streaming.job import StreamJob, read_parquet_stream


def batch_start_dates(df: DataFrame, arrival_col: str, n_batches: int) -> list[date]:
    """Return the start date of each batch after the first, roughly balancing their row counts."""
    daily_counts = sorted(df.groupBy(to_date(arrival_col)).count().dropna().collect())
    total_rows = sum(n_rows for _, n_rows in daily_counts)
    starts, rows_seen = [], 0
    for day, n_rows in daily_counts:
        if rows_seen and (rows_seen + n_rows / 2) * n_batches >= total_rows * (
            len(starts) + 1
        ):
            starts.append(day)
        rows_seen += n_rows
    return starts


def _write_batch(df: DataFrame, folder: SharedPath) -> None:
    """Write a batch as Parquet with delta-encoded ids and timestamps.

    For these columns, delta encoding is faster and more compact than dictionary encoding.
    """
    delta_cols = (
        field.name for field in df.schema if field.dataType in (BIGINT, LOCAL_TIME)
    )
    options = {f"parquet.enable.dictionary#{name}": False for name in delta_cols}
    df.write.option("parquet.writer.version", "v2").options(**options).parquet(
        str(folder)
    )


def replay(
    job: StreamJob, df: DataFrame, arrival_col: str, n_batches: int = 3
) -> DataFrame:
    """Stream ``df`` through ``job`` in ``arrival_col`` order and return the job's result.

    Each batch lands as one directory of files and is processed as one micro-batch. Rows with a
    null arrival time go in the first batch. Batches are written separately because a partitioned
    write would sort all of a task's input rows.
    """
    scratch_dir = SharedPath(job.spark, scratch_folder(job.spark))
    staging_dir = scratch_dir / "waiting"
    landing_dir = scratch_dir.new_temporary_folder("landing")
    batch_index = lit(0)
    starts = batch_start_dates(df, arrival_col, n_batches)
    for index, start in enumerate(starts, start=1):
        batch_index = when(to_date(arrival_col) >= start, index).otherwise(batch_index)
    if starts or not df.isEmpty():
        for index in range(len(starts) + 1):
            _write_batch(
                df.filter(batch_index == index), staging_dir / f"delivery={index:06d}"
            )

    stream_df = read_parquet_stream(job.spark, str(landing_dir), df.schema)
    query = job.start(stream_df, every="50 milliseconds")
    try:
        for name in staging_dir.names():
            (staging_dir / name).rename_to(landing_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()
