"""Test that task count, rather than task size, scales with the forecast history."""

import re

import pytest

from branchcast.operators import skew
from branchcast.plans import publishing, streams
from branchcast.sources.parquet import DataFolder
from tests.support import (
    to_multiset,
    make_forecast_row,
    get_physical_plan,
    write_input_tables,
)


@pytest.fixture
def tasks(spark):
    return 4 * max(8, spark.sparkContext.defaultParallelism)


@pytest.fixture
def data(spark, tasks, tmp_path, monkeypatch):
    """Return a data folder with enough history rows to require ``tasks`` tasks."""
    monkeypatch.setattr(skew, "HELD_ROWS_PER_TASK", 3, raising=False)
    rows = [
        make_forecast_row("2021-01-14", "2021-01-15", 9, n, branch=n)
        for n in range(3 * tasks)
    ]
    return DataFolder(spark, write_input_tables(tmp_path, forecast_history=rows))


def get_shuffle_partition_counts(df):
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)
    )
    return list(map(int, partition_counts))


def test_serving_table_is_written_by_many_tasks(spark, data, tasks):
    serving_df = streams.stream_latest_forecast(spark, data.path)
    assert len(serving_df.inputFiles()) > tasks / 2 and to_multiset(
        serving_df
    ) == to_multiset(data.history())


def test_compacted_history_is_written_by_many_tasks(spark, data, tasks):
    compacted_df = publishing.forecast_history_compaction(spark, data.path)
    assert len(compacted_df.inputFiles()) > tasks / 2
