"""Test that forecast history is copied atomically, and without a shuffle when it has few runs."""

import pytest

from branchcast.operators import skew
from branchcast.plans.defaults import copy_history
from branchcast.sources import tables
from branchcast.sources.parquet import DataFolder
from tests.support import (
    Stopped,
    to_multiset,
    make_forecast_row,
    inject_failure,
    write_input_tables,
)

HISTORY_ROWS = [
    make_forecast_row(f"2021-01-{day}", "2021-01-15", hour, day, branch)
    for branch in range(20)
    for day in (11, 12, 14)
    for hour in (9, 9, None)
]


@pytest.fixture
def data(spark, tmp_path):
    return DataFolder(
        spark, write_input_tables(tmp_path / "data", forecast_history=HISTORY_ROWS)
    )


def test_few_runs_are_copied_without_shuffle(data):
    history_copy = copy_history(data)
    assert len(history_copy.read().inputFiles()) == 3
    assert history_copy.run_dates() == {row[-1] for row in HISTORY_ROWS}
    for run_date in history_copy.run_dates():
        assert to_multiset(history_copy.read([run_date])) == to_multiset(
            [row for row in HISTORY_ROWS if row[-1] == run_date]
        )


def test_many_runs_are_copied_in_single_scan(data, monkeypatch):
    calls, original_spread = [], skew.spread_by_size
    monkeypatch.setattr(
        skew,
        "spread_by_size",
        lambda *args: calls.append(args) or original_spread(*args),
    )
    monkeypatch.setattr(tables, "MAX_SEPARATE_RUNS", 2)
    assert (
        to_multiset(copy_history(data).read()) == to_multiset(HISTORY_ROWS)
        and len(calls) == 1
    )


def test_interrupted_copy_commits_no_runs(spark, data, tmp_path, monkeypatch):
    history = tables.ParquetHistory(spark, str(tmp_path / "history"))
    inject_failure(monkeypatch, tables.Table, "_publish")
    with pytest.raises(Stopped):
        history.append_stored(data.history())
    assert history.run_dates() == set()
