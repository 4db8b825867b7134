"""Test that the retraining job stores counts in the forest's input format, one row per day."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from branchcast import RunSettings
from branchcast.errors import SchemaError
from branchcast.jobs.counts import HOUR, CountTable, PackedDayTable
from branchcast.operators.panel import live_counts, pack_days
from branchcast.schemas import BRANCH_CITIES
from branchcast.sources.tables import ParquetHistory
from branchcast.streaming import replay
from branchcast.streaming.retraining import RetrainingJob
from tests.support import to_multiset, make_df, make_order

RUN = RunSettings(run_date=date(2021, 1, 20), since=date(2021, 1, 4))


def test_late_orders_and_replayed_batches_keep_one_row_per_day(spark, tmp_path):
    lookup_df = make_df(spark, [], BRANCH_CITIES)
    history = ParquetHistory(spark, f"{tmp_path}/runs")
    job = RetrainingJob(spark, f"{tmp_path}/job", RUN, lookup_df, history)
    first_batch = [
        make_order(1, f"2021-01-{day} {hour}:30")
        for day in ("05", "12")
        for hour in (10, 11, 19)
    ]
    late_batch = [
        make_order(2, "2021-01-12 10:00"),
        make_order(3, "2021-01-12 08:00"),
        make_order(4, "2021-01-19"),
    ]
    job.process(make_df(spark, first_batch), 0)
    original_folders = job.counts.folders(["2021-01-04"])
    job.counts.add(make_df(spark, late_batch), 1)
    job.process(make_df(spark, late_batch), 1)
    expected = sorted(
        pack_days(
            live_counts(make_df(spark, first_batch + late_batch), RUN.since)
        ).collect()
    )
    assert sorted(job.counts.read().collect()) == expected and len(expected) == 3
    assert original_folders and job.counts.folders(["2021-01-04"]) == original_folders


def test_packed_table_rejects_hourly_schema(spark, tmp_path):
    orders_df = make_df(spark, [make_order(1, "2021-01-05 10:00")])
    CountTable(spark, str(tmp_path), HOUR).add(HOUR.units(orders_df), 0)
    with pytest.raises(SchemaError, match="by_hour is missing"):
        PackedDayTable(spark, str(tmp_path)).add(orders_df, 1)


def test_replay_batch_delta_encodes_extreme_ids_and_timestamps(spark, tmp_path):
    rows = [
        make_order(2**63 - 1, "2999-01-01"),
        make_order(None, None),
        make_order(-(2**63), "2000-01-01"),
    ]
    replay._write_batch(
        make_df(spark, rows).coalesce(1), batch_dir := tmp_path / "delivery"
    )
    (parquet_file,) = batch_dir.glob("*.parquet")
    row_group = pq.read_metadata(parquet_file).row_group(0)
    assert all("DELTA_BINARY_PACKED" in row_group.column(i).encodings for i in range(3))
    assert to_multiset(spark.read.parquet(str(batch_dir))) == to_multiset(rows)
