"""Micro-batch tests for streaming jobs: late and duplicate input, crashes and restarts."""

from datetime import date, datetime, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from branchcast import ForestSettings, RunSettings
from branchcast.schemas import BRANCH_CITIES, FORECAST, ORDER_CHANGES, ORDERS
from branchcast.sources.tables import ParquetHistory
from branchcast.streaming.demand import CityTrendJob, HourlyDemandJob, NetDailyDemandJob
from branchcast.streaming.exports import ExportIngestJob, read_line_stream
from branchcast.streaming.job import StreamJob, read_parquet_stream
from branchcast.streaming.replay import replay
from branchcast.streaming.retraining import RetrainingJob
from branchcast.streaming.serving import LatestForecastJob, OverrunAlertJob
from tests.support import (
    Stopped,
    make_arrow_table,
    parse_timestamp,
    to_multiset,
    make_change_event,
    make_forecast_row,
    make_df,
    make_order,
    inject_failure,
)

SINCE = date(2021, 1, 4)


class StreamHarness:
    """Writes Parquet files to a landing directory and runs a streaming job on them."""

    def __init__(self, job, landing_dir, schema):
        landing_dir.mkdir()
        self.job = job
        self.folder = landing_dir
        self.schema = schema
        self.stream = read_parquet_stream(job.spark, str(landing_dir), schema)

    def land(self, rows):
        pq.write_table(
            make_arrow_table(rows, self.schema), self.folder / f"{uuid4().hex}.parquet"
        )

    def deliver(self, rows):
        self.land(rows)
        self.job.follow(self.stream)
        return to_multiset(self.job.result())

    def deliver_twice(self, rows):
        self.land(rows)
        run_with_crash_before_checkpoint(self.job, self.stream)
        return to_multiset(self.job.result())


def run_with_crash_before_checkpoint(job, stream_df):
    """Crash between a batch's writes and its checkpoint, then restart so Spark reprocesses it."""
    original_process = job.process

    def process_then_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise Stopped

    job.process = process_then_crash
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.follow(stream_df)
    job.process = original_process
    job.follow(stream_df)


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def test_hourly_counts_include_late_orders_and_recover_from_crash(
    spark, state, landing
):
    harness = StreamHarness(HourlyDemandJob(spark, state, SINCE), landing, ORDERS)
    earlier_ts = parse_timestamp("2021-01-05 10:00")
    later_ts = parse_timestamp("2021-03-01 08:00")
    assert harness.deliver([make_order(None, earlier_ts)]) == to_multiset([])
    assert harness.deliver(
        [make_order(1, later_ts), make_order(2, earlier_ts)]
    ) == to_multiset([(1, 1, earlier_ts, 1), (1, 1, later_ts, 1)])
    assert harness.deliver_twice([make_order(2, "2021-01-05 10:59")]) == to_multiset(
        [(1, 1, earlier_ts, 2), (1, 1, later_ts, 1)]
    )


def test_stale_change_event_does_not_restore_deleted_order(
    spark, state, landing, monkeypatch
):
    snapshot_df = make_df(
        spark,
        [make_order(1, "2021-01-05 10:00")] * 2 + [make_order(2, "2021-01-06 10:00")],
    )
    job = NetDailyDemandJob(spark, state, SINCE, snapshot_df)
    harness = StreamHarness(job, landing, ORDER_CHANGES)
    expected_after_delete = to_multiset([(1, 1, date(2021, 1, 6), 1)])
    assert (
        harness.deliver_twice(
            [make_change_event(5, "delete", make_order(1, None, None, None))]
        )
        == expected_after_delete
    )
    assert (
        harness.deliver(
            [make_change_event(4, "update", make_order(1, "2021-01-07 10:00"))]
        )
        == expected_after_delete
    )

    harness.land([make_change_event(6, "insert", make_order(1, "2021-01-06 12:00"))])
    inject_failure(monkeypatch, job.demand.counts, "replace")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.follow(harness.stream)
    restarted_job = NetDailyDemandJob(spark, state, SINCE, snapshot_df)
    restarted_job.follow(harness.stream)
    assert to_multiset(restarted_job.result()) == to_multiset(
        [(1, 1, date(2021, 1, 6), 2)]
    )


def test_trend_lines_update_with_each_batch(spark, state, landing):
    lookup_df = make_df(spark, [(1, "Arden"), (1, "Arden"), (2, None)], BRANCH_CITIES)
    job = CityTrendJob(spark, state, RunSettings(date(2021, 1, 27), SINCE), lookup_df)
    harness = StreamHarness(job, landing, ORDERS)
    ignored_orders = [
        make_order(8, "2021-01-25 00:00"),
        make_order(9, "2021-01-05 10:00", branch=2),
    ]
    assert harness.deliver(
        [make_order(1, "2021-01-12 10:00")] * 3 + ignored_orders
    ) == to_multiset([("Arden", 1, 6, 0, 2)])
    assert harness.deliver_twice(
        [make_order(2, "2021-01-24 23:59")] * 6
    ) == to_multiset([("Arden", 1, 18, 6, -6)])


def test_overrun_alert_is_raised_above_threshold_and_updated(spark, state, landing):
    forecasts = [("2021-01-04", 9), ("2021-01-05", 1), ("2021-01-05", 3)]
    history = [
        make_forecast_row(run, "2021-01-06", 10, value) for run, value in forecasts
    ]
    job = OverrunAlertJob(spark, state, SINCE, make_df(spark, history, FORECAST))
    harness = StreamHarness(job, landing, ORDERS)
    hour = parse_timestamp("2021-01-06 10:00")
    run_date = date(2021, 1, 5)
    assert harness.deliver(
        [make_order(1, hour)] * 6 + [make_order(2, "2021-01-06 11:00")] * 50
    ) == to_multiset([])
    assert harness.deliver_twice([make_order(3, hour)]) == to_multiset(
        [(1, 1, hour, 7, 3, run_date)]
    )
    assert harness.deliver([make_order(4, hour)] * 2) == to_multiset(
        [(1, 1, hour, 9, 3, run_date)]
    )


def test_newer_run_overwrites_only_overlapping_dates(spark, state, landing):
    harness = StreamHarness(LatestForecastJob(spark, state), landing, FORECAST)
    old_rows = [
        make_forecast_row("2021-01-04", day, None, 20)
        for day in ("2021-01-20", "2021-01-21")
    ]
    new_rows = [
        make_forecast_row("2021-01-14", "2021-01-20", hour, 2) for hour in (9, 10)
    ]
    assert harness.deliver(old_rows) == to_multiset(old_rows)
    assert harness.deliver_twice(new_rows[:1]) == to_multiset(
        [new_rows[0], old_rows[1]]
    )
    lower_duplicate = make_forecast_row("2021-01-14", "2021-01-20", 9, 1)
    assert harness.deliver([new_rows[1], lower_duplicate, *old_rows]) == to_multiset(
        [*new_rows, old_rows[1]]
    )


def test_ingests_each_export_file_exactly_once(spark, state, landing):
    landing.mkdir()
    job = ExportIngestJob(spark, state)
    stream_df = read_line_stream(spark, str(landing))
    # The file contents are synthetic; the malformed number is deliberate.
    (landing / "a.txt").write_bytes(
        b"order_id;ready_ts\r\n1;2021-01-05 10:00:00;1;1;;\r\n\r\n"
    )
    job.follow(stream_df)
    (landing / "b 1+1%.txt").write_text("x;;1;1;;\n2;;1;1;;двор\n", encoding="utf-8")
    run_with_crash_before_checkpoint(job, stream_df)
    ready_ts = parse_timestamp("2021-01-05 10:00")
    assert to_multiset(job.result()) == to_multiset(
        [
            ("a.txt", 3, 2, 0, 1, ready_ts, ready_ts),
            ("b 1+1%.txt", 2, 0, 1, 1, None, None),
        ]
    )
    loaded_df = job.loader.orders.read().select("order_id", "remark")
    assert to_multiset(loaded_df) == to_multiset([(1, None), (2, "двор")])
    assert to_multiset(job.loader.quarantine.read()) == to_multiset(
        [("b 1+1%.txt", "x;;1;1;;", "order_id")]
    )


def test_retrains_forest_only_on_demand_drift(spark, state, landing, tmp_path):
    def make_steady_orders(days, orders_per_day):
        timestamps = [datetime(2021, 1, 4, 10) + timedelta(day) for day in days]
        return [
            make_order(1, ts, created=ts)
            for ts in timestamps
            for _ in range(orders_per_day)
        ]

    history = ParquetHistory(spark, str(tmp_path / "history"))
    run = RunSettings(date(2021, 1, 5), SINCE)
    lookup_df = make_df(spark, [(1, "Arden")], BRANCH_CITIES)
    job = RetrainingJob(
        spark, state, run, lookup_df, history, ForestSettings(trees=3, max_depth=4)
    )
    harness = StreamHarness(job, landing, ORDERS)
    harness.deliver(
        make_steady_orders(range(15), 4)
        + [make_order(None, None, created="2999-01-01")]
    )
    harness.deliver(make_steady_orders(range(15, 22), 4))
    assert harness.deliver_twice(make_steady_orders(range(22, 30), 10)) == to_multiset(
        [
            (0, date(2021, 1, 18), 0, 28, 1.0, "no_forecast", 285),
            (1, date(2021, 1, 25), 28, 28, 0.0, "on_track", 0),
            (2, date(2021, 2, 2), 28, 70, 0.6, "drifted", 285),
        ]
    )
    harness.deliver(make_steady_orders([2], 1))
    late_batch_check = job.result().filter("batch_id = 3").first()
    assert late_batch_check.check_date == date(2021, 2, 2)
    assert history.run_dates() == {date(2021, 1, 18), date(2021, 2, 2)}
    assert history.read().count() == 2 * 285


def test_records_drift_check_for_batch_without_created_ts(
    spark, state, landing, tmp_path
):
    history = ParquetHistory(spark, str(tmp_path / "history"))
    lookup_df = make_df(spark, [], BRANCH_CITIES)
    job = RetrainingJob(
        spark, state, RunSettings(date(2021, 1, 5), SINCE), lookup_df, history
    )
    checks = StreamHarness(job, landing, ORDERS).deliver(
        [make_order(1, "2021-01-04 10:00")]
    )
    assert checks == to_multiset([(0, None, None, None, None, "no_clock", 0)])


def test_ingest_quarantines_bom_lines_and_handles_all_line_endings(
    spark, state, landing
):
    landing.mkdir()
    # The file contents are synthetic.
    files = {
        "a": "\ufeff1;;;;;\n2;;;;;\n",
        "b": "\ufeff3;;;;;",
        "c": "4;;;;;\r5;;;;;\r\n6;;;;;\r",
    }
    for name, content in files.items():
        (landing / name).write_bytes(content.encode())
    job = ExportIngestJob(spark, state)
    job.follow(read_line_stream(spark, str(landing)))
    assert to_multiset(job.result().select("file_name", "n_lines")) == to_multiset(
        [("a", 2), ("b", 1), ("c", 3)]
    )
    assert to_multiset(job.loader.quarantine.read()) == to_multiset(
        [("a", "\ufeff1;;;;;", "order_id"), ("b", "\ufeff3;;;;;", "order_id")]
    )


def test_replay_delivers_each_row_once_in_arrival_order(spark, state):
    class BatchRecorder(StreamJob):
        batches = []

        def process(self, batch_df, batch_id):
            self.batches.append(sorted(row.order_id for row in batch_df.collect()))

        def result(self):
            return self.batches

    rows = [
        make_order(day, None, created=datetime(2021, 1, day)) for day in range(6, 0, -1)
    ]
    batches = replay(
        BatchRecorder(spark, state),
        make_df(spark, [*rows, make_order(0, None)]),
        "created_ts",
    )
    assert batches == [[0, 1, 2], [3, 4], [5, 6]]
