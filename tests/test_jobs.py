"""Test batch job output after failures, interruptions and reruns."""

from datetime import date

import pytest

from branchcast import RunSettings, WriteError
from branchcast.jobs import compaction
from branchcast.jobs.counts import HOUR, IDS_PER_STRIPE, NetDemand
from branchcast.jobs.exports import ExportLoader
from branchcast.jobs.orders import (
    INVALID_ORDERS_SCHEMA,
    merge_changes,
    open_order_table,
    validate_orders,
)
from branchcast.jobs.release import RELEASE_CHECKS_SCHEMA, release_forecast
from branchcast.schemas import EXPORT_LINES, FORECAST, ORDER_CHANGES
from branchcast.sources.parquet import DataFolder, ParquetSource
from branchcast.sources.tables import ParquetHistory
from tests.support import (
    Stopped,
    parse_timestamp,
    to_multiset,
    make_change_event,
    make_forecast_row,
    make_df,
    make_order,
    inject_failure,
    write_input_tables,
)

RUN = RunSettings(run_date=date(2021, 1, 15), since=date(2021, 1, 1))
ORDERS = [
    make_order(1, "2021-01-04 10:00", created="2021-01-03 12:00"),
    make_order(1, "2021-01-04 10:00", created="2021-01-03 12:00"),
    make_order(2, "2021-01-12 10:00"),
    make_order(
        3, "2021-01-12 11:00", branch=2, created="2021-01-14 00:00", remark="late"
    ),
    make_order(None, "2021-01-01 09:00"),
]
PARTIAL_RUN = [make_forecast_row("2021-01-15", "2021-01-15", 0, 99)]
OLDER_RUN = [
    make_forecast_row("2021-01-12", "2021-01-30", None, value) for value in (1, 1, 3)
]
CHANGES = [
    make_change_event(3, "update", make_order(1, "2021-01-20 08:00")),
    make_change_event(1, "delete", make_order(1, None, None, None)),
    make_change_event(2, "insert", make_order(7, "2021-01-12 10:30")),
    *[make_change_event(4, "update", make_order(None, "2021-01-12 10:30"))] * 2,
]


@pytest.fixture
def data(spark, tmp_path):
    tables = {"delivery_orders": ORDERS, "branch_cities": [(1, "Arden")]}
    return DataFolder(spark, write_input_tables(tmp_path / "data", **tables))


@pytest.fixture
def history(spark, tmp_path):
    table = ParquetHistory(spark, str(tmp_path / "history"))
    table.append(make_df(spark, OLDER_RUN + PARTIAL_RUN, FORECAST))
    return table


def test_compacted_history_is_readable_as_parquet_history(spark, history, tmp_path):
    path = str(tmp_path / "compact")
    table = compaction.compact_history(history.read(), path)
    assert to_multiset(table.read(["2021-01-12"])) == to_multiset([(*OLDER_RUN[-1], 3)])
    assert to_multiset(ParquetHistory(spark, path).read()) == to_multiset(
        OLDER_RUN[-1:] + PARTIAL_RUN
    )


def test_invalid_orders_are_quarantined_once_with_all_columns(spark, data, tmp_path):
    path = str(tmp_path / "quarantine")
    for _ in range(2):
        counts_df = validate_orders(
            spark, RUN, data.order_source, data.city_source, path
        )
    assert sum(row.n_rows for row in counts_df.collect()) == len(ORDERS)
    assert to_multiset(
        ParquetSource(path).read(spark, INVALID_ORDERS_SCHEMA)
    ) == to_multiset([(*ORDERS[3], "no_city"), (*ORDERS[4], "no_order_id")])


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = open_order_table(spark, str(tmp_path / "orders"))
    quarantine_path = str(tmp_path / "quarantine")
    table.append(make_df(spark, ORDERS))
    original_folders = table.folders()
    changes_df = make_df(spark, CHANGES, ORDER_CHANGES)

    inject_failure(monkeypatch, table, "_publish")
    with pytest.raises(Stopped):
        merge_changes(table, changes_df, quarantine_path)
    assert to_multiset(table.read()) == to_multiset(ORDERS)
    monkeypatch.undo()

    for _ in range(2):
        merge_changes(table, changes_df, quarantine_path)
        assert to_multiset(table.read()) == to_multiset(
            [*ORDERS[2:], CHANGES[0][3:], CHANGES[2][3:]]
        )
        assert to_multiset(
            ParquetSource(quarantine_path).read(spark, ORDER_CHANGES)
        ) == to_multiset(CHANGES[-1:])
    assert table.folders() == original_folders != []

    merge_changes(
        table,
        make_df(
            spark, [make_change_event(9, "delete", make_order(7, None))], ORDER_CHANGES
        ),
        quarantine_path,
    )
    assert to_multiset(table.read(["2021-01-04", "2021-01-18"])) == to_multiset(
        [CHANGES[0][3:]]
    )
    with pytest.raises(WriteError, match="compact"):
        table.append(make_df(spark, ORDERS))
    table.compact()
    assert table.current().delta is None
    assert to_multiset(table.read()) == to_multiset([*ORDERS[2:], CHANGES[0][3:]])


def test_small_change_feed_skips_snapshot_and_unaffected_buckets(
    spark, tmp_path, monkeypatch
):
    snapshot_df = make_df(
        spark, [make_order(n * IDS_PER_STRIPE, "2021-01-04 10:00") for n in range(5)]
    )
    NetDemand(snapshot_df, str(tmp_path), HOUR, RUN.since).settle()
    unreadable_df = snapshot_df.filter("assert_true(order_id < rand() - 1) IS NULL")
    demand = NetDemand(unreadable_df, str(tmp_path), HOUR, RUN.since)
    original_read = demand.journal.read
    scanned_partitions = set()
    monkeypatch.setattr(
        demand.journal,
        "read",
        lambda names: scanned_partitions.update(names) or original_read(names),
    )
    changes_df = make_df(
        spark,
        [make_change_event(1, "delete", make_order(3 * IDS_PER_STRIPE, None))],
        ORDER_CHANGES,
    )
    assert to_multiset(
        demand.apply(changes_df).select("old_count", "new_count")
    ) == to_multiset([(5, 4)])
    assert scanned_partitions == {"3", "none"}


def test_run_deviating_from_last_week_is_quarantined(spark, history, tmp_path):
    daily_orders = [make_order(day, f"2021-01-{day:02} 10:00") for day in range(1, 15)]
    data_dir = write_input_tables(
        tmp_path / "steady", delivery_orders=daily_orders, branch_cities=[(1, "Arden")]
    )
    data = DataFolder(spark, data_dir)
    quarantine_path = str(tmp_path / "held")
    stale_run = RUN.on(RUN.day(7))
    tables = data.order_source, data.city_source, history, quarantine_path
    checks = [
        release_forecast(spark, run, *tables, forest=None).first()
        for run in (RUN, stale_run)
    ]
    assert checks == [
        (RUN.run_date, 1, 7, 7, False, True),
        (stale_run.run_date, 1, 7, 0, True, False),
    ]
    assert history.read().count() == len(OLDER_RUN + PARTIAL_RUN) + 285
    assert (
        ParquetHistory(spark, f"{quarantine_path}/runs")
        .read([stale_run.run_date])
        .count()
        == 285
    )
    assert (
        ParquetSource(f"{quarantine_path}/checks")
        .read(spark, RELEASE_CHECKS_SCHEMA)
        .collect()
        == checks[1:]
    )


def test_change_feed_updates_counts_idempotently(spark, tmp_path):
    demand = NetDemand(make_df(spark, ORDERS), str(tmp_path), HOUR, RUN.since)
    changes_df = make_df(spark, CHANGES, ORDER_CHANGES)
    assert to_multiset(
        demand.apply(changes_df).drop("branch_id", "service_type_id")
    ) == to_multiset(
        [
            (parse_timestamp("2021-01-04 10:00"), 2, 0),
            (parse_timestamp("2021-01-12 10:00"), 1, 2),
            (parse_timestamp("2021-01-20 08:00"), 0, 1),
        ]
    )
    assert demand.apply(changes_df).isEmpty()
    assert to_multiset(
        demand.counts.read().select("hour_ts", "order_count")
    ) == to_multiset(
        [
            (parse_timestamp("2021-01-12 10:00"), 2),
            (parse_timestamp("2021-01-12 11:00"), 1),
            (parse_timestamp("2021-01-20 08:00"), 1),
        ]
    )


def test_interrupted_load_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    # Both lines are synthetic; the second is deliberately truncated.
    lines_df = make_df(
        spark, [(1, "a.txt", "5;;1;1;;hi"), (2, "a.txt", "6;;1")], EXPORT_LINES
    )
    loader = ExportLoader(spark, str(tmp_path))
    inject_failure(monkeypatch, loader.quarantine, "append")
    with pytest.raises(Stopped):
        loader.load(lines_df, batch=0)
    monkeypatch.undo()
    loader.load(lines_df, batch=0)
    assert to_multiset(loader.orders.read()) == to_multiset(
        [(1, "a.txt", 5, None, 1, 1, None, "hi")]
    )
    assert to_multiset(loader.quarantine.read()) == to_multiset(
        [(2, "a.txt", "6;;1", "field_count")]
    )
