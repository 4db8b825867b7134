"""Test the demand panel's order filtering and its coverage of series and hours."""

from datetime import date

import pytest

from branchcast import NoTrainingRowsError, RunSettings
from branchcast.operators.orders import live_orders
from branchcast.operators.panel import DemandPanel
from branchcast.schemas import BRANCH_CITIES, SERIES
from branchcast.sources.parquet import DataFolder
from tests.support import parse_timestamp, to_multiset, make_df, make_order

RUN = RunSettings(run_date=date(2024, 1, 4), since=date(2024, 1, 1))


def make_panel_from_orders(spark, orders, lookup=((1, "Arden"),)):
    return DemandPanel.from_orders(
        make_df(spark, orders), make_df(spark, lookup, BRANCH_CITIES), RUN
    )


def test_hourly_counts_include_rows_with_id_between_start_and_cutoff(spark):
    orders = [
        make_order(1, "2023-12-31 23:59:59"),
        make_order(2, "2024-01-01 00:00:00"),
        make_order(3, "2024-01-02 10:00:00"),
        make_order(3, "2024-01-02 10:59:59"),
        make_order(None, "2024-01-02 10:30:00"),
        make_order(4, "2024-01-02 11:00:00"),
        make_order(5, "2024-01-02 11:00:00", cancelled="2024-01-09"),
        make_order(6, "2024-01-02 11:00:00", branch=None),
        make_order(7, "2024-01-02 11:00:00", service=None),
        make_order(8, None),
        make_order(9, "2024-01-04 00:00:00"),
    ]
    training_df = make_panel_from_orders(spark, orders).training_table()
    assert training_df.count() == 3 * 24
    assert to_multiset(
        training_df.filter("order_count > 0").select("hour_ts", "order_count")
    ) == to_multiset(
        [
            (parse_timestamp("2024-01-01 00:00"), 1),
            (parse_timestamp("2024-01-02 10:00"), 2),
            (parse_timestamp("2024-01-02 11:00"), 1),
        ]
    )


def test_city_lookup_join_can_double_count_fan_out_or_drop_branches(spark):
    orders = [make_order(branch, "2024-01-03 23:10", branch) for branch in (1, 2, 3)]
    orders.append(make_order(4, "2024-01-20 09:00", branch=4, service=2))
    lookup = [
        (1, "Arden"),
        (1, "Arden"),
        (2, "Arden"),
        (2, "arden"),
        (4, ""),
        (5, "Idle"),
    ]
    panel = make_panel_from_orders(spark, orders, lookup)
    totals_df = panel.training_table().groupBy(*SERIES).sum("order_count")
    first_service_totals = [
        (1, "Arden", 1, 2),
        (2, "Arden", 1, 1),
        (2, "arden", 1, 1),
        (4, "", 1, 0),
    ]
    assert to_multiset(totals_df) == to_multiset(
        first_service_totals + [(*row[:2], 2, 0) for row in first_service_totals]
    )
    assert (panel.n_series, panel.n_located_series, panel.training_rows) == (
        10,
        8,
        8 * 24,
    )


def test_hours_after_last_order_are_not_zero_filled(spark):
    panel = make_panel_from_orders(spark, [make_order(1, "2024-01-02 14:20")])
    hours = sorted(row.hour_ts for row in panel.training_table().collect())
    assert (hours[0], hours[-1]) == (
        parse_timestamp("2024-01-02 00:00"),
        parse_timestamp("2024-01-02 14:00"),
    )
    assert len(hours) == panel.training_hours == 15


@pytest.mark.parametrize(
    ("orders", "reason"),
    [
        ([], "no live order"),
        ([make_order(1, "2024-01-04 08:00")], "no live order"),
        ([make_order(1, "2024-01-02 08:00", branch=2)], "has a city"),
    ],
)
def test_empty_training_table_raises_descriptive_error(spark, orders, reason):
    with pytest.raises(NoTrainingRowsError, match=reason):
        make_panel_from_orders(spark, orders).training_table()


def test_live_orders_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    live_orders(DataFolder(spark, sample_dir).orders(), RUN.since).explain("formatted")
    plan = capsys.readouterr().out
    assert "IsNull(cancel_ts)" in plan
    assert "GreaterThanOrEqual(ready_ts,2024-01-01T00:00)" in plan
    assert "remark" not in plan
