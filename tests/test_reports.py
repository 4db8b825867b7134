"""Tests for analytics reports on small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest

from branchcast import RunSettings
from branchcast.analytics import accuracy, patterns
from branchcast.analytics.attribution import attribute_changes
from branchcast.analytics.calendar import build_demand_calendar
from branchcast.models.smoothing import smoothed_forecast
from branchcast.operators.panel import DemandPanel
from branchcast.schemas import BRANCH_CITIES, FORECAST
from tests.support import to_multiset, make_forecast_row, make_df, make_order

RUN = RunSettings(run_date=date(2021, 1, 15), since=date(2021, 1, 1))


def january(day):
    return date(2021, 1, day)


def make_daily_orders(counts_by_day, **fields):
    """Build the given number of orders at 10:00 for each given day of January."""
    timestamps = [
        datetime(2021, 1, day, 10)
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]
    return [make_order(1, ts, **fields) for ts in timestamps]


def test_hourly_skill_uses_week_before_run_as_baseline(spark):
    rows = [
        make_forecast_row("2021-01-08", "2021-01-12", 10, value) for value in (4, 6)
    ]
    orders_df = make_df(spark, make_daily_orders({5: 1, 12: 5}))
    skill_df = accuracy.compute_hourly_skill(
        make_df(spark, rows, FORECAST), orders_df, RUN
    )
    assert to_multiset(skill_df) == to_multiset([(1, 10, 1, 1.0, 4.0, 0.25)])


def test_accuracy_by_lead_time_includes_days_without_orders(spark):
    rows = [
        make_forecast_row("2021-01-01", "2021-01-12", None, 3, branch)
        for branch in (1, 2)
    ]
    errors_df = accuracy.compute_accuracy_by_lead_time(
        make_df(spark, rows, FORECAST), make_df(spark, make_daily_orders({12: 7})), RUN
    )
    assert errors_df.first() == pytest.approx(
        (1, 11, 2, 6, 7, -0.5, 3.5, 12.5**0.5, 1.0)
    )


def test_revisions_compare_daily_totals_across_detail_levels(spark):
    rows = [make_forecast_row("2021-01-01", "2021-01-16", None, -4)]
    rows += [
        make_forecast_row("2021-01-08", "2021-01-16", hour, 3) for hour in (9, 10, 10)
    ]
    revisions_df = accuracy.compute_forecast_revisions(make_df(spark, rows, FORECAST))
    assert to_multiset(revisions_df) == to_multiset(
        [(1, 1, january(16), january(8), january(1), 6, -4, 10, 2.5)]
    )


def test_finds_demand_gaps_of_at_least_three_days(spark):
    rows = make_daily_orders({4: 1, 7: 1, 11: 1})
    assert to_multiset(
        patterns.find_demand_gaps(make_df(spark, rows), RUN)
    ) == to_multiset(
        [
            (1, january(1), january(3), 3, "before_first_order"),
            (1, january(8), january(10), 3, "pause"),
            (1, january(12), january(14), 3, "after_last_order"),
        ]
    )


def test_demand_spike_updates_level_trend_and_weekday_seasonality(spark):
    orders_df = make_df(
        spark, make_daily_orders(dict.fromkeys(range(1, 14), 5) | {14: 15})
    )
    forecast_by_date = dict(
        smoothed_forecast(orders_df, RUN).select("forecast_date", "forecast").collect()
    )
    assert forecast_by_date[january(15)] == pytest.approx(7 + 0.04)
    assert forecast_by_date[january(21)] == pytest.approx(7 + 7 * 0.04 + 0.8)


def test_iso_week_53_has_no_match_in_next_year(spark):
    lookup_df = make_df(spark, [(1, "Arden")], BRANCH_CITIES)
    panel = DemandPanel.from_orders(
        make_df(spark, make_daily_orders({3: 2, 5: 1})), lookup_df, RUN
    )
    assert to_multiset(
        row[3:] for row in build_demand_calendar(panel).collect()
    ) == to_multiset(
        [
            (2020, 53, 7, january(3), None, 2),
            (2021, 1, 1, january(4), date(2022, 1, 3), 0),
            (2021, 1, 2, january(5), date(2022, 1, 4), 1),
        ]
    )


def test_attributes_changes_to_series_or_prediction_effect(spark):
    rows = make_daily_orders({1: 2, 8: 6}) + make_daily_orders(
        {8: 4}, branch=2, created="2021-01-08"
    )
    lookup_df = make_df(spark, [(1, "Arden"), (2, "Brook")], BRANCH_CITIES)
    changes_df = attribute_changes(
        make_df(spark, rows), lookup_df, RUN, earlier=january(8)
    )
    effect_cols = "total_change", "series_effect", "prediction_effect", "growth_effect"
    first_day_df = changes_df.filter("forecast_date = run_date").select(
        "branch_id", *effect_cols
    )
    assert to_multiset(first_day_df) == to_multiset([(1, 2, 0, 2, 0), (2, 2, 2, 0, 0)])
