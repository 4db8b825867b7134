"""Tests for trend lines, growth factors and published forecasts against hand-computed values."""

from dataclasses import replace
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from branchcast import RunSettings
from branchcast.models.robust_trend import fit_robust_trends
from branchcast.operators.panel import DemandPanel
from branchcast.operators.publish import published_forecast
from branchcast.operators.trend import fit_trends, growth_factors
from branchcast.schemas import BIGINT, BOOLEAN, BRANCH_CITIES, INT, TEXT, schema_of
from tests.support import make_df, make_order

WEEKLY_SCHEMA = schema_of(
    city=TEXT,
    service_type_id=INT,
    week_index=INT,
    total_orders=BIGINT,
    is_complete=BOOLEAN,
)
RUN = RunSettings(run_date=date(2024, 1, 22), since=date(2024, 1, 1))
WEEKLY_TOTALS_STRATEGY = st.lists(st.integers(0, 10**16), min_size=2, max_size=30)

# Case name -> (five-week trend, expected growth factors).
GROWTH_CASES = {
    "rising": ([28, 35, 42, 49, 56], [0, 1.25, 1.5, 1.75, 2]),
    "unused service": ([0, 0, 0, 0, 0], [0, 0, 0, 0, 0]),
    "crosses zero": ([20, 5, -10, -25, -40], [0, 0.25, -0.5, -1.25, -2]),
    "lands on zero": ([20, 10, 0, -10, -20], [0, 0.5, 0, 0, 0]),
    "negative base": ([-10, -20, -30, -40, -50], [0, 2, 3, 4, 5]),
    "zero base": ([0, 10, 20, 30, 40], [0, 1, 1, 1, 1]),
}


def make_weekly_totals_df(spark, totals_by_city):
    rows = [
        (str(city), 1, week, total, True)
        for city, totals in totals_by_city.items()
        for week, total in enumerate(totals, start=1)
    ]
    return make_df(spark, rows, WEEKLY_SCHEMA)


def publish_stub_predictions(spark, orders, run=RUN):
    """Return published hourly and daily rows for a stub predicting 4 orders at 10:00, else 0."""
    lookup_df = make_df(spark, [(1, "Arden")], BRANCH_CITIES)
    panel = DemandPanel.from_orders(make_df(spark, orders), lookup_df, run)
    prediction_col = when(col("hour") == 10, 4).otherwise(0).cast("long")
    published = published_forecast(
        panel, panel.first_week_hours().withColumn("predicted", prediction_col)
    )
    published = published.orderBy("forecast_date", "hour").collect()
    return [
        [row for row in published if row.detail_level == level]
        for level in ("hourly", "daily")
    ]


def make_growing_orders():
    """Build 1, 2 and 3 orders per day in weeks 1-3, plus one cancelled and one future order."""
    days = [day for day in range(1, 22) for _ in range((day + 6) // 7)]
    return [
        make_order(order_id, datetime(2024, 1, day, 10, 15))
        for order_id, day in enumerate(days)
    ] + [
        make_order(98, "2024-01-10 10:15", cancelled="2024-01-10 09:00"),
        make_order(99, "2024-01-23 10:15"),
    ]


def test_linear_growth_scales_only_daily_rows(spark):
    hourly, daily = publish_stub_predictions(spark, make_growing_orders())
    assert [(row.forecast_date, row.hour, row.forecast) for row in hourly] == [
        (RUN.day(lead), hour, 4 * (hour == 10))
        for lead in range(11)
        for hour in range(24)
    ]
    assert [row.forecast_date for row in daily] == [
        RUN.day(lead) for lead in range(11, 32)
    ]
    assert [row.forecast for row in daily] == [5] * 3 + [6] * 7 + [7] * 7 + [8] * 4
    assert {(row.hour, row.run_date) for row in daily} == {(None, RUN.run_date)}


def test_hourly_and_daily_horizons_follow_settings(spark):
    run = replace(RUN, horizon_days=42, hourly_days=7, blend_days=0)
    hourly, daily = publish_stub_predictions(spark, make_growing_orders(), run)
    assert len(hourly) == 168
    assert [row.forecast for row in daily] == [
        n for n in (5, 6, 7, 8, 9) for _ in range(7)
    ]


def test_forecast_is_not_scaled_without_complete_week(spark):
    _, daily = publish_stub_predictions(
        spark, [make_order(1, "2024-01-23 10:00")], RUN.on(date(2024, 1, 24))
    )
    assert [row.forecast for row in daily] == [4] * 21


def test_branch_without_city_has_only_hourly_rows(spark):
    hourly, daily = publish_stub_predictions(
        spark, [make_order(1, "2024-01-02 10:00", branch=2)]
    )
    assert (len(hourly), len(daily)) == (264, 0)


def test_growth_factor_edge_cases(spark):
    trends_df = fit_trends(
        make_weekly_totals_df(
            spark, {name: case[0] for name, case in GROWTH_CASES.items()}
        )
    )
    rows = growth_factors(trends_df, 1, 5).orderBy("week_index").collect()
    for name, (expected_trend, expected_growth) in GROWTH_CASES.items():
        assert [row.trend for row in rows if row.city == name] == expected_trend
        assert [row.growth for row in rows if row.city == name] == expected_growth


def test_single_week_produces_flat_trend(spark):
    trend = fit_trends(make_weekly_totals_df(spark, {"Arden": [10]})).first()
    assert (trend.n_weeks, trend.slope, trend.intercept) == (1, 0, 10)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(WEEKLY_TOTALS_STRATEGY, min_size=10, max_size=20))
def test_trends_match_exact_least_squares(spark, city_totals):
    for trend in fit_trends(
        make_weekly_totals_df(spark, dict(enumerate(city_totals)))
    ).collect():
        totals = city_totals[int(trend.city)]
        mean_x, mean_y = Fraction(len(totals) + 1, 2), Fraction(
            sum(totals), len(totals)
        )
        centered_x = [week - mean_x for week in range(1, len(totals) + 1)]
        slope = sum(dx * y for dx, y in zip(centered_x, totals)) / sum(
            dx * dx for dx in centered_x
        )
        assert trend.slope == pytest.approx(float(slope), rel=1e-14, abs=0)
        assert trend.intercept == pytest.approx(
            float(mean_y - slope * mean_x), rel=1e-14, abs=0
        )


def test_robust_trend_limits_influence_of_outlier_week(spark):
    totals = [100 + 10 * week for week in range(1, 16)] + [0]
    trends_df = fit_robust_trends(
        make_weekly_totals_df(spark, {"holiday": totals, "single": [7]})
    ).orderBy("city")
    holiday_fit, single_week_fit = trends_df.collect()
    ols_slope = np.polyfit(range(1, 17), totals, 1)[0]
    assert abs(holiday_fit.slope - 10) < abs(ols_slope - 10) / 3
    assert (
        single_week_fit.threshold,
        single_week_fit.slope,
        single_week_fit.intercept,
    ) == (1, 0, 7)
