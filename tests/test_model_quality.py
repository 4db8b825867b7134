"""Model quality tests on realistic data: each model must beat a simple baseline on held-out rows."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from branchcast.operators.publish import published_forecast
from branchcast.plans import (
    demand,
    demand_sql,
    forecast_sql,
    models,
    publishing,
    streams,
)
from branchcast.plans.defaults import RUN, load_panel
from branchcast.schemas import BRANCH_SERVICE, SERIES
from tests.support import to_multiset, to_pandas_df, run_sql

HOUR_KEY = [*SERIES, "hour_ts"]
HELD_OUT_FROM = pd.Timestamp(RUN.day(-7))


@pytest.fixture(scope="module")
def training(sample_dir):
    pdf = run_sql(forecast_sql.TRAINING_TABLE, sample_dir).to_pandas()
    return pdf.assign(forecast_date=pdf.hour_ts.dt.date)


@pytest.fixture(scope="module")
def day_totals(training):
    return training.groupby(
        [*SERIES, "forecast_date"], as_index=False
    ).order_count.sum()


def mean_squared_error(errors):
    return float((errors**2).mean())


def assert_covers_the_last_week(actual_pdf, training):
    columns = [*HOUR_KEY, "order_count"]
    expected_pdf = training[training.hour_ts >= HELD_OUT_FROM]
    assert to_multiset(actual_pdf[columns].to_numpy()) == to_multiset(
        expected_pdf[columns].to_numpy()
    )


def assert_fits_recent_weeks(scored_pdf, training):
    timestamps = scored_pdf.hour_ts.dt
    slots_pdf = scored_pdf.assign(
        weekday=timestamps.dayofweek + 1, hour=timestamps.hour
    )
    slots_pdf = slots_pdf[[*SERIES, "weekday", "hour", "predicted"]].drop_duplicates()
    recent_pdf = training[training.hour_ts >= pd.Timestamp(RUN.day(-28))]
    joined_pdf = recent_pdf.merge(slots_pdf, validate="many_to_one")
    assert len(joined_pdf) == len(recent_pdf)
    assert mean_squared_error(
        joined_pdf.predicted - joined_pdf.order_count
    ) < recent_pdf.order_count.var(ddof=0)
    assert scored_pdf.raw_prediction.between(0, training.order_count.max()).all()
    assert (scored_pdf.predicted == scored_pdf.raw_prediction.round()).all()


@pytest.mark.parametrize(
    "query", [models.forest_hourly_predictions, models.full_depth_forest_predictions]
)
def test_forest_predictions(spark, sample_dir, training, query):
    scored_pdf = to_pandas_df(query(spark, sample_dir))
    baseline_pdf = run_sql(
        forecast_sql.SEASONAL_MEAN_PREDICTIONS, sample_dir
    ).to_pandas()
    key_cols = [*HOUR_KEY, "week_index"]
    assert to_multiset(scored_pdf[key_cols].to_numpy()) == to_multiset(
        baseline_pdf[key_cols].to_numpy()
    )
    assert_fits_recent_weeks(scored_pdf, training)


def test_scoring_with_week_old_saved_forest(spark, sample_dir, training):
    scored_pdf = to_pandas_df(models.saved_forest_scoring(spark, sample_dir))
    assert (scored_pdf.groupby(SERIES, dropna=False).size() == 264).all()
    assert (scored_pdf.raw_prediction == scored_pdf.unsaved_prediction).all()
    assert (scored_pdf.trained_through == HELD_OUT_FROM - timedelta(hours=1)).all()
    assert_fits_recent_weeks(scored_pdf, training)


def test_daily_run_is_reproducible_from_first_week_predictions(spark, sample_dir):
    forecast_df = publishing.daily_forecast_run(spark, sample_dir)
    panel = load_panel(spark, sample_dir, RUN)
    join_keys = [*BRANCH_SERVICE, "forecast_date", "hour"]
    predictions_df = forecast_df.selectExpr(
        *join_keys, "forecast AS predicted"
    ).distinct()
    first_week_df = panel.first_week_hours().join(predictions_df, join_keys)
    assert to_multiset(forecast_df) == to_multiset(
        published_forecast(panel, first_week_df)
    )
    assert forecast_df.count() == 264 * panel.n_series + 21 * panel.n_located_series


@pytest.mark.parametrize("query", [models.forest_holdout_score, models.city_forests])
def test_forests_beat_mean_baseline_on_holdout_week(spark, sample_dir, training, query):
    scored_pdf = to_pandas_df(query(spark, sample_dir))
    assert_covers_the_last_week(scored_pdf, training)
    assert mean_squared_error(
        scored_pdf.raw_prediction - scored_pdf.order_count
    ) < scored_pdf.order_count.var(ddof=0)


def test_rolling_backtest_beats_mean_baseline(spark, sample_dir, day_totals):
    backtest_pdf = to_pandas_df(models.forest_rolling_backtest(spark, sample_dir))
    joined_pdf = backtest_pdf.merge(day_totals, how="left")
    assert sorted(map(str, joined_pdf.run_date.unique())) == [
        "2020-11-13",
        "2020-11-27",
        "2020-12-11",
    ]
    assert (joined_pdf.actual == joined_pdf.order_count).all()
    assert (joined_pdf.groupby(["run_date", *SERIES]).lead_days.nunique() == 32).all()
    for _, near_term_pdf in joined_pdf[joined_pdf.lead_days <= 10].groupby("run_date"):
        assert mean_squared_error(
            near_term_pdf.forecast - near_term_pdf.actual
        ) < near_term_pdf.actual.var(ddof=0)


def test_lag_model_beats_seasonal_naive_baseline(spark, sample_dir, training):
    scored_pdf = to_pandas_df(models.lagged_demand_model(spark, sample_dir))
    assert_covers_the_last_week(scored_pdf, training)
    for lag_days in (7, 14, 21, 28):
        lagged_pdf = scored_pdf[HOUR_KEY].assign(
            hour_ts=scored_pdf.hour_ts - timedelta(lag_days)
        )
        assert list(lagged_pdf.merge(training, how="left").order_count) == list(
            scored_pdf[f"lag_{lag_days}"]
        )
    assert (scored_pdf.raw_prediction >= 0).all()
    actuals = scored_pdf.order_count
    assert mean_squared_error(scored_pdf.raw_prediction - actuals) < mean_squared_error(
        scored_pdf.lag_7 - actuals
    )


def test_leaderboard_scores_all_models_on_same_hours(spark, sample_dir, training):
    leaderboard_pdf = to_pandas_df(models.model_leaderboard(spark, sample_dir))
    is_held_out = training.hour_ts >= HELD_OUT_FROM
    by_slot = training[~is_held_out].groupby(
        [*BRANCH_SERVICE, "weekday", "hour"], as_index=False
    )
    scored_pdf = training[is_held_out].merge(by_slot.agg(guess=("order_count", "mean")))
    for service, service_pdf in scored_pdf.groupby("service_type_id"):
        ranked_pdf = leaderboard_pdf[
            leaderboard_pdf.service_type_id == service
        ].sort_values("hourly_rmse")
        assert list(ranked_pdf.model_rank) == [1, 2, 3, 4] and set(
            ranked_pdf.n_hours
        ) == {len(service_pdf)}
        assert ranked_pdf.hourly_rmse.max() < service_pdf.order_count.std(ddof=0)
        baseline = ranked_pdf.set_index("model").loc["seasonal_mean"]
        errors_pdf = service_pdf.assign(
            miss=service_pdf.guess.round() - service_pdf.order_count
        )
        total_abs_error = (
            errors_pdf.groupby([*SERIES, "forecast_date"]).miss.sum().abs().sum()
        )
        assert baseline.hourly_rmse**2 == pytest.approx(
            mean_squared_error(service_pdf.guess - service_pdf.order_count)
        )
        assert baseline.daily_wape == pytest.approx(
            total_abs_error / service_pdf.order_count.sum()
        )


def test_prediction_intervals_cover_holdout_week(spark, sample_dir, day_totals):
    def pinball_loss(estimates, quantile):
        errors = intervals_pdf.actual - estimates
        return np.maximum(quantile * errors, (quantile - 1) * errors).sum()

    intervals_pdf = to_pandas_df(models.daily_forecast_intervals(spark, sample_dir))
    is_train = day_totals.forecast_date < RUN.day(-7)
    assert to_multiset(intervals_pdf.iloc[:, :5].to_numpy()) == to_multiset(
        day_totals[~is_train].to_numpy()
    )
    assert (
        (0 <= intervals_pdf.p10)
        & (intervals_pdf.p10 <= intervals_pdf.p50)
        & (intervals_pdf.p50 <= intervals_pdf.p90)
    ).all()
    assert (intervals_pdf.actual < intervals_pdf.p10).mean() <= 0.25 and (
        intervals_pdf.actual > intervals_pdf.p90
    ).mean() <= 0.25
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    train_counts = day_totals[is_train].order_count
    assert sum(
        pinball_loss(intervals_pdf[name], quantile)
        for name, quantile in quantiles.items()
    ) < sum(
        pinball_loss(train_counts.quantile(quantile), quantile)
        for quantile in quantiles.values()
    )


def test_drift_check_runs_for_every_batch(spark, sample_dir):
    checks = (
        streams.stream_forest_retraining(spark, sample_dir)
        .orderBy("batch_id")
        .collect()
    )
    assert [check.batch_id for check in checks] == [0, 1, 2]
    assert (checks[0].finding, checks[-1].check_date) == ("no_forecast", RUN.run_date)
    assert all(
        (check.run_rows > 0) == (check.finding != "on_track") for check in checks
    )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_pdf = run_sql(demand_sql.EXACT_DISTINCT_ORDERS, data_dir).to_pandas()
    exact_counts = {row[:3]: row[3] for row in exact_pdf.itertuples(index=False)}
    approx_counts = {
        row[:3]: row[3]
        for row in demand.approx_distinct_orders(spark, data_dir).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=2)


def test_cancellation_risk_beats_base_rate(spark, sample_dir):
    scored_pdf = to_pandas_df(models.order_cancellation_risk(spark, sample_dir))
    assert scored_pdf.cancel_probability.between(0, 1).all()
    from_clause = (
        "FROM delivery_orders WHERE ready_ts BETWEEN '2020-09-21' AND '2021-01-01'"
    )
    base_rate = run_sql(
        f"SELECT count(cancel_ts) / count(*) {from_clause}", sample_dir
    )[0][0].as_py()
    labeled_pdf = scored_pdf[scored_pdf.ready_ts < pd.Timestamp(RUN.run_date)]
    errors = labeled_pdf.cancel_probability - labeled_pdf.is_cancelled
    assert mean_squared_error(errors) < mean_squared_error(
        base_rate - labeled_pdf.is_cancelled
    )
    assert abs(errors.mean()) <= 0.02
