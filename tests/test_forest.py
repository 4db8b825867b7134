"""Random forest tests on synthetic demand with a known pattern and edge-case rows."""

import json
import logging
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod

from branchcast import ForestSettings, ModelError, RunSettings
from branchcast.analytics.backtests import replay_runs
from branchcast.models import evaluation
from branchcast.models.bootstrap import draws, poisson_cdf
from branchcast.models.city_forest import score_by_city
from branchcast.models.evaluation import Holdout
from branchcast.models.features import FEATURES
from branchcast.models.forest import forest_week, train_forest
from branchcast.models.leaderboard import build_leaderboard
from branchcast.models.out_of_bag import out_of_bag_score
from branchcast.models.saved import load_forest, save_forest, predict_with_saved_forest
from branchcast.operators.horizon import repeat_weekly
from branchcast.operators.panel import DemandPanel, pack_days
from branchcast.plans import models
from branchcast.schemas import BIGINT, BRANCH_CITIES, INT, LOCAL_TIME, SERIES, schema_of
from tests.support import to_multiset, make_df, to_pandas_df

RUN = RunSettings(run_date=date(2024, 2, 12), since=date(2024, 1, 1))
COMPACT = ForestSettings(trees=5, max_depth=8)
DEEP = ForestSettings(trees=12)
WITH_FOREST_PRESETS = pytest.mark.parametrize(
    "settings", [COMPACT, DEEP], ids=["compact", "deep"]
)
COUNTS_SCHEMA = schema_of(
    branch_id=BIGINT, service_type_id=INT, ready_ts=LOCAL_TIME, order_count=BIGINT
)

# Branch 2 maps to two cities, branch 5 has no city, and branch 6 has only a future order.
CITY_LOOKUP = [
    (1, "Arden"),
    (2, "Arden"),
    (2, "Brook"),
    (3, "Brook"),
    (4, "Cove"),
    (6, "Idle"),
]


def synthetic_demand(branch, service, weekday, hour):
    """Return branch * service from 09:00 to 18:59 (doubled on weekends), and 0 otherwise."""
    return branch * service * (9 <= hour) * (hour <= 18) * (1 + (weekday > 5))


def make_panel_from_counts(spark, counts, lookup):
    return DemandPanel.from_days(
        pack_days(make_df(spark, counts, COUNTS_SCHEMA)),
        make_df(spark, lookup, BRANCH_CITIES),
        RUN,
    )


def make_synthetic_panel(spark, extra_counts=()):
    hours = [datetime(2024, 1, 1) + timedelta(hours=n) for n in range(6 * 168)]
    counts = [
        (
            branch,
            service,
            ts,
            synthetic_demand(branch, service, ts.isoweekday(), ts.hour),
        )
        for branch in range(1, 6)
        for service in (1, 2)
        for ts in hours
        if 9 <= ts.hour <= 18
    ]
    counts += [(6, 1, datetime(2024, 2, 20, 9), 1), *extra_counts]
    return make_panel_from_counts(spark, counts, CITY_LOOKUP)


@pytest.fixture(scope="module")
def panel(spark):
    return make_synthetic_panel(spark)


@pytest.fixture(scope="module")
def spiked(spark):
    """Return the synthetic panel with a demand spike at branch 1 in the last week."""
    return make_synthetic_panel(spark, [(1, 1, datetime(2024, 2, 7, 12), 100_000)])


@pytest.fixture(scope="module")
def forest(panel):
    return train_forest(panel, COMPACT)


def test_unlimited_depth_is_capped_with_warning_and_model_is_usable(
    spark, panel, tmp_path, caplog
):
    deep_forest = train_forest(panel, ForestSettings(trees=2))
    assert "Lowering the depth to 30" in caplog.text
    assert sum(deep_forest.importances().values()) == pytest.approx(1)
    save_forest(spark, deep_forest, str(tmp_path))
    assert load_forest(spark, str(tmp_path)).settings.max_depth == 30


def test_forest_distinguishes_high_cardinality_branch_ids(spark):
    branches = range(3000)
    hours = [datetime(2024, 2, 11, hour) for hour in range(16)]
    counts = [(branch, 1, ts, branch) for branch in branches for ts in hours]
    large_panel = make_panel_from_counts(
        spark, counts, [(branch, "Arden") for branch in branches]
    )
    week_df = forest_week(large_panel, ForestSettings(trees=1, sample_fraction=1.0))
    assert to_multiset(
        week_df.select("branch_id", "predicted").distinct()
    ) == to_multiset(zip(branches, branches))


def test_multi_city_branch_is_trained_on_both_cities(spark):
    hours = [datetime(2024, 1, 1) + timedelta(hours=n) for n in range(6 * 168)]
    lookup = [(1, "Arden")] * 3 + [(1, "Brook")]
    multi_city_panel = make_panel_from_counts(
        spark, [(1, 1, ts, 10) for ts in hours], lookup
    )
    week_pdf = to_pandas_df(
        forest_week(multi_city_panel, replace(DEEP, min_leaf_rows=200))
    )
    assert week_pdf.raw_prediction.between(19, 21).all()


@WITH_FOREST_PRESETS
def test_forest_recovers_synthetic_pattern(panel, settings, caplog):
    with caplog.at_level(logging.WARNING):
        week_pdf = to_pandas_df(forest_week(panel, settings))
    assert (
        replace(settings, max_depth=settings.max_depth or 30).describe() in caplog.text
    )
    assert len(week_pdf) == 7 * 2 * 168
    assert week_pdf.raw_prediction.between(0, 16).all()
    known_pdf = week_pdf[week_pdf.branch_id <= 4]
    expected = synthetic_demand(
        known_pdf.branch_id,
        known_pdf.service_type_id,
        known_pdf.weekday,
        known_pdf.hour,
    )
    assert (known_pdf.predicted == expected).mean() > 0.99
    assert week_pdf[week_pdf.branch_id == 6].predicted.sum() == 0
    by_slot = week_pdf.groupby(
        ["branch_id", "service_type_id", "forecast_date", "hour"]
    )
    assert by_slot.raw_prediction.nunique().max() == 1


@WITH_FOREST_PRESETS
@pytest.mark.parametrize("partitions", [3, 13])
def test_predictions_do_not_depend_on_session_config(
    spark, spiked, settings, partitions
):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", partitions)
    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    other_panel = make_synthetic_panel(
        other_session, [(1, 1, datetime(2024, 2, 7, 12), 100_000)]
    )
    assert to_multiset(forest_week(spiked, settings)) == to_multiset(
        forest_week(other_panel, settings)
    )


def test_repeating_scored_week_matches_scoring_full_horizon(spiked):
    week_df = spiked.first_week_hours()
    for model in (train_forest(spiked, COMPACT), train_forest(spiked, DEEP)):
        repeated_df = repeat_weekly(model.score(week_df), RUN.last_day)
        assert to_multiset(repeated_df) == to_multiset(
            model.score(repeat_weekly(week_df, RUN.last_day))
        )


@WITH_FOREST_PRESETS
def test_holdout_counts_do_not_leak_into_training(panel, spiked, settings):
    base_df, spiked_df = (
        evaluation.score_holdout(Holdout(p), settings) for p in (panel, spiked)
    )
    assert to_multiset(base_df.drop("order_count", "r2")) == to_multiset(
        spiked_df.drop("order_count", "r2")
    )
    assert base_df.count() == 6 * 2 * 168
    assert base_df.first().r2 > 0.99 > 0.01 > spiked_df.first().r2


@WITH_FOREST_PRESETS
def test_oob_prediction_excludes_trees_trained_on_the_row(spiked, settings):
    oob_pdf = to_pandas_df(out_of_bag_score(spiked, settings))
    assert len(oob_pdf) == spiked.training_rows
    assert oob_pdf.oob_trees.mean() / settings.trees == pytest.approx(0.449, abs=0.01)
    assert (oob_pdf.oob_prediction.isna() == (oob_pdf.oob_trees == 0)).all()
    (spike,) = oob_pdf[oob_pdf.order_count > 16].itertuples()
    assert spike.oob_prediction <= 16 < oob_pdf.oob_prediction.max()
    scored_pdf = oob_pdf.dropna()
    mse = ((scored_pdf.oob_prediction - scored_pdf.order_count) ** 2).mean()
    assert oob_pdf.r2.unique() == pytest.approx(
        [1 - mse / scored_pdf.order_count.var(ddof=0)]
    )


def test_r2_is_null_when_all_counts_are_equal(spark):
    df = spark.range(3).select(lit(2).alias("order_count"), col("id").alias("guess"))
    assert evaluation.with_r2(df, "guess").first().r2 is None


def test_city_forest_is_trained_only_on_its_own_city(spark, panel):
    modified_panel = make_synthetic_panel(
        spark, [(4, 1, datetime(2024, 1, 31, 12), 500)]
    )
    before_df, after_df = (
        evaluation.score_holdout_by_city(Holdout(p), COMPACT)
        for p in (panel, modified_panel)
    )
    assert to_multiset(before_df.where("city != 'Cove'")) == to_multiset(
        after_df.where("city != 'Cove'")
    )
    summary_df = after_df.groupBy("city", "city_training_rows").agg(
        F.max("raw_prediction")
    )
    row_counts, max_predictions = zip(
        *(row[1:] for row in sorted(summary_df.collect()))
    )
    assert row_counts == (3360, 3360, 1680, 1680)
    assert (
        max_predictions[:2] == (8, 12)
        and max_predictions[2] > 16
        and max_predictions[3] == 0
    )


def test_large_city_is_fitted_as_a_single_model(spark):
    """No split is allowed, so every prediction is the mean of all the training rows."""
    time_bounds = [datetime(2024, 1, 1), datetime(2024, 2, 11, 23)]
    counts = [(branch, 1, ts, 1) for branch in range(130) for ts in time_bounds]
    counts += [(129, 1, time_bounds[0] + timedelta(hours=n), 130) for n in range(840)]
    city_panel = make_panel_from_counts(
        spark, counts, [(branch, "Arden") for branch in range(130)]
    )
    scored_df = evaluation.score_holdout_by_city(
        Holdout(city_panel), ForestSettings(trees=3, min_leaf_rows=60_000)
    )
    ((row_count, prediction),) = to_multiset(
        scored_df.select("city_training_rows", "raw_prediction")
    )
    assert row_count == 130 * 840 > 100_000
    assert prediction == pytest.approx(1, abs=0.08)


def test_city_trees_match_exhaustive_split_search(spark):
    def sum_squared_errors(pdf):
        return ((pdf.order_count - pdf.order_count.mean()) ** 2).sum()

    def predict(pdf, test_row, depth):
        candidate_splits = [
            (f, (a + b) / 2) for f in FEATURES for a, b in pairwise(sorted(set(pdf[f])))
        ]
        if depth == 0 or not candidate_splits:
            return pdf.order_count.mean()
        feature, threshold = min(
            candidate_splits,
            key=lambda c: sum(
                sum_squared_errors(g) for _, g in pdf.groupby(pdf[c[0]] <= c[1])
            ),
        )
        return predict(
            pdf[(pdf[feature] <= threshold) == (test_row[feature] <= threshold)],
            test_row,
            depth - 1,
        )

    feature_cols = [
        pmod(F.hash("id", lit(name)), lit(4)).alias(name) for name in FEATURES
    ]
    label_col = pmod(F.hash("id"), lit(100_000)).alias("order_count")
    training_df = spark.range(400).select(
        "id", (col("id") % 2).cast("string").alias("city"), *feature_cols, label_col
    )
    settings = ForestSettings(trees=1, max_depth=2)
    sample_pdf = to_pandas_df(training_df.withColumn("draws", draws(0, settings)))
    sample_pdf = sample_pdf.loc[sample_pdf.index.repeat(sample_pdf.draws)].reset_index()
    for row in score_by_city(
        training_df, training_df.where("id < 12"), settings
    ).collect():
        assert row.raw_prediction == pytest.approx(
            predict(sample_pdf[sample_pdf.city == row.city], row, 2)
        )


def test_poisson_tail_is_not_truncated():
    assert sum(
        1 - cumulative_prob for cumulative_prob in poisson_cdf(0.8)
    ) == pytest.approx(0.8, abs=1e-13)


def test_feature_importance_ranks_predictive_features_first(panel):
    rows = (
        evaluation.compute_feature_importance(panel, COMPACT)
        .orderBy("importance_rank")
        .collect()
    )
    assert (rows[0].feature, rows[-1].feature) == ("hour", "week_index")
    assert sum(row.importance for row in rows) == pytest.approx(1)
    totals = panel.training_table().agg(count("*"), F.sum("order_count")).first()
    assert {(row.training_rows, row.label_total) for row in rows} == {tuple(totals)}


def test_grid_search_breaks_ties_with_simplest_model(panel):
    results_df = evaluation.run_grid_search(
        Holdout(panel), replace(COMPACT, trees=2), [2, 12], [1, 2]
    )
    by_params = {
        (row.max_depth, row.min_leaf_rows): row for row in results_df.collect()
    }
    assert [params for params, row in by_params.items() if row.is_best] == [(12, 2)]
    assert (
        by_params[12, 1].rmse
        == 0
        < by_params[2, 1].rmse
        < by_params[2, 1].baseline_rmse
    )
    assert (by_params[2, 1].n_train, by_params[2, 1].n_test) == (12 * 5 * 168, 12 * 168)


def test_backtest_trains_only_on_data_before_run_date(panel, spiked):
    model = partial(forest_week, settings=DEEP)
    run_dates = [RUN.day(-14), RUN.day(-7)]
    base_df, spiked_df = (replay_runs(p, run_dates, model) for p in (panel, spiked))
    assert to_multiset(base_df.drop("actual")) == to_multiset(spiked_df.drop("actual"))
    assert spiked_df.count() == 2 * 12 * 32
    mismatches_df = spiked_df.where(
        (col("forecast_date") < RUN.run_date) & expr("forecast != actual")
    )
    assert to_multiset(
        mismatches_df.select("branch_id", "lead_days", "forecast", "actual")
    ) == to_multiset([(1, 9, 10, 100_010), (1, 2, 10, 100_010)])


def test_decision_stump_ranks_last_on_leaderboard(panel):
    forests = {"deep": DEEP, "stump": ForestSettings(trees=1, max_depth=1)}
    leaderboard = build_leaderboard(Holdout(panel), forests).collect()
    assert len(leaderboard) == 2 * 4
    for row in leaderboard:
        assert (row.model_rank == 4) == (row.daily_wape > 0) == (row.model == "stump")


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (models.forest_out_of_bag_score, [*SERIES, "hour_ts"]),
        (models.forest_feature_importance, ["feature"]),
        (
            partial(models.forest_settings_search, depths=[2]),
            ["max_depth", "min_leaf_rows"],
        ),
    ],
    ids=["out of bag", "importance", "search"],
)
def test_diagnostics_handle_messy_input(spark, messy_dir, query, key):
    result_pdf = to_pandas_df(
        query(spark, messy_dir, forest=ForestSettings(trees=2, max_depth=3))
    )
    assert len(result_pdf) > 1 and not result_pdf.duplicated(key).any()
    assert (
        result_pdf.drop(columns="oob_prediction", errors="ignore")
        .notna()
        .all(axis=None)
    )


def test_forest_save_and_load_round_trip(spark, panel, forest, tmp_path):
    save_forest(spark, forest, str(tmp_path))
    loaded = load_forest(spark, str(tmp_path))
    assert replace(loaded, model=None) == replace(forest, model=None)
    assert loaded.trained_through == datetime(2024, 2, 11, 23)
    later_panel = panel.on(RUN.day(7))
    assert to_multiset(predict_with_saved_forest(loaded, later_panel)) == to_multiset(
        predict_with_saved_forest(forest, later_panel)
    )
    with pytest.raises(ModelError, match="cannot forecast"):
        predict_with_saved_forest(loaded, panel.on(RUN.day(-1)))
    with pytest.raises(ModelError, match="already holds"):
        save_forest(spark, forest, str(tmp_path))


def test_loading_invalid_model_raises_descriptive_error(spark, forest, tmp_path):
    with pytest.raises(ModelError, match="missing"):
        load_forest(spark, str(tmp_path))
    forest.model.save(str(tmp_path / "trees"))
    with pytest.raises(ModelError, match="half-written"):
        load_forest(spark, str(tmp_path))
    (tmp_path / "model.json").write_text(json.dumps({"settings": {}}))
    with pytest.raises(ModelError, match="damaged"):
        load_forest(spark, str(tmp_path))
