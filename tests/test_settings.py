"""Tests for settings and schema validation."""

from datetime import date, datetime

import pytest

from branchcast import ForestSettings, RunSettings, SchemaError, SettingsError
from branchcast.schemas import (
    BIGINT,
    BRANCH_CITIES,
    DOUBLE,
    INT,
    TEXT,
    check_schema,
    schema_of,
)

VALID_SETTINGS = {"run_date": date(2021, 1, 15), "since": date(2020, 9, 21)}


@pytest.mark.parametrize(
    "change",
    [
        {"run_date": "2021-01-15"},
        {"run_date": datetime(2021, 1, 15, 6)},
        {"since": date(2021, 1, 15)},
        {"hourly_days": 6},
        {"horizon_days": 10},
        {"blend_days": -1},
        {"blend_days": 33},
    ],
    ids=str,
)
def test_rejects_invalid_run_settings(change):
    with pytest.raises(SettingsError):
        RunSettings(**VALID_SETTINGS | change)


@pytest.mark.parametrize(
    "change",
    [
        {"trees": 0},
        {"trees": 2.5},
        {"max_depth": 0},
        {"min_leaf_rows": 0},
        {"sample_fraction": 1.1},
    ],
    ids=str,
)
def test_rejects_invalid_forest_settings(change):
    with pytest.raises(SettingsError):
        ForestSettings(**change)


def test_default_horizon_is_32_days():
    assert RunSettings(**VALID_SETTINGS).last_day == date(2021, 2, 15)


def test_describe_flags_reduced_forest():
    assert "600 trees of unlimited depth" in ForestSettings().describe()
    assert "reduced" not in ForestSettings().describe()
    assert "reduced" in ForestSettings(trees=20).describe()
    assert "reduced" in ForestSettings(max_depth=30).describe()


def test_check_schema_accepts_narrower_integers_and_extra_columns():
    check_schema(
        schema_of(note=TEXT, city=TEXT, branch_id=INT), BRANCH_CITIES, "lookup"
    )


def test_check_schema_reports_all_mismatches_in_one_error():
    with pytest.raises(SchemaError) as exc_info:
        check_schema(
            schema_of(branch_id=DOUBLE, town=BIGINT),
            BRANCH_CITIES,
            "lookup",
            exact=True,
        )
    assert str(exc_info.value) == (
        "lookup: column branch_id is double, not bigint; "
        "column city is missing; column town is not expected"
    )
