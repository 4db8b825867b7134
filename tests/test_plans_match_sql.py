"""Test each query that can be expressed in SQL against its DuckDB reference query."""

import re

import pytest

from branchcast.plans import (
    demand,
    forecast,
    orders,
)
from tests.support import parse_timestamp, count_spark_jobs, get_physical_plan

STAGES = [
    forecast.run_bounds,
    forecast.hourly_demand_panel,
    forecast.seasonal_mean_predictions,
    forecast.weekly_city_totals,
    forecast.trend_adjusted_forecast,
]


def get_query_name(query):
    return query.__name__


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(forecast.training_table, 3)],
)
def test_no_unnecessary_shuffles(spark, messy_dir, query, shuffles):
    assert (
        get_physical_plan(query(spark, messy_dir)).count("Exchange hashpartitioning")
        == shuffles
    )


def test_forecast_sizes_and_bounds_trigger_no_extra_spark_jobs(spark, messy_dir):
    assert (
        count_spark_jobs(
            spark, lambda: forecast.trend_adjusted_forecast(spark, messy_dir).collect()
        )
        < 26
    )
