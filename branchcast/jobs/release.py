"""Automated daily forecast run, validated against last week's demand before it is published."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from branchcast.functions.numbers import zero_if_null
from branchcast.jobs.forecast import forecast_demand, read_panel
from branchcast.operators.panel import DemandPanel
from branchcast.schemas import BIGINT, BOOLEAN, DATE, schema_of
from branchcast.settings import ForestSettings, RunSettings
from branchcast.sources.parquet import Source
from branchcast.sources.scratch import materialize
from branchcast.sources.tables import ForecastHistory, ParquetHistory, Table

RELEASE_CHECKS_SCHEMA = schema_of(
    run_date=DATE,
    branch_id=BIGINT,
    forecast_total=BIGINT,
    recent_demand=BIGINT,
    is_suspect=BOOLEAN,
    is_released=BOOLEAN,
)
SUSPECT_FACTOR = 2

log = logging.getLogger(__name__)


def check_branch_forecasts(panel: DemandPanel, forecasts: DataFrame) -> DataFrame:
    """Compare each branch's forecast for the next week with last week's demand.

    A branch is flagged as suspect if either total exceeds ``SUSPECT_FACTOR`` times the other.
    """
    run = panel.run
    next_week = forecasts.filter(col("forecast_date") <= run.day(6)).groupBy(
        "run_date", "branch_id"
    )
    last_week = panel.past_days.filter(col("ready_date") >= run.day(-7)).groupBy(
        "branch_id"
    )
    forecast_total = col("forecast_total")
    demand = zero_if_null("recent_demand")
    is_suspect = (forecast_total > SUSPECT_FACTOR * demand) | (
        demand > SUSPECT_FACTOR * forecast_total
    )
    return (
        next_week.agg(F.sum("forecast").alias("forecast_total"))
        .join(
            last_week.agg(F.sum("day_count").alias("recent_demand")),
            "branch_id",
            "left",
        )
        .withColumns({"recent_demand": demand, "is_suspect": is_suspect})
    )


def release_forecast(
    spark: SparkSession,
    run: RunSettings,
    orders: Source,
    cities: Source,
    history: ForecastHistory,
    held_path: str,
    forest: ForestSettings | None = ForestSettings(),
) -> DataFrame:
    """Append the whole run to the history unless most branches are suspect.

    A held run is written to the ``runs`` and ``checks`` tables under ``held_path``. In both cases,
    the check results are returned with ``RELEASE_CHECKS_SCHEMA``.
    """
    panel = read_panel(spark, run, orders, cities)
    forecasts = materialize(forecast_demand(panel, forest))
    checks = materialize(check_branch_forecasts(panel, forecasts))
    n_suspect, n_branches = checks.agg(count_if("is_suspect"), count("*")).first()
    is_released = 2 * n_suspect <= n_branches
    checks = checks.withColumn("is_released", lit(is_released)).select(
        *RELEASE_CHECKS_SCHEMA.names
    )
    if is_released:
        history.append(forecasts)
        log.info("Released the run of %s", run.run_date)
    else:
        ParquetHistory(spark, f"{held_path}/runs").replace_run(forecasts, run.run_date)
        held_checks = Table(
            spark, f"{held_path}/checks", RELEASE_CHECKS_SCHEMA, col("run_date")
        )
        held_checks.replace(checks, [str(run.run_date)])
        log.warning(
            "Held back %s: %d of %d branches suspect",
            run.run_date,
            n_suspect,
            n_branches,
        )
    return checks
