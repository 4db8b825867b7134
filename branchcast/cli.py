"""Command-line interface with one subcommand per job.

Specify a table as a path or as ``<jdbc url>#<table>``.
"""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from branchcast import schemas
from branchcast.analytics.attribution import attribute_changes
from branchcast.errors import ForecastError, SettingsError
from branchcast.jobs.compaction import compact_history
from branchcast.jobs.counts import HOUR, NetDemand
from branchcast.jobs.forecast import backfill, run_forecast
from branchcast.jobs.orders import merge_changes, open_order_table, validate_orders
from branchcast.jobs.release import release_forecast
from branchcast.jobs.saved_model import run_saved_model, train_model
from branchcast.session import build_session
from branchcast.settings import ForestSettings, RunSettings
from branchcast.sources.jdbc import JdbcHistory, JdbcTable
from branchcast.sources.parquet import ParquetSource, Source
from branchcast.sources.tables import ForecastHistory, ParquetHistory
from branchcast.streaming.demand import CityTrendJob, HourlyDemandJob, NetDailyDemandJob
from branchcast.streaming.exports import ExportIngestJob, read_line_stream
from branchcast.streaming.job import read_parquet_stream
from branchcast.streaming.retraining import RetrainingJob
from branchcast.streaming.serving import LatestForecastJob, OverrunAlertJob

DATE_OPTION = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
OPTIONS = {
    "run-date": {
        **DATE_OPTION,
        "required": False,
        "help": "first day to forecast; today by default",
    },
    "earlier": {**DATE_OPTION, "help": "date of the run to compare with"},
    "since": {**DATE_OPTION, "help": "ignore orders ready before this day"},
    "through": {**DATE_OPTION, "help": "last run date to make up"},
    "horizon-days": {"type": int, "default": RunSettings.horizon_days},
    "hourly-days": {"type": int, "default": RunSettings.hourly_days},
    "blend-days": {"type": int, "default": RunSettings.blend_days},
    "trees": {"type": int, "default": ForestSettings.trees},
    "max-depth": {"type": int, "help": "unlimited by default"},
    "min-leaf-rows": {"type": int, "default": ForestSettings.min_leaf_rows},
    "sample-fraction": {"type": float, "default": ForestSettings.sample_fraction},
    "seed": {"type": int, "default": ForestSettings.seed},
    "baseline": {
        "action": "store_true",
        "help": "predict by seasonal means, without a forest",
    },
    "restart": {
        "action": "store_true",
        "help": "replace the rows stored for the run date",
    },
    "compact": {
        "action": "store_true",
        "help": "also fold all changes so far into the table",
    },
    "connections": {
        "type": int,
        "default": JdbcTable.connections,
        "help": "most per database",
    },
    "holidays": {
        "help": "calendar of days whose effect is taken out of what is learned"
    },
    "held": {"required": True, "help": "folder for runs that are held back"},
    "orders": {"required": True, "help": "the order table"},
    "cities": {"required": True, "help": "the branch-to-city lookup"},
    "history": {"required": True, "help": "the forecast history"},
    "changes": {"required": True, "help": "the change feed"},
    "model": {"required": True, "help": "folder of the saved forest"},
    "quarantine": {"required": True, "help": "folder for faulty rows"},
    "target": {"required": True, "help": "folder that the job writes to"},
    "landing": {"required": True, "help": "folder in which new files arrive"},
    "every": {
        "help": "keep running at an interval such as '5 minutes'; by default, catch up once"
    },
}
RUN_OPTIONS = "run-date since horizon-days hourly-days blend-days"
FOREST_OPTIONS = "trees max-depth min-leaf-rows sample-fraction seed"
PUBLISH_OPTIONS = f"cities history {RUN_OPTIONS} {FOREST_OPTIONS} baseline"
STREAM_OPTIONS = "landing target every"


def _build_jdbc_table(
    args: Namespace, location: str, partition_column: str | None
) -> JdbcTable:
    url, _, table = location.rpartition("#")
    if not (url and table):
        raise SettingsError("a database table is given as <jdbc url>#<table>")
    return JdbcTable(
        url, table, split_by=partition_column, connections=args.connections
    )


def _source(
    args: Namespace, location: str, partition_column: str | None = None
) -> Source:
    if location.startswith("jdbc:"):
        return _build_jdbc_table(args, location, partition_column)
    return ParquetSource(location)


def _open_history(spark: SparkSession, args: Namespace) -> ForecastHistory:
    if args.history.startswith("jdbc:"):
        return JdbcHistory(spark, _build_jdbc_table(args, args.history, "branch_id"))
    return ParquetHistory(spark, args.history)


def _build_sources(args: Namespace) -> tuple[Source, Source]:
    return _source(args, args.orders, "order_id"), _source(args, args.cities)


def _build_run_settings(args: Namespace) -> RunSettings:
    return RunSettings(
        args.run_date, args.since, args.horizon_days, args.hourly_days, args.blend_days
    )


def _build_forest_settings(args: Namespace) -> ForestSettings | None:
    if getattr(args, "baseline", False):
        return None
    return ForestSettings(
        args.trees, args.max_depth, args.min_leaf_rows, args.sample_fraction, args.seed
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Train on all orders, forecast and append the run to the history."""
    run = _build_run_settings(args)
    history = _open_history(spark, args)
    holidays = _source(args, args.holidays) if args.holidays else None
    run_forecast(
        spark,
        run,
        *_build_sources(args),
        history,
        _build_forest_settings(args),
        args.restart,
        holidays,
    )


def _release(spark: SparkSession, args: Namespace) -> None:
    """Forecast, validate the run against last week's demand, then publish or hold it."""
    run = _build_run_settings(args)
    history = _open_history(spark, args)
    checks = release_forecast(
        spark,
        run,
        *_build_sources(args),
        history,
        args.held,
        _build_forest_settings(args),
    )
    if not checks.filter("NOT is_released").isEmpty():
        raise ForecastError(f"the run of {run.run_date} was held back in {args.held}")


def _attribute(spark: SparkSession, args: Namespace) -> None:
    """Write an attribution of the changes in daily forecasts since an earlier run."""
    orders, cities = _build_sources(args)
    tables = orders.read(spark, schemas.RECORDED_ORDERS), cities.read(
        spark, schemas.BRANCH_CITIES
    )
    attribute_changes(*tables, _build_run_settings(args), args.earlier).write.parquet(
        args.target
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill runs missing from the history, starting at the run date."""
    history = _open_history(spark, args)
    backfill(
        spark,
        _build_run_settings(args),
        args.through,
        *_build_sources(args),
        history,
        _build_forest_settings(args),
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a forest and save it."""
    train_model(
        spark,
        _build_run_settings(args),
        *_build_sources(args),
        _build_forest_settings(args),
        args.model,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Forecast with a saved forest and append the run to the history."""
    run_saved_model(
        spark,
        _build_run_settings(args),
        *_build_sources(args),
        _open_history(spark, args),
        args.model,
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine invalid orders and print the row count for each status."""
    counts = validate_orders(
        spark, _build_run_settings(args), *_build_sources(args), args.quarantine
    )
    for status, n_rows in sorted(counts.groupBy("status").sum("n_rows").collect()):
        print(f"{status}\t{n_rows}")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a change feed into an order table, initializing it from the orders if needed."""
    table = open_order_table(spark, args.target)
    if not table.exists():
        table.append(_source(args, args.orders, "order_id").read(spark, schemas.ORDERS))
    changes = _source(args, args.changes, "change_seq").read(
        spark, schemas.ORDER_CHANGES
    )
    merge_changes(table, changes, args.quarantine)
    if args.compact:
        table.compact()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply a change feed to the stored hourly counts of an order snapshot."""
    snapshot = ParquetSource(args.orders).read(spark, schemas.ORDER_FACTS)
    changes = _source(args, args.changes, "change_seq").read(
        spark, schemas.ORDER_CHANGES
    )
    changed_counts = NetDemand(snapshot, args.target, HOUR, args.since).apply(changes)
    print(f"changed hours\t{changed_counts.count()}")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the history without the duplicates left by reruns."""
    history = _source(args, args.history, "branch_id").read(spark, schemas.FORECAST)
    compact_history(history, args.target)


def _stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Update hourly counts as orders arrive."""
    orders = read_parquet_stream(spark, args.landing, schemas.ORDER_FACTS)
    HourlyDemandJob(spark, args.target, args.since).follow(orders, args.every)


def _stream_changes(spark: SparkSession, args: Namespace) -> None:
    """Update the daily demand of an order snapshot as changes arrive."""
    snapshot = ParquetSource(args.orders).read(spark, schemas.ORDER_FACTS)
    changes = read_parquet_stream(spark, args.landing, schemas.ORDER_CHANGES)
    NetDailyDemandJob(spark, args.target, args.since, snapshot).follow(
        changes, args.every
    )


def _stream_trends(spark: SparkSession, args: Namespace) -> None:
    """Update city trend lines as orders arrive."""
    lookup = _source(args, args.cities).read(spark, schemas.BRANCH_CITIES)
    orders = read_parquet_stream(spark, args.landing, schemas.ORDER_FACTS)
    CityTrendJob(spark, args.target, _build_run_settings(args), lookup).follow(
        orders, args.every
    )


def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Write an alert when incoming orders far exceed the forecast."""
    history = _source(args, args.history, "branch_id").read(spark, schemas.FORECAST)
    orders = read_parquet_stream(spark, args.landing, schemas.ORDER_FACTS)
    OverrunAlertJob(spark, args.target, args.since, history).follow(orders, args.every)


def _stream_serving(spark: SparkSession, args: Namespace) -> None:
    """Update a table of the latest forecasts as runs arrive."""
    runs = read_parquet_stream(spark, args.landing, schemas.FORECAST)
    LatestForecastJob(spark, args.target).follow(runs, args.every)


def _stream_exports(spark: SparkSession, args: Namespace) -> None:
    """Ingest text exports of orders as they arrive."""
    ExportIngestJob(spark, args.target).follow(
        read_line_stream(spark, args.landing), args.every
    )


def _stream_retraining(spark: SparkSession, args: Namespace) -> None:
    """Publish a new run whenever incoming orders drift from the forecast."""
    lookup = _source(args, args.cities).read(spark, schemas.BRANCH_CITIES)
    run = _build_run_settings(args)
    history = _open_history(spark, args)
    orders = read_parquet_stream(spark, args.landing, schemas.RECORDED_ORDERS)
    job = RetrainingJob(
        spark, args.target, run, lookup, history, _build_forest_settings(args)
    )
    job.follow(orders, args.every)


COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "forecast": (_forecast, f"orders {PUBLISH_OPTIONS} restart holidays"),
    "release": (_release, f"orders {PUBLISH_OPTIONS} held"),
    "attribute": (_attribute, f"orders cities target {RUN_OPTIONS} earlier"),
    "backfill": (_backfill, f"orders {PUBLISH_OPTIONS} through"),
    "train": (_train, f"orders cities model {RUN_OPTIONS} {FOREST_OPTIONS}"),
    "score": (_score, f"orders cities model history {RUN_OPTIONS}"),
    "validate": (_validate, f"orders cities quarantine {RUN_OPTIONS}"),
    "merge": (_merge, "orders changes target quarantine compact"),
    "refresh": (_refresh, "orders changes target since"),
    "compact": (_compact, "history target"),
    "stream-counts": (_stream_counts, f"{STREAM_OPTIONS} since"),
    "stream-changes": (_stream_changes, f"{STREAM_OPTIONS} orders since"),
    "stream-trends": (_stream_trends, f"{STREAM_OPTIONS} cities {RUN_OPTIONS}"),
    "stream-alerts": (_stream_alerts, f"{STREAM_OPTIONS} history since"),
    "stream-serving": (_stream_serving, STREAM_OPTIONS),
    "stream-exports": (_stream_exports, STREAM_OPTIONS),
    "stream-retraining": (_stream_retraining, f"{STREAM_OPTIONS} {PUBLISH_OPTIONS}"),
}


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. This is the only place that reads the system clock."""
    today = date.today()
    parser = ArgumentParser(prog="branchcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in [*options.split(), "connections"]:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(job=job, run_date=today)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. On an expected failure, print a one-line error and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("branchcast").setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except (ForecastError, AnalysisException) as error:
        print(f"branchcast: {error}", file=sys.stderr)
        return 1
    return 0
