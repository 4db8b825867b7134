"""End-to-end tests for every CLI subcommand."""

from datetime import date

import pytest

from branchcast.cli import build_parser, main
from branchcast.schemas import FORECAST
from branchcast.sources.parquet import ParquetSource
from branchcast.sources.tables import ParquetHistory
from tests.support import (
    make_change_event,
    make_forecast_row,
    make_order,
    write_input_tables,
)

DATE_ARGS = "--run-date 2021-01-15 --since 2021-01-04"
INPUT_ARGS = (
    "--orders {data}/delivery_orders.parquet --cities {data}/branch_cities.parquet"
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``{data}`` and ``{out}`` to the input and output paths."""
    data_dir = write_input_tables(
        tmp_path / "data",
        delivery_orders=[
            make_order(n, "2021-01-05 10:00", created="2021-01-06") for n in range(6)
        ],
        branch_cities=[(1, "Arden")],
        forecast_history=[make_forecast_row("2021-01-04", "2021-01-05", 10, 1)],
        order_changes=[make_change_event(1, "update", make_order(1, None))],
    )
    (tmp_path / "data" / "export.txt").write_text("1;;1;1;;\n")
    return lambda command: main(command.format(data=data_dir, out=tmp_path).split())


def test_forecast_backfill_and_compact(spark, run, tmp_path):
    common_args = (
        f"{INPUT_ARGS} {DATE_ARGS} --history {{out}}/history --horizon-days 12"
    )
    assert run(f"forecast {common_args} --trees 2") == 0
    assert run(f"forecast {common_args} --baseline") == 0
    assert run(f"backfill {common_args} --baseline --through 2021-01-16") == 0
    assert run("compact --history {out}/history --target {out}/compact") == 0
    assert ParquetHistory(spark, f"{tmp_path}/history").read().count() == 3 * 265
    assert ParquetSource(f"{tmp_path}/compact").read(spark, FORECAST).count() == 2 * 265


def test_run_date_defaults_to_today():
    command = "release --orders a --cities b --history c --held d --since 2021-01-04"
    before = date.today()
    assert before <= build_parser().parse_args(command.split()).run_date <= date.today()


def test_release_and_attribute(spark, run, tmp_path, capsys):
    output_args = "--history {out}/history --held {out}/held"
    assert run(f"release {INPUT_ARGS} {DATE_ARGS} {output_args} --baseline") == 1
    assert "was held back" in capsys.readouterr().err
    assert (
        run(
            f"attribute {INPUT_ARGS} {DATE_ARGS} --earlier 2021-01-08 --target {{out}}/why"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/why").count() == 25


def test_train_and_score(spark, run, tmp_path):
    assert run(f"train {INPUT_ARGS} {DATE_ARGS} --model {{out}}/model --trees 2") == 0
    assert (
        run(
            f"score {INPUT_ARGS} {DATE_ARGS} --model {{out}}/model --history {{out}}/history"
        )
        == 0
    )
    assert ParquetHistory(spark, f"{tmp_path}/history").run_dates() == {
        date(2021, 1, 15)
    }


def test_merge_refresh_and_validate(run, capsys):
    cdc_args = (
        "--orders {data}/delivery_orders.parquet --changes {data}/order_changes.parquet"
    )
    assert (
        run(
            f"merge {cdc_args} --target {{out}}/orders --quarantine {{out}}/q --compact"
        )
        == 0
    )
    assert run(f"refresh {cdc_args} --target {{out}}/counts --since 2021-01-04") == 0
    assert (
        run(
            f"validate {INPUT_ARGS} {DATE_ARGS} --orders {{out}}/orders --quarantine {{out}}/bad"
        )
        == 0
    )
    assert capsys.readouterr().out == "changed hours\t1\nno_ready_time\t1\ntrained\t5\n"


@pytest.mark.parametrize(
    ("command", "landing", "table"),
    [
        ("stream-counts --since 2021-01-04", "delivery_*", "counts"),
        (
            "stream-changes --since 2021-01-04 --orders {data}/deliv*",
            "order_changes*",
            "journal",
        ),
        (
            f"stream-trends {DATE_ARGS} --cities {{data}}/branch_*",
            "delivery_*",
            "lines",
        ),
        (
            "stream-alerts --since 2021-01-04 --history {data}/forecast_*",
            "delivery_*",
            "alerts",
        ),
        ("stream-serving", "forecast_*", "serving"),
        ("stream-exports", "*.txt", "orders"),
        (
            f"stream-retraining {DATE_ARGS} --baseline "
            "--cities {data}/branch_* --history {out}/history",
            "delivery_*",
            "checks",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_streaming_commands_write_output(spark, run, tmp_path, command, landing, table):
    assert run(f"{command} --landing {{data}}/{landing} --target {{out}}/job") == 0
    assert spark.read.parquet(f"{tmp_path}/job/{table}/data/*/*").count() > 0


def test_expected_failure_prints_single_line_error(run, capsys):
    assert (
        run(
            f"score {INPUT_ARGS} {DATE_ARGS} --model {{out}}/none --history {{out}}/history"
        )
        == 1
    )
    assert capsys.readouterr().err.endswith("/none is missing\n")
