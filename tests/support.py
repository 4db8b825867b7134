"""Helpers for building small test inputs and comparing results with DuckDB."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from branchcast import schemas

TABLE_SCHEMAS = {
    "delivery_orders": schemas.ORDERS,
    "branch_cities": schemas.BRANCH_CITIES,
    "forecast_history": schemas.FORECAST,
    "order_changes": schemas.ORDER_CHANGES,
    "order_export_lines": schemas.EXPORT_LINES,
    "holiday_calendar": schemas.HOLIDAYS,
}


class Stopped(Exception):
    """Raised to simulate a crash at a chosen point."""


def parse_timestamp(value):
    """Parse an ISO timestamp string; return datetimes and ``None`` unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_order(
    order_id, ready, branch=1, service=1, cancelled=None, created=None, remark=None
):
    return (
        order_id,
        parse_timestamp(ready),
        branch,
        service,
        parse_timestamp(cancelled),
        parse_timestamp(created),
        remark,
    )


def make_change_event(seq, operation, row):
    return seq, operation, datetime(2021, 1, 15 + seq % 3), *row


def make_forecast_row(run_date, day, hour, value, branch=1, service=1):
    granularity = "daily" if hour is None else "hourly"
    day = date.fromisoformat(day)
    run_date = date.fromisoformat(run_date)
    return branch, service, granularity, day, hour, value, run_date


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, rows, schema=schemas.ORDERS):
    return schemas.create_small_dataframe(spark, rows, schema)


def write_input_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Tables default to empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _to_sorted_pandas(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(integer_object_nulls=True)


def assert_matches_sql(df, sql, data_dir):
    """Assert that columns, types and rows match the DuckDB result, with 1e-9 float tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        rtol=1e-9,
        atol=1e-9,
        obj=f"Rows of {data_dir}",
    )


def inject_failure(monkeypatch, target, method_name):
    """Patch a method to raise ``Stopped`` until ``monkeypatch.undo()`` is called."""

    def raise_stopped(*args, **kwargs):
        raise Stopped

    monkeypatch.setattr(target, method_name, raise_stopped)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs triggered by ``action()``."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before
