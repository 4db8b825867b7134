"""Test column expressions against Python's date handling and arithmetic."""

import math
from datetime import date, datetime
from statistics import median

from pyspark.sql.functions import col, explode, lit, to_date

from branchcast.functions import dates, numbers, text
from branchcast.schemas import BIGINT, LOCAL_TIME, schema_of
from tests.support import make_df


def apply(spark, column_fn, values):
    df = spark.range(1).select(explode(lit(values)).alias("value"))
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_iso_parts_and_week_index_over_forty_years(spark):
    start_date = date(2000, 1, 5)
    day_col = col("day")
    iso_cols = map(col, ["iso_year", "iso_week", "weekday"])
    rows = (
        spark.range(1)
        .select(
            dates.explode_date_range(date(1999, 12, 1), date(2040, 12, 31)).alias("day")
        )
        .select(
            day_col,
            *dates.iso_parts(day_col),
            dates.week_index(day_col, start_date).alias("running")
        )
        .withColumn("rebuilt", dates.iso_week_date(*iso_cols))
        .collect()
    )
    assert [row.day for row in rows] == dates.date_range(
        date(1999, 12, 1), date(2040, 12, 31)
    )
    for row in rows:
        assert (row.iso_year, row.iso_week, row.weekday) == tuple(row.day.isocalendar())
        assert row.rebuilt == row.day
        assert row.running == dates.week_index_of(row.day, start_date)


def test_week_index_is_continuous_across_iso_week_53():
    days = [date(2020, 12, 31), date(2021, 1, 3), date(2021, 1, 4)]
    assert [dates.week_index_of(day, date(2020, 9, 21)) for day in days] == [15, 15, 16]


def test_hour_in_session_timezone_dst_gap_is_preserved(spark):
    df = make_df(
        spark, [(datetime(2020, 10, 4, 2, 59, 59),)], schema_of(time=LOCAL_TIME)
    )
    day_col = to_date("time")
    floored, hours = df.select(
        dates.floor_hour("time"), dates.hours_of(day_col)
    ).first()
    assert floored == datetime(2020, 10, 4, 2)
    assert hours == [datetime(2020, 10, 4, hour) for hour in range(24)]


def test_reversed_date_range_is_empty(spark):
    assert (
        spark.range(1)
        .select(dates.explode_date_range(date(2021, 1, 2), date(2021, 1, 1)))
        .isEmpty()
    )


def test_ties_round_to_even(spark):
    assert apply(spark, numbers.round_half_even, [0.5, 1.5, 2.5, -2.5, 2.51]) == [
        0,
        2,
        2,
        -2,
        3,
    ]


def test_rounding_ties_ignore_floating_point_error(spark):
    assert apply(spark, numbers.whole_orders, [2.5 + 1e-9, 3.5 - 1e-9, 2.50001]) == [
        2,
        4,
        3,
    ]


def test_safe_divide_handles_zero_divisor_and_negative_zero(spark):
    zero_by_zero, zero_by_negative = apply(
        spark, lambda divisor: numbers.safe_divide(lit(0), divisor), [0, -5]
    )
    assert zero_by_zero is None
    assert math.copysign(1, zero_by_negative) == 1


def test_median_of_four(spark):
    cases = [[1, 9, 3, 4], [0, 0, 0, 7], [5, 5, 5, 5]]
    actual = apply(
        spark,
        lambda values: numbers.median_of_four(*(values[i] for i in range(4))),
        cases,
    )
    assert actual == [median(case) for case in cases]


def test_id_parsing_accepts_only_ascii_digits(spark):
    fields = ["007", "7\n", "-7", "7.0", "7e0", "７", str(2**63)]
    parsed = apply(spark, lambda field: text.parse_strictly(field, BIGINT), fields)
    assert parsed == [7] + [None] * 6


def test_canonical_spelling_normalizes_case_spaces_and_unicode(spark):
    spellings = ["Café", " CAFE\u0301 ", "\tcafé"]
    assert apply(spark, text.canonical_spelling, spellings) == ["café"] * 2 + ["\tcafé"]
