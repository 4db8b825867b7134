"""Calendar expressions over local wall-clock times.

All timestamps are ``timestamp_ntz``. ``date_trunc`` and ``lit(datetime)`` are avoided because they
apply a time zone conversion, which shifts hours that fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    explode,
    expr,
    extract,
    lit,
    make_date,
    make_dt_interval,
    sequence,
    timestamp_add,
    to_date,
    trunc,
    weekofyear,
    when,
)


def midnight(day: date | Column) -> Column:
    """Return the timestamp for 00:00 on ``day``."""
    return lit(day).cast("timestamp_ntz")


def at_hour(day: date | Column, hour: int | Column) -> Column:
    """Return the start of the given hour on ``day``."""
    return timestamp_add("HOUR", lit(hour), midnight(day))


def hours_of(day: Column) -> Column:
    """Return an array of the 24 hourly timestamps in ``day``."""
    return sequence(midnight(day), at_hour(day, 23), expr("INTERVAL 1 HOUR"))


def floor_hour(time: Column | str) -> Column:
    """Truncate ``time`` to the hour."""
    return at_hour(to_date(time), F.hour(time))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(to_date(day)) + 1


def iso_parts(day: Column | str) -> list[Column]:
    """Return ``iso_year``, ``iso_week`` and ``weekday``, e.g. 2020, 53 and 7 for 2021-01-03."""
    return [
        extract(lit("YEAROFWEEK"), to_date(day)).alias("iso_year"),
        weekofyear(to_date(day)).alias("iso_week"),
        iso_weekday(day).alias("weekday"),
    ]


def iso_week_date(year: Column, week: Column, weekday: Column) -> Column:
    """Build a date from its ISO year, week and weekday. Week 1 contains 4 January."""
    first_monday = week_start(make_date(year, lit(1), lit(4)))
    return date_add(first_monday, (week - 1) * 7 + weekday - 1)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(to_date(day), "week")


def monday_of(day: date) -> date:
    """Compute ``week_start`` for a Python date."""
    return day - timedelta(days=day.weekday())


def week_index(day: Column | str, start_date: date | Column) -> Column:
    """Return the 1-based week index of ``day`` from ``start_date``, continuous across years."""
    return (datediff(week_start(day), week_start(lit(start_date))) / 7).cast("int") + 1


def week_index_of(day: date, start_date: date) -> int:
    """Compute ``week_index`` for a Python date."""
    return (day - monday_of(start_date)).days // 7 + 1


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive, or an empty list if ``start > end``."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def explode_date_range(start: date | Column, end: date, step: int = 1) -> Column:
    """Generate a row for every ``step``-th day from ``start`` to ``end`` inclusive, if any."""
    start, end = lit(start), lit(end)
    interval = make_dt_interval(lit(step)).cast("interval day")
    return explode(when(start <= end, sequence(start, end, interval)))
