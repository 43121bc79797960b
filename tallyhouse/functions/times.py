"""Date and timestamp expressions.

Order timestamps have no time zone and are never converted to the session time zone here, so
results do not depend on cluster settings or daylight saving time.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    date_from_unix_date,
    explode,
    floor,
    hour,
    lit,
    make_dt_interval,
    sequence,
    transform,
    trunc,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400

# `weekday` starts at Monday = 0 in both Spark and Python.
TUESDAY = 1


def day_of(timestamp: Column | str = "date_time") -> Column:
    return _column(timestamp).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def hour_start(timestamp: Column | str) -> Column:
    return _start_of_day(timestamp) + make_dt_interval(lit(0), hour(timestamp))


def explode_date_range(
    start_date: Column | str, end_date: Column | str, step: int = 1
) -> Column:
    """Generate one row every `step` days in the inclusive range, or no rows if `end_date` is before `start_date`."""
    epoch_days = sequence(unix_date(start_date), unix_date(end_date), lit(step))
    return explode(
        transform(
            when(_column(start_date) <= _column(end_date), epoch_days),
            date_from_unix_date,
        )
    )


def seconds_between(start_time: Column | str, end_time: Column | str) -> Column:
    """Return the number of whole seconds from `start_time` to `end_time`."""
    return (_column(end_time) - _column(start_time)).cast("bigint")


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the time bucket of size `width` that contains `timestamp`."""
    epoch_seconds = unix_date(day_of(timestamp)).cast(
        "bigint"
    ) * SECONDS_PER_DAY + seconds_between(_start_of_day(timestamp), timestamp)
    return floor(epoch_seconds / int(width.total_seconds()))


def week_label(start_date: Column | str, end_date: Column | str) -> Column:
    """A week as the retention mart names it: '30.12.2024 - 05.01.2025'."""
    return concat_ws(
        " - ",
        date_format(start_date, "dd.MM.yyyy"),
        date_format(end_date, "dd.MM.yyyy"),
    )


def distinct_dates_sql(date_expr: str) -> str:
    """Build a SQL aggregate that collects the distinct values of `date_expr` for `parse_dates`.

    Dates are collected as strings because PySpark's date conversion shifts some very old dates.
    """
    return f"collect_set(string({date_expr}))"


def parse_dates(date_strings: Iterable[str]) -> set[date]:
    return set(map(date.fromisoformat, date_strings))


def _start_of_day(timestamp: Column | str) -> Column:
    return day_of(timestamp).cast("timestamp_ntz")


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
