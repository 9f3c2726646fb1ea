"""Column expressions for dates and timezone-naive timestamps."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    dayofmonth,
    dayofweek,
    expr,
    lit,
    month,
    quarter,
    rpad,
    timestamp_add,
    weekofyear,
    year,
)

# Dashboards expect month and day names to be space-padded to the length of the longest name.
NAME_WIDTH = 9


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime. Jobs take their run time as an argument instead."""
    return as_utc(datetime.now(timezone.utc))


def as_utc(timestamp: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def time_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal in UTC. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def duration_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def add_years(date_col: Column, years: int) -> Column:
    """Add ``years`` to a date. February 29 becomes February 28 in non-leap years."""
    return add_months(date_col, 12 * years)


def add_days(timestamp: Column, days: int) -> Column:
    return timestamp_add("DAY", lit(days), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")


def month_index(timestamp: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def date_key(date_col: Column) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def calendar_parts(dt: Column) -> dict[str, Column]:
    return {
        "year": year(dt),
        "month": month(dt),
        "day": dayofmonth(dt),
        "quarter": quarter(dt),
    }


def calendar_names(date_col: Column) -> dict[str, Column]:
    """Return the English month and weekday names."""
    return {
        "month_name": rpad(date_format(date_col, "MMMM"), NAME_WIDTH, " "),
        "day_name": rpad(date_format(date_col, "EEEE"), NAME_WIDTH, " "),
    }


def weekday_flags(date_col: Column) -> dict[str, Column]:
    """Return the day of week (Sunday = 0 to Saturday = 6) and a weekend flag."""
    day_of_week = dayofweek(date_col) - 1
    return {"day_of_week": day_of_week, "is_weekend": day_of_week.isin(0, 6)}


def iso_week(date_col: Column) -> Column:
    """Return the ISO 8601 week number. Near a year boundary, the week can belong to the adjacent year."""
    return weekofyear(date_col)
