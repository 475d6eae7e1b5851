"""Column expressions shared by the jobs. All are Spark built-ins, so they stay
inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that ``NaN > 0`` (true in Spark's ordering) cannot pass a filter."""
    return F.nanvl(c, F.lit(None).cast("double"))


def as_wall_clock(c: Column) -> Column:
    """Cast a time column to ``timestamp_ntz``; a no-op when it already is one."""
    return c.cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a wall-clock time, as a date.

    ``date_trunc`` would return a zoned timestamp, so the date is truncated instead.
    """
    return F.trunc(ts.cast("date"), "month")


def month_label(ts: Column) -> Column:
    """Sortable ``yyyy-MM`` label of the calendar month of a wall-clock time."""
    return F.date_format(ts.cast("date"), "yyyy-MM")


def iso_weekday(ts: Column) -> Column:
    """Day of week of a wall-clock time, 1 = Monday to 7 = Sunday."""
    return (F.weekday(ts.cast("date")) + 1).cast("int")


def wall_clock_literal(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, so range predicates on trip times push down to the scan."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def in_months(ts: Column, first: dt.date, last: dt.date) -> Column:
    """``ts`` falls in a calendar month from ``first`` to ``last`` inclusive.

    Written as a half-open range on the bare column, which the Parquet scan can
    use to skip row groups; ``date_format`` or ``year`` predicates cannot be pushed.
    """
    end = add_months(dt.date(last.year, last.month, 1), 1)
    return (ts >= wall_clock_literal(dt.date(first.year, first.month, 1))) & (ts < wall_clock_literal(end))


def add_months(day: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after the month of ``day``."""
    index = day.year * 12 + (day.month - 1) + n
    return dt.date(index // 12, index % 12 + 1, 1)


def collapse_whitespace(c: Column) -> Column:
    """Every run of white space (spaces, tabs, line breaks) becomes one space; ends trimmed."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint; NULL counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
