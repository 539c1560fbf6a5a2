"""Dates stored as ``yyyyMMdd`` integers, and calendar tests on dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """A cutoff given as a date, an ISO text or a ``yyyyMMdd`` integer."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, int):
        return dt.datetime.strptime(str(value), "%Y%m%d").date()
    return dt.date.fromisoformat(str(value))


def cutoff_day(value) -> Column:
    """A cutoff as a DATE column; a column, which may differ per row, stays as it is."""
    return value if isinstance(value, Column) else F.lit(as_date(value))


def date_key(value) -> int:
    """The ``yyyyMMdd`` integer of a date; integer keys sort like the dates they encode."""
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def parse_int_date(col: Column | str) -> Column:
    """``yyyyMMdd`` integer (or a float holding one) to DATE; NULL when it is not a real day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c.cast("long").cast("string"), "yyyyMMdd")


def is_month_start(col: Column | str) -> Column:
    """True on the first day of a month; NULL for a NULL date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.dayofmonth(c) == 1


def is_month_end(col: Column | str) -> Column:
    """True on the last day of a month (Feb 29 in leap years); NULL for a NULL date."""
    c = F.col(col) if isinstance(col, str) else col
    return c == F.last_day(c)


def days_before(cutoff, col: Column | str) -> Column:
    """Whole days from ``col`` up to the cutoff (cutoff minus date)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.datediff(cutoff_day(cutoff), c)
