"""Calendar arithmetic as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(d: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")


def _anniversary(start: Column, months: Column) -> Column:
    """``start`` plus ``months`` calendar months.

    When that day does not exist in the target month (say 31 January plus one
    month), the anniversary is the 1st of the following month, not the last
    day of the target month.
    """
    shifted = F.add_months(start, months)
    return F.when(F.dayofmonth(shifted) != F.dayofmonth(start), F.date_add(shifted, 1)).otherwise(shifted)


def whole_months(start: Column, end: Column) -> Column:
    """Number of monthly anniversaries of ``start`` up to ``end`` (``end >= start``)."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
            - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0))


def months_elapsed(start: Column, end: Column) -> Column:
    """Fractional calendar months from ``start`` to ``end`` (``end >= start``).

    Whole months are counted between anniversaries of the start date; the
    remainder is the share of days elapsed in the month that follows the last
    anniversary.  Unlike ``months_between``, which assumes 31-day months, a
    month of 28 days and one of 31 both count as one.
    """
    whole = whole_months(start, end)
    last = _anniversary(start, whole)
    following = _anniversary(start, whole + 1)
    return whole + F.datediff(end, last) / F.datediff(following, last)


def followup_months(start: Column, end: Column) -> Column:
    """Calendar months rounded to one decimal, exact halves to even."""
    return F.bround(months_elapsed(start, end), 1)
