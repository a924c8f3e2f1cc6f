"""Calendar helpers.  The session time zone is UTC, so every rule is a UTC rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month, as a date."""
    return F.trunc(F.to_date(col(ts)), "MM")


def month_end(ts: Column | str) -> Column:
    """Last day of the UTC calendar month of a timestamp or date; NULL stays NULL."""
    return F.last_day(F.to_date(col(ts)))


def date_key(d: Column | str) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    return F.date_format(col(d), "yyyyMMdd").cast("int")


def micros(ts: Column | str) -> Column:
    return F.unix_micros(col(ts))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return micros(end) - micros(start)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Time between two timestamps in days, as a double."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_DAY))


def plus_days(ts: Column | str, days: Column | str) -> Column:
    """Timestamp plus a whole number of days."""
    return F.timestamp_micros(micros(ts) + col(days).cast("long") * F.lit(MICROS_PER_DAY))


def months_between_starts(a: Column | str, b: Column | str) -> Column:
    """Whole calendar months from month ``a`` to month ``b``."""
    a, b = col(a), col(b)
    return ((F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))).cast("int")


def ts_literal(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal from a datetime or ISO text."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def to_utc_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def add_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after the month of ``d``."""
    k = d.year * 12 + (d.month - 1) + n
    return dt.date(k // 12, k % 12 + 1, 1)
