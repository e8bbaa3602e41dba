"""Calendar helpers: UTC days, Monday-to-Sunday weeks and month labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def as_date(day: str | _dt.date) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_midnight(day: _dt.date) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)


def on_utc_day(ts: Column, day: _dt.date) -> Column:
    """A half-open range predicate that parquet can push down: ``day <= ts < day + 1`` in UTC."""
    lo = utc_midnight(day)
    return (ts >= F.lit(lo)) & (ts < F.lit(lo + _dt.timedelta(days=1)))


def in_utc_days(ts: Column, first: _dt.date, last: _dt.date) -> Column:
    lo = utc_midnight(first)
    hi = utc_midnight(last) + _dt.timedelta(days=1)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def monday(day: _dt.date) -> _dt.date:
    return day - _dt.timedelta(days=day.weekday())


def sunday(day: _dt.date) -> _dt.date:
    return monday(day) + _dt.timedelta(days=6)


def month_start(day: _dt.date) -> _dt.date:
    return day.replace(day=1)


def month_end(day: _dt.date) -> _dt.date:
    nxt = (day.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return nxt - _dt.timedelta(days=1)


def span_label(first: _dt.date, last: _dt.date) -> str:
    """Two dates as ``yyyy-MM-dd_yyyy-MM-dd``."""
    return f"{first.isoformat()}_{last.isoformat()}"


def month_label(day: _dt.date) -> str:
    return f"{day.year:04d}-{day.month:02d}"


def week_monday(d: Column) -> Column:
    """The Monday of a date column's week."""
    return F.date_trunc("week", d).cast("date")
