"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
UTC = dt.timezone.utc


def as_instant(value) -> dt.datetime:
    """A UTC instant from a date, a naive or aware datetime, or an ISO string (naive is UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    raise TypeError(f"not a date or time: {value!r}")


def instant_lit(value) -> Column:
    """A timestamp literal for a UTC instant; comparisons with it push down into Parquet scans."""
    return F.lit(as_instant(value))


def micros(value) -> int:
    """Microseconds since the epoch of a UTC instant."""
    delta = as_instant(value) - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def days_before(ts: Column, as_of) -> Column:
    """Whole days k >= 0 such that ``as_of - (k+1) days <= ts < as_of - k days``; negative at or after as_of."""
    delta = F.lit(micros(as_of)) - F.unix_micros(ts)
    return F.floor((delta - F.lit(1)) / F.lit(DAY_MICROS)).cast("int")


def parse_compact_date(col: Column) -> Column:
    """A ``yyyyMMdd`` number or string to a date."""
    return F.to_date(col.cast("string"), "yyyyMMdd")


def compact_date(col: Column) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(col, "yyyyMMdd")
