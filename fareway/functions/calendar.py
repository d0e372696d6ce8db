"""Calendar keys and trip-time measures over wall-clock timestamps.

Timestamps stay ``timestamp_ntz`` throughout: differences are taken by subtracting the
values, never through a session time zone, so a trip across a daylight-saving change
keeps its metered length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """Integer yyyymmdd of a date or timestamp; null stays null."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def time_key(c) -> Column:
    """Minute of the day, 0..1439; seconds are dropped."""
    t = _col(c)
    return (F.hour(t) * 60 + F.minute(t)).cast("int")


def elapsed_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if end is earlier)."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")


def duration_minutes(seconds) -> Column:
    """Seconds / 60, rounded half up to 2 places, as decimal(10,2)."""
    return F.round(_col(seconds).cast("decimal(20,0)") / F.lit(60), 2).try_cast("decimal(10,2)")


def speed_mph(miles, seconds) -> Column:
    """Miles * 3600 / seconds, half up to 3 places; null unless seconds > 0 or on overflow."""
    s = _col(seconds)
    speed = F.round(_col(miles) * F.lit(3600) / s.cast("decimal(20,0)"), 3)
    return F.when(s > 0, speed.try_cast("decimal(10,3)"))


def as_date(value) -> dt.date:
    """A date from a ``datetime.date`` or an ISO 'yyyy-mm-dd' text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def key_of(value) -> int:
    """The yyyymmdd integer of a date given as a date or ISO text."""
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


# The month every query defaults to: March 2026, as a half-open range of pickup dates.
DEFAULT_PERIOD = (dt.date(2026, 3, 1), dt.date(2026, 4, 1))


def period_keys(period) -> tuple[int, int]:
    """Half-open [start, end) period as a pair of yyyymmdd keys."""
    start, end = period
    return key_of(start), key_of(end)
