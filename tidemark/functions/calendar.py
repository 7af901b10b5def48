"""Day and hour columns derived from UTC instants.

The shop's local time is UTC+9 with no daylight saving, so local days and hours
are computed with integer arithmetic on epoch microseconds.  That keeps the
result independent of the session time zone and inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 9
MICROS_PER_MS = 1_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, n: int) -> Column:
    """``floor(x / n)`` for a whole-number column and a positive whole ``n``.

    ``x - pmod(x, n)`` is an exact multiple of ``n``, so the division is exact.
    """
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def day_of(ts, offset_hours: int = 0) -> Column:
    """Calendar date of instant ``ts`` at a fixed offset from UTC."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def local_day(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local (UTC+9) calendar date of instant ``ts``."""
    return day_of(ts, offset_hours)


def utc_day(ts) -> Column:
    """UTC calendar date of instant ``ts``."""
    return day_of(ts, 0)


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of instant ``ts`` in UTC."""
    in_day = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return floor_div(in_day, MICROS_PER_HOUR).cast("int")


def millis_between(later, earlier) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded toward zero.

    Casting the exact quotient to long truncates toward zero.
    """
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (diff / F.lit(MICROS_PER_MS)).cast("long")


def local_midnight(day: _dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> _dt.datetime:
    """UTC instant at which local ``day`` starts."""
    start = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
    return start - _dt.timedelta(hours=offset_hours)


def local_day_range(first: _dt.date, last: _dt.date, offset_hours: int = LOCAL_OFFSET_HOURS):
    """Half-open UTC interval [start, end) covering local days ``first``..``last``."""
    return (local_midnight(first, offset_hours),
            local_midnight(last + _dt.timedelta(days=1), offset_hours))


def ts_literal(value: _dt.datetime) -> Column:
    """A timestamp literal for a timezone-aware instant, exact to the microsecond."""
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc(text: str) -> _dt.datetime:
    """Parse an ISO-8601 instant such as ``2026-09-16T15:00:00Z``."""
    return _dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(_dt.timezone.utc)
