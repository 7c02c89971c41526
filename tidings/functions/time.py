"""Message time: nanoseconds since 2001-01-01 UTC, compared as instants.

The store counts time in nanoseconds since 2001-01-01 00:00:00 UTC.  Decoding
uses exact integer arithmetic (floor division by 10^9, never a double), and a
lookback is turned into a literal lower bound on the raw ``date_ns`` column so
that the filter reaches the Parquet scan as a pushed predicate and prunes row
groups by their min/max statistics.
"""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds from 1970-01-01 to 2001-01-01, the store's epoch.
APPLE_EPOCH_OFFSET = 978307200
NANOS = 1_000_000_000

_UNITS = {
    "second": "seconds", "seconds": "seconds",
    "minute": "minutes", "minutes": "minutes",
    "hour": "hours", "hours": "hours",
    "day": "days", "days": "days",
    "month": "months", "months": "months",
    "year": "years", "years": "years",
}
_SECONDS = {"seconds": 1, "minutes": 60, "hours": 3600, "days": 86400}


@dataclass(frozen=True)
class Lookback:
    """A lookback of ``value`` ``unit`` (seconds, minutes, hours, days, months, years)."""

    value: int
    unit: str

    def label(self) -> str:
        """``'1 hour'``, ``'2 hours'``: the unit loses its final s when the value is 1."""
        unit = self.unit[:-1] if self.value == 1 else self.unit
        return f"{self.value} {unit}"


def parse_lookback(lookback) -> Lookback:
    """Accept a ``Lookback``, a ``timedelta``, a ``(value, unit)`` pair or text like ``'1 hour'``."""
    if isinstance(lookback, Lookback):
        return lookback
    if isinstance(lookback, timedelta):
        secs = lookback.total_seconds()
        if secs != int(secs):
            raise ValueError("lookback must be whole seconds")
        return Lookback(int(secs), "seconds")
    if isinstance(lookback, tuple) and len(lookback) == 2:
        value, unit = lookback
    elif isinstance(lookback, str):
        m = re.fullmatch(r"\s*([+-]?\d+)\s+([A-Za-z]+)\s*", lookback)
        if not m:
            raise ValueError(f"cannot read lookback {lookback!r}")
        value, unit = m.group(1), m.group(2)
    else:
        raise ValueError(f"cannot read lookback {lookback!r}")
    key = str(unit).strip().lower()
    if key not in _UNITS:
        raise ValueError(f"unknown lookback unit {unit!r}")
    return Lookback(int(value), _UNITS[key])


def to_instant(now) -> datetime:
    """An aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(now, str):
        now = datetime.fromisoformat(now.replace("Z", "+00:00"))
    if not isinstance(now, datetime):
        raise ValueError(f"now must be a datetime, got {now!r}")
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return now.astimezone(timezone.utc)


def _shift_months(moment: datetime, months: int) -> datetime:
    total = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def cutoff_seconds(now, lookback) -> int:
    """Unix seconds of ``floor(now) - lookback``; month and year steps clamp to the month's end."""
    moment = to_instant(now).replace(microsecond=0)
    lb = parse_lookback(lookback)
    if lb.unit in _SECONDS:
        start = moment - timedelta(seconds=lb.value * _SECONDS[lb.unit])
    elif lb.unit == "months":
        start = _shift_months(moment, lb.value)
    else:
        start = _shift_months(moment, 12 * lb.value)
    return int(start.timestamp())


def cutoff_date_ns(now, lookback) -> int:
    """Smallest raw ``date_ns`` whose decoded second is at or after the cutoff.

    ``floor(d / 10^9) + offset >= c`` holds exactly when ``d >= (c - offset) * 10^9``,
    so comparing the raw column with this literal is the same test and can be
    pushed into the scan.
    """
    return (cutoff_seconds(now, lookback) - APPLE_EPOCH_OFFSET) * NANOS


def unix_seconds(date_ns: Column | str = "date_ns") -> Column:
    """``floor(date_ns / 10^9) + 978307200`` in exact decimal arithmetic (never a double)."""
    d = F.col(date_ns) if isinstance(date_ns, str) else date_ns
    whole = F.floor(d.cast("decimal(20,0)") / F.lit(NANOS)).cast("long")
    return whole + F.lit(APPLE_EPOCH_OFFSET)


def local_text(seconds: Column, tz: str = "UTC", fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Unix seconds rendered as local wall-clock text in ``tz``.

    The seconds are added to a zone-less epoch (exact), shifted from UTC to
    ``tz`` with ``convert_timezone`` and formatted, so the result does not
    depend on the session time zone.
    """
    wall_utc = F.timestamp_add("SECOND", seconds, F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
    if tz.upper() != "UTC":
        wall_utc = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc)
    return F.date_format(wall_utc, fmt)


def day_of_seconds(seconds: Column) -> Column:
    """The UTC date of unix seconds (exact floor division, independent of the session zone)."""
    return F.date_from_unix_date(F.floor(seconds.cast("decimal(20,0)") / F.lit(86400)).cast("int"))


def day_of_timestamp(ts: Column) -> Column:
    """The UTC date of a timestamp, independent of the session zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(
        F.floor(micros.cast("decimal(20,0)") / F.lit(86_400_000_000)).cast("int"))
