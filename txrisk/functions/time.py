"""Time arithmetic on timestamps, independent of the session time zone.

Everything is computed from microseconds since the Unix epoch, so UTC dates,
hours and offsets do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column (bigint)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c.cast("timestamp"))


def to_utc(value: datetime) -> datetime:
    """Read a naive datetime as UTC; convert an aware one to UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_micros(value: datetime) -> int:
    """Microseconds since the epoch of a Python datetime (naive means UTC)."""
    delta = to_utc(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def timestamp_lit(value: datetime) -> Column:
    """A timestamp literal for an instant, whatever the session time zone."""
    return F.timestamp_micros(F.lit(instant_micros(value)))


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(F.floor(micros(col) / MICROS_PER_DAY).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """Whole UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(micros(col) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def day_start_micros(col: Column | str) -> Column:
    """Microseconds of the UTC midnight that starts the row's day."""
    return F.floor(micros(col) / MICROS_PER_DAY) * F.lit(MICROS_PER_DAY)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later``, microsecond fraction kept (double)."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def time_offsets(col: Column | str, origin: datetime) -> tuple[Column, Column]:
    """Whole seconds and whole days since ``origin``, rounded toward minus infinity."""
    delta = micros(col) - F.lit(instant_micros(origin))
    seconds = F.floor(delta / MICROS_PER_SECOND).cast("bigint")
    days = F.floor(seconds / 86_400).cast("bigint")
    return seconds, days


def cyclical_hour(col: Column | str) -> tuple[Column, Column]:
    """Sine and cosine of the whole UTC hour on a 24-hour circle."""
    angle = utc_hour(col).cast("double") * F.lit(2.0 * math.pi / 24.0)
    return F.sin(angle), F.cos(angle)
