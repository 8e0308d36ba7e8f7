"""Time units and epoch arithmetic.

Durations are exact numbers of seconds: a minute, hour, day and week are
60, 3,600, 86,400 and 604,800 seconds, with no calendar or daylight-saving
adjustment. Epoch values are taken from ``TIMESTAMP`` columns, which are
instants, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SECONDS = {"minutes": 60, "hours": 3_600, "days": 86_400, "weeks": 604_800}
MICROS = 1_000_000
MIN_RESOLUTION_MINUTES = 15


def duration_seconds(size: int, unit: str) -> int:
    """Seconds in ``size`` units; a negative size or an unknown unit is refused."""
    if size < 0:
        raise ValueError(f"window size must not be negative, got {size}")
    if unit not in UNIT_SECONDS:
        raise ValueError(f"unknown time unit {unit!r}; expected one of {sorted(UNIT_SECONDS)}")
    return int(size) * UNIT_SECONDS[unit]


def check_resolution(resolution_minutes: int) -> int:
    """Bars finer than 15 minutes are refused: minute feeds are too gappy below that."""
    if int(resolution_minutes) != resolution_minutes:
        raise ValueError(f"resolution must be a whole number of minutes, got {resolution_minutes}")
    if resolution_minutes < MIN_RESOLUTION_MINUTES:
        raise ValueError(
            f"resolution may not be less than {MIN_RESOLUTION_MINUTES} minutes, "
            f"got {resolution_minutes}"
        )
    return int(resolution_minutes)


def as_instant(col: Column | str) -> Column:
    """The column as ``TIMESTAMP``; a ``TIMESTAMP_NTZ`` is read in the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC."""
    return F.unix_micros(as_instant(col))


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC, rounded down."""
    return F.unix_seconds(as_instant(col))
