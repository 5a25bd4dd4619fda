"""Time helpers for TIMESTAMP_NTZ columns (no session time zone involved)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# How the chat page prints a message time, e.g. "08/08/2020 at 09:05".
CHAT_DATE_FORMAT = "MM/dd/yyyy 'at' HH:mm"

_EPOCH = "1970-01-01 00:00:00"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def chat_date(col) -> Column:
    return F.date_format(_c(col), CHAT_DATE_FORMAT)


def to_second(col) -> Column:
    """Truncate to the whole second."""
    return F.date_trunc("second", _c(col)).cast("timestamp_ntz")


def to_hour(col) -> Column:
    return F.date_trunc("hour", _c(col)).cast("timestamp_ntz")


def epoch_micros(col) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _c(col))


def epoch_seconds(col) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 (floor)."""
    return F.floor(epoch_micros(col) / F.lit(1_000_000)).cast("long")


def seconds_between(start, end) -> Column:
    """end minus start in whole seconds, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000)).cast("long")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or 'yyyy-MM-dd[ HH:mm:ss]' text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    # Text casts to TIMESTAMP_NTZ without any time zone.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def event_time(col) -> Column:
    """Wall-clock NTZ as a TIMESTAMP at the same UTC instant, for watermarks
    and stream windows; no session time zone is involved."""
    return F.timestamp_micros(epoch_micros(col))


def wall_clock(col) -> Column:
    """Inverse of :func:`event_time`: a TIMESTAMP back to wall-clock NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(col)), F.lit(_EPOCH).cast("timestamp_ntz"))
