"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` first convert these values to the session
time zone, which shifts times in a daylight saving gap. These functions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 3_600_000

# Inclusive upper bound of each delay band, in seconds.
DELAY_BANDS = {"minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_date(ts: str) -> Column:
    return F.col(ts).cast("date")


def truncate_to_hour(ts: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.timestamp_add(
        "HOUR", F.hour(ts), truncate_to_date(ts).cast("timestamp_ntz")
    )


def micros_between(start: Column, end: Column) -> Column:
    seconds = (end - start).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def delay_band(micros: Column) -> Column:
    """Return the name of the smallest band that contains the delay, or ``longer``."""
    matches = (
        F.when(micros <= max_seconds * MICROS_PER_SECOND, name)
        for name, max_seconds in DELAY_BANDS.items()
    )
    return F.coalesce(*matches, F.lit("longer"))


def seconds_since_epoch(ts: Column) -> Column:
    """Return whole seconds since the Unix epoch, truncated towards zero."""
    return (ts - timestamp_literal(EPOCH)).cast("bigint")


def add_millis(start: datetime, millis: Column) -> Column:
    return F.timestamp_add("MILLISECOND", millis, timestamp_literal(start))
