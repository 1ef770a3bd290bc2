"""Date and time arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps around
daylight saving transitions. These functions avoid that conversion, so results are the same in every session.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    dayofweek,
    hour,
    lit,
    make_dt_interval,
    minute,
)

MICROS_PER_SECOND = 1_000_000
_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Any UTC offset is dropped, not converted."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    interval = _to_column(end) - _to_column(start)
    seconds = interval.cast("long")
    fraction = interval - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch, preserving sort order."""
    return micros_between(timestamp_ntz_literal(_EPOCH), timestamp)


def _minute_of_day(timestamp: Column | str) -> Column:
    return hour(timestamp) * 60 + minute(timestamp)


def count_minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:00 is 1. Negative if the timestamps are reversed."""
    days = datediff(_to_column(end).cast("date"), _to_column(start).cast("date")).cast(
        "long"
    )
    return days * 24 * 60 + _minute_of_day(end) - _minute_of_day(start)


def floor_to_minutes(timestamp: Column | str, minutes: int) -> Column:
    """Round a timestamp down to the start of its bucket. Buckets are ``minutes`` long and restart at midnight."""
    minute_of_day = _minute_of_day(timestamp)
    day_start = _to_column(timestamp).cast("date").cast("timestamp_ntz")
    return day_start + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def week_start(timestamp: Column | str) -> Column:
    """Return the Sunday on or before the timestamp's date."""
    date_col = _to_column(timestamp).cast("date")
    return date_sub(date_col, dayofweek(date_col) - 1)


def count_week_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the Saturday-to-Sunday boundaries crossed."""
    return (datediff(week_start(end), week_start(start)) / 7).cast("long")


def is_since_week_start(timestamp: Column | str, now: datetime) -> Column:
    """Check whether a timestamp is in the calendar week of ``now`` or later. Supports predicate pushdown."""
    return _to_column(timestamp) >= week_start(timestamp_ntz_literal(now)).cast(
        "timestamp_ntz"
    )
