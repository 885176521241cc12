"""Keys and conversions for timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert these through the session time zone, which shifts
values that fall in a DST gap. Nothing here depends on the session or system time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MINUTE_MS = 1000 * MINUTE
UTC = "UTC"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_seconds(time: Column | str) -> Column:
    """Return seconds since the Unix epoch, treating the timestamp as UTC and rounding down."""
    time, epoch = _to_column(time), _epoch()
    # unix_timestamp is much cheaper, but it truncates towards zero, rounding pre-epoch values up.
    pre_epoch_seconds = F.floor((time - epoch).cast("decimal(20,6)")).cast("long")
    return F.when(time < epoch, pre_epoch_seconds).otherwise(F.unix_timestamp(time))


def epoch_minute(time: Column | str) -> Column:
    """Return minutes since the Unix epoch, rounded down."""
    return F.floor(epoch_seconds(time) / MINUTE)


def epoch_hour(time: Column | str) -> Column:
    """Return hours since the Unix epoch, rounded down."""
    return F.floor(epoch_seconds(time) / HOUR)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return _epoch() + _to_column(seconds).cast("interval second")


def from_epoch_minute(minute: Column | str) -> Column:
    """Return the start timestamp of an epoch minute."""
    return from_epoch_seconds(_to_column(minute) * MINUTE)


def from_epoch_hour(hour: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return from_epoch_seconds(_to_column(hour) * HOUR)


def to_local_time(utc_time: Column | str, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    utc_time = _to_column(utc_time)
    return (
        utc_time
        if zone == UTC
        else F.convert_timezone(F.lit(UTC), F.lit(zone), utc_time)
    )


def minute_ms(time: Column | str, zone: str = UTC) -> Column:
    """Truncate a local time in ``zone`` to the minute and convert it to epoch milliseconds.

    A time in a DST overlap or gap uses the offset in effect before the transition.
    """
    local_ms = epoch_minute(time) * MINUTE_MS
    if zone == UTC:
        return local_ms
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(local_ms), zone))


def text_key(time: Column | str) -> Column:
    """Concatenate year, zero-based month, day, hour and minute without padding.

    Different minutes can collide, so use this only as a sort key, never as a join key.
    """
    parts = (
        F.year(time),
        F.month(time) - 1,
        F.dayofmonth(time),
        F.hour(time),
        F.minute(time),
    )
    return F.concat(*(part.cast("string") for part in parts))
