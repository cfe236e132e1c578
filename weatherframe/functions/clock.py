"""Wall-clock (``timestamp_ntz``) arithmetic that is independent of the session time zone.

This module avoids ``date_format``, ``date_trunc`` and ``timestampdiff``, which convert through the
session time zone and shift timestamps that fall in a daylight-saving gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, unix_date

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Epoch-second bounds of the years 0001 to 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_to_interval(seconds: Column | int) -> Column:
    """Convert whole seconds to an interval that can be added to a timestamp."""
    return lit(seconds).cast("interval second")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return _epoch() + seconds_to_interval(seconds)


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return ((timestamp - _epoch()).cast("decimal(18,6)") * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, avoiding the time zone conversion done by ``lit``."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def start_of_day(day: date | Column) -> Column:
    """Return the start of a day. Timestamp filters against it push down to the Parquet scan."""
    return lit(day).cast("timestamp_ntz")


def to_epoch_day(timestamp: Column) -> Column:
    """Convert a date or timestamp to days since the epoch."""
    return unix_date(timestamp.cast("date"))


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return to_epoch_day(timestamp).cast("long") * 24 + hour(timestamp)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert epoch hours to a timestamp. Inverse of :func:`to_epoch_hour`."""
    return from_seconds(epoch_hour.cast("long") * SECONDS_PER_HOUR)


def format_timestamp(timestamp: Column) -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return timestamp.cast("string")
