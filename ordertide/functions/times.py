"""Time arithmetic on timezone-naive UTC timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the
session time zone, which shifts them around DST transitions. These expressions avoid that.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600

# Timestamp format for run IDs and batch names, e.g. 20250116T000615Z.
COMPACT_FORMAT = "%Y%m%dT%H%M%SZ"


def as_utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to naive UTC, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def utc_literal(moment: datetime | str) -> Column:
    """Return a UTC timestamp literal. It is constant-folded, which allows predicate pushdown."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval between two timestamps to seconds as an exact decimal."""
    return interval.cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as an exact decimal, negative if ``end`` is before ``start``."""
    return interval_to_seconds(end - start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return day_of(column).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(column)
    )


def is_weekend(day: Column) -> Column:
    """Check whether the date is a Saturday or Sunday; null if the date is null."""
    return F.weekday(day) >= 5


def format_compact_timestamp(column: str) -> Column:
    """Format a timestamp column as :data:`COMPACT_FORMAT`."""
    date_part = F.year(column) * 10_000 + F.month(column) * 100 + F.day(column)
    time_part = F.hour(column) * 10_000 + F.minute(column) * 100 + F.second(column)
    return F.concat(
        F.lpad(date_part, 8, "0"), F.lit("T"), F.lpad(time_part, 6, "0"), F.lit("Z")
    )


def to_microseconds(moment: Column, origin: datetime = EPOCH) -> Column:
    """Return microseconds since ``origin``, which are much cheaper to work with than timestamps."""
    return F.call_function(
        "div", moment - utc_literal(origin), F.lit(timedelta.resolution)
    )


def to_instant(moment: Column, origin: datetime = EPOCH) -> Column:
    """Convert ``moment`` to an instant (``timestamp``), mapping ``origin`` to the Unix epoch."""
    return F.timestamp_micros(to_microseconds(moment, origin))


def from_instant(instant: Column, origin: datetime = EPOCH) -> Column:
    """Invert :func:`to_instant`; by default, return the instant as a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), utc_literal(origin))
