"""Date and delay arithmetic that is independent of the session time zone.

Spark's ``to_date``, ``hour`` and ``timestampdiff`` interpret timestamps in the session time zone.
These functions use epoch values instead and take the time zone as an argument.
"""

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.config import DEFAULT

MINUTE_MICROS = 60_000_000
DAY_SECONDS = 86_400

ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"


def operating_day(ts: Column | str, tz: str = DEFAULT.time_zone) -> Column:
    """Return the calendar date of a timestamp in time zone ``tz``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(local_seconds / DAY_SECONDS).cast("int"))


def micros_of_day(ts: Column | str, tz: str = DEFAULT.time_zone) -> Column:
    """Return the local wall-clock time as microseconds past 00:00."""
    return F.pmod(
        F.unix_micros(F.from_utc_timestamp(ts, tz)), F.lit(DAY_SECONDS * 1_000_000)
    )


def local_hour(ts: Column | str, tz: str = DEFAULT.time_zone) -> Column:
    """Return the local hour of day, from 0 to 23."""
    return F.floor(micros_of_day(ts, tz) / (60 * MINUTE_MICROS)).cast("int")


def local_instant(
    day: Column | str, local_time: time, tz: str = DEFAULT.time_zone
) -> Column:
    """Combine a date and a local time in time zone ``tz`` into a timestamp."""
    seconds_of_day = 3600 * local_time.hour + 60 * local_time.minute + local_time.second
    local_seconds = F.unix_date(day).cast("long") * DAY_SECONDS + seconds_of_day
    return F.to_utc_timestamp(F.timestamp_seconds(local_seconds), tz)


def local_midnight(
    day: Column | str, offset_days: int = 0, tz: str = DEFAULT.time_zone
) -> Column:
    """Return the start-of-day timestamp for ``day`` plus ``offset_days`` in time zone ``tz``."""
    return local_instant(F.date_add(day, offset_days), time.min, tz)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def time_slot(ts: Column | str, minutes: int = 1) -> Column:
    """Return the index of the epoch-aligned, ``minutes``-long bucket containing a timestamp."""
    return F.floor(F.unix_seconds(ts) / (60 * minutes))


def slot_start(slot: Column, minutes: int) -> Column:
    """Return the start timestamp of a ``time_slot`` bucket."""
    return F.timestamp_seconds(slot * (60 * minutes))


def effective_time(actual: Column | str, estimated: Column | str) -> Column:
    """Return the actual time, falling back to the estimated time."""
    return F.coalesce(actual, estimated)


def delay_minutes(advertised: Column | str, effective: Column | str) -> Column:
    """Return the signed delay in minutes, truncating both timestamps to the minute first.

    10:00:50 to 10:01:10 is 1, and 10:00:00 to 09:59:30 is -1.
    """
    return time_slot(effective) - time_slot(advertised)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating both to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def within_minutes(start: Column | str, end: Column | str, minutes: int) -> Column:
    """Return whether the elapsed time from ``start`` to ``end`` is at most ``minutes``."""
    return micros_between(start, end) <= minutes * MINUTE_MICROS


def minutes_after(ts: Column | str, minutes: int) -> Column:
    """Add ``minutes`` of elapsed time to a timestamp; negative values subtract."""
    return F.timestamp_micros(F.unix_micros(ts) + minutes * MINUTE_MICROS)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset or Z; return null for anything else."""
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.when(text.rlike(ISO_INSTANT_PATTERN), with_seconds.try_cast("timestamp"))


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format; return null for anything else."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
