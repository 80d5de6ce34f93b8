"""Row filters used by the loader and the dashboard."""

import re
from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.config import DEFAULT
from railtally.functions.times import local_midnight
from railtally.schemas import DAY

ALL_DAYS = "%"

# Regular loads look back one day, so a missed run is backfilled by the next one.
REGULAR_DAYS_BACK = 1


def filter_by_station_codes(
    df: DataFrame, station_codes: Sequence[str] = DEFAULT.stations
) -> DataFrame:
    """Keep rows that exactly match one of the given station codes."""
    return df.filter(F.col("location_signature").isin(*station_codes))


def filter_by_time_window(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Keep announcements with an advertised time in the half-open interval ``[start, end)``."""
    advertised_time = F.col("advertised_time_at_location")
    return df.filter((advertised_time >= start) & (advertised_time < end))


def filter_by_date_range(
    df: DataFrame, from_date: date, to_date: date, tz: str = DEFAULT.time_zone
) -> DataFrame:
    """Keep announcements whose advertised local date is in the given range, inclusive."""
    return filter_by_time_window(
        df,
        local_midnight(F.lit(from_date), 0, tz),
        local_midnight(F.lit(to_date), 1, tz),
    )


def filter_by_lookback_days(
    df: DataFrame,
    today: Column | date,
    days: int = REGULAR_DAYS_BACK,
    tz: str = DEFAULT.time_zone,
) -> DataFrame:
    """Keep announcements advertised from ``days`` days before ``today`` through tomorrow."""
    today_col = F.lit(today)
    return filter_by_time_window(
        df, local_midnight(today_col, -days, tz), local_midnight(today_col, 2, tz)
    )


def filter_by_county(df: DataFrame, county: int = DEFAULT.county) -> DataFrame:
    """Keep stations in a county. Null ``county_no`` rows are kept, as the feed prefiltered them."""
    return df.filter(
        F.col("county_no").isNull() | F.array_contains("county_no", county)
    )


def drop_deleted(df: DataFrame) -> DataFrame:
    """Drop rows whose ``deleted`` flag is true or null."""
    return df.filter(~F.col("deleted"))


def has_metadata() -> Column:
    """Return a predicate that is true for rows with a non-null product name or operator."""
    return F.col("product_name").isNotNull() | F.col("operator").isNotNull()


def filter_by_station_name(
    df: DataFrame, station_name: str, activity: str | None = None
) -> DataFrame:
    """Keep passages at all stations with this exact name, optionally filtered by activity type."""
    station_df = df.filter(F.col("station_name") == station_name)
    return (
        station_df
        if activity is None
        else station_df.filter(F.col("activity_type") == activity)
    )


def filter_by_day_pattern(df: DataFrame, pattern: str = ALL_DAYS) -> DataFrame:
    """Keep passages whose date, formatted as YYYY-MM-DD, matches a SQL LIKE pattern."""
    if re.fullmatch(r"\d{4}-\d\d-\d\d", pattern):
        # Unlike a LIKE pattern, a date equality predicate is pushed down to the scan.
        with suppress(ValueError):
            return df.filter(F.col(DAY) == date.fromisoformat(pattern))
    return df.filter(F.col(DAY).cast("string").like(pattern))


def filter_with_delay(df: DataFrame) -> DataFrame:
    """Keep passages with a non-null delay, whether based on an actual or an estimated time."""
    return df.filter(F.col("delay_minutes").isNotNull())
