"""Compute the models, reports and checks directly from an archive folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.config import DEFAULT
from railtally.functions.times import local_midnight
from railtally.operators.filters import (
    ALL_DAYS,
    filter_by_station_codes,
    filter_by_time_window,
)
from railtally.plans import checks, marts, reports, staging
from railtally.schemas import PASSAGE_KEY, STATION
from railtally.sources.archive import Archive
from railtally.sources.lake import DAILY_SUMMARY, PASSAGES, TRAINS
from railtally.sources.scratch import Scratch

HOME_STATION = DEFAULT.home_name


def stg_train_announcements(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the stored raw table and its child tables into one row per announcement."""
    archive = Archive(spark, folder)
    return staging.stage_announcements(archive.announcements(), archive.children())


def current_announcements(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the network's overlapping polls to the latest flat row per announcement."""
    return staging.stage_log(Archive(spark, folder).log())


def stg_train_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active stations with their names and coordinates."""
    return staging.stage_stations(Archive(spark, folder).stations())


def dim_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operator, product and derived type per train and operating day."""
    return marts.build_train_dimension(current_announcements(spark, folder))


def fct_train_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's arrivals and departures with names, train type, direction and delay."""
    staged = current_announcements(spark, folder)
    return marts.build_passages(
        staged, stg_train_stations(spark, folder), marts.build_train_dimension(staged)
    )


def agg_passages_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trains, cancellations and punctuality by day, station, direction and train type."""
    return marts.build_daily_summary(fct_train_passages(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the marts' required columns, and passages without a train type."""
    # Deduplicate the log once for all three models, materializing only the columns needed here.
    staged = current_announcements(spark, folder)
    scratch = Scratch(spark)
    projected = scratch.keep(
        staged.select(*PASSAGE_KEY, *marts.TRAIN_ATTRIBUTES, "to_signature")
    )
    trains = scratch.keep(marts.build_train_dimension(projected))
    stations = stg_train_stations(spark, folder)
    fact = marts.build_passages_by_day(projected.to(staged.schema), stations, trains)
    models = {
        PASSAGES: fact,
        TRAINS: trains,
        DAILY_SUMMARY: marts.build_daily_summary(fact),
    }
    counts = checks.count_violations(
        models, [*checks.NOT_NULL_CHECKS, checks.TRAIN_TYPE_CHECK]
    )
    n_null = F.col("n_offending")
    return counts.select(
        "model",
        "column_name",
        "n_rows",
        n_null.alias("n_null"),
        (n_null == 0).alias("passed"),
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid station codes, activities and directions in the line's fact table."""
    archive = Archive(spark, folder)
    staged = staging.stage_announcements(
        archive.announcements(), archive.children(["to_location"])
    )
    return checks.find_invalid_values(
        marts.with_timing(staged), checks.build_accepted_value_checks()
    )


def check_station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find station, origin and destination codes that match no active station."""
    return checks.find_unknown_stations(
        current_announcements(spark, folder), stg_train_stations(spark, folder)
    )


def check_child_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Check each stored child table for orphan rows, missing arrays and multi-element arrays."""
    archive = Archive(spark, folder)
    return checks.child_table_health(archive.announcements(), archive.children())


def operating_days(spark: SparkSession, folder: str) -> DataFrame:
    """The days with traffic, newest first."""
    return reports.operating_days(
        staging.with_operating_day(Archive(spark, folder).log())
    )


def train_counts(
    spark: SparkSession, folder: str, station: str = HOME_STATION, days: str = ALL_DAYS
) -> DataFrame:
    """Count distinct trains at a station, both for a day pattern and for the latest day."""
    patterns = [days, reports.latest_day(_read_latest_time(spark, folder)) or days]
    fact = _read_station_passages(spark, folder, station)
    return reports.train_counts_by_pattern(fact, station, patterns)


def departure_board(
    spark: SparkSession, folder: str, station: str = HOME_STATION, days: str = ALL_DAYS
) -> DataFrame:
    """List a station's departures on the days that match a pattern."""
    return reports.departure_board(
        _read_station_passages(spark, folder, station), station, days
    )


def latest_day_board(
    spark: SparkSession, folder: str, station: str = HOME_STATION
) -> DataFrame:
    """List a station's departures on the latest operating day, the dashboard's default view."""
    latest = reports.latest_day(_read_latest_time(spark, folder))
    return reports.departure_board(
        _read_station_passages(spark, folder, station, latest), station
    )


def trains_per_day(
    spark: SparkSession, folder: str, station: str = HOME_STATION
) -> DataFrame:
    """Count distinct trains at a station per day, in total and by direction."""
    return reports.trains_per_day(
        _read_station_passages(spark, folder, station), station
    )


def mean_trains_per_day(
    spark: SparkSession, folder: str, station: str = HOME_STATION
) -> DataFrame:
    """Compute the mean number of distinct trains per day at a station."""
    return reports.mean_trains_per_day(trains_per_day(spark, folder, station))


def trains_per_day_by_direction(
    spark: SparkSession, folder: str, station: str = HOME_STATION
) -> DataFrame:
    """Return a station's daily train counts as one series per direction."""
    return reports.trains_per_day_by_direction(trains_per_day(spark, folder, station))


def punctuality_per_day(
    spark: SparkSession, folder: str, station: str = HOME_STATION
) -> DataFrame:
    """Compute a station's measured passage count, mean delay and on-time share per day."""
    return reports.punctuality_per_day(
        _read_station_passages(spark, folder, station), station
    )


def punctuality_overall(
    spark: SparkSession, folder: str, station: str = HOME_STATION
) -> DataFrame:
    """Compute a station's mean delay, on-time share and maximum delay over the whole period."""
    return reports.punctuality_overall(
        _read_station_passages(spark, folder, station), station
    )


def delay_distribution(
    spark: SparkSession, folder: str, station: str = HOME_STATION
) -> DataFrame:
    """Count a station's passages in each delay band."""
    return reports.delay_distribution(
        _read_station_passages(spark, folder, station), station
    )


def _read_latest_time(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log's latest advertised time and its operating day. No deduplication is needed."""
    time_col = "advertised_time_at_location"
    return staging.with_operating_day(
        Archive(spark, folder).log().agg(F.max(time_col).alias(time_col))
    )


def _read_station_passages(
    spark: SparkSession, folder: str, station: str, day: str | None = None
) -> DataFrame:
    """Read the fact rows for one station name, optionally limited to a single day.

    Station and time are part of the merge key, so the station code and time range filters are
    pushed down to the log scan. Train attributes come from the whole network, and Spark prunes
    that join for reports that don't use them.
    """
    stations = stg_train_stations(spark, folder)
    codes = stations.filter(F.col("station_name") == station).select(STATION)
    station_log = filter_by_station_codes(
        Archive(spark, folder).log(), [code for (code,) in codes.collect()]
    )
    if day is not None:
        station_log = filter_by_time_window(
            station_log, *(local_midnight(F.lit(day).cast("date"), n) for n in (0, 1))
        )
    return marts.build_passages(
        staging.stage_log(station_log), stations, dim_trains(spark, folder)
    )
