"""Common analysis inputs derived from an archive's log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.operators.filters import filter_by_station_codes
from railtally.operators.summaries import summarize
from railtally.plans import marts, staging
from railtally.schemas import STATION
from railtally.sources.archive import Archive
from railtally.sources.scratch import Scratch


def read_staged_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Read and stage every row of the network's log, without deduplicating."""
    return staging.stage_versions(Archive(spark, folder).log())


def timed_announcements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current announcements with day, direction and delay, without joining dimensions."""
    return marts.with_timing(staging.stage_log(Archive(spark, folder).log()))


def read_network_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the network's passages with train types but without station names."""
    return typed_passages(Archive(spark, folder).log())


def typed_passages(log: DataFrame) -> DataFrame:
    """Build passages with train types from a log or subset that has all rows of each of its trains."""
    staged = staging.stage_log(log)
    return marts.build_passages_without_names(
        staged, marts.build_train_dimension(staged)
    )


def filter_trains_observed_at(
    log: DataFrame, station_codes: Sequence[str]
) -> DataFrame:
    """Keep all rows of trains that have an actual time, in any version, at every given station."""
    train_key = "advertised_train_ident"
    observed = filter_by_station_codes(log, station_codes).dropna(
        subset="time_at_location"
    )
    counts = summarize(observed, [train_key], n_stations=F.count_distinct(STATION))
    # Materializing the trains gives Spark their size, so it can join without shuffling the log.
    trains = counts.filter(F.col("n_stations") == len(set(station_codes))).select(
        train_key
    )
    return log.join(Scratch(log.sparkSession).keep(trains), train_key, "left_semi")
