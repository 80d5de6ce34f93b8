"""Staging: flatten raw rows and rename their columns for the models. Values are not cleaned."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from railtally.config import DEFAULT, Config
from railtally.functions.geo import parse_wkt_point
from railtally.functions.times import operating_day
from railtally.functions.values import first_element
from railtally.operators.filters import drop_deleted
from railtally.operators.joins import join_first_children
from railtally.operators.merge import deduplicate_log
from railtally.schemas import DAY, LIST_COLUMNS, PASSAGE_KEY

STAGING_RENAMES = {
    "advertised_train_ident": "train_ident",
    "advertised": "is_advertised",
    "advertised_time_at_location": "advertised_time",
    "estimated_time_at_location": "estimated_time",
    "time_at_location": "actual_time",
    "track_at_location": "track",
    "advertised_location_name": "station_name",
}
STAGED_COLUMNS = (
    "train_ident",
    "location_signature",
    "activity_type",
    "is_advertised",
    "operator",
    "train_owner",
    "product_name",
    "traffic_type",
    "from_signature",
    "to_signature",
    "advertised_time",
    "estimated_time",
    "actual_time",
    "track",
    "canceled",
)


def with_operating_day(records: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Add the operating day to announcements that still have their raw column names."""
    return records.withColumn(
        DAY, operating_day("advertised_time_at_location", config.time_zone)
    )


def flatten_lists(records: DataFrame) -> DataFrame:
    """Replace each array with its first element's value, chosen by position rather than priority."""
    first_values = {
        name: first_element(source, field)
        for source, (field, name) in LIST_COLUMNS.items()
    }
    return records.withColumns(first_values).drop(*LIST_COLUMNS)


def stage_versions(log: DataFrame) -> DataFrame:
    """Stage every row of a log, keeping the columns that identify its source poll."""
    return flatten_lists(log).withColumnsRenamed(STAGING_RENAMES)


def stage_log(log: DataFrame) -> DataFrame:
    """Stage a log of overlapping polls, keeping the latest version of each announcement.

    Arrays are reduced to their first value before deduplication, so only flat rows are shuffled.
    """
    return deduplicate_log(stage_versions(log), PASSAGE_KEY).select(*STAGED_COLUMNS)


def stage_announcements(raw: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Stage each row of the merged raw table, joining its array values from the child tables."""
    flattened = join_first_children(raw, children)
    return flattened.withColumnsRenamed(STAGING_RENAMES).select(*STAGED_COLUMNS)


def stage_stations(raw: DataFrame) -> DataFrame:
    """Return the active stations with their names and coordinates."""
    longitude, latitude = parse_wkt_point("geometry__wgs84")
    active_stations = drop_deleted(raw).withColumnsRenamed(STAGING_RENAMES)
    return active_stations.select(
        "location_signature",
        "station_name",
        "is_advertised",
        longitude.alias("longitude"),
        latitude.alias("latitude"),
    )
