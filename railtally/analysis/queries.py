"""Query entry points that run each analysis on the network log in an archive folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.analysis import (
    feed_quality,
    movements,
    network,
    punctuality,
    sketches,
    sparse_stations,
    timetable,
)
from railtally.plans import marts, staging, versions
from railtally.plans.from_log import (
    read_staged_versions,
    read_network_passages,
    filter_trains_observed_at,
    timed_announcements,
    typed_passages,
)
from railtally.plans.queries import (
    current_announcements,
    fct_train_passages,
    stg_train_stations,
)
from railtally.sources.archive import Archive
from railtally.sources.lake import Lake


def passages_as_of(
    spark: SparkSession,
    folder: str,
    moment: datetime = datetime(2026, 10, 25, 7, tzinfo=UTC),
) -> DataFrame:
    """Rebuild the fact table as of ``moment``, to explain what the dashboard showed then."""
    snapshot = staging.stage_log(
        Archive(spark, folder).log().filter(F.col("fetched_at") <= moment)
    )
    return marts.build_passages(
        snapshot,
        stg_train_stations(spark, folder),
        marts.build_train_dimension(snapshot),
    )


def estimate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the accuracy of the feed's estimated times by station and lead time."""
    return feed_quality.estimate_error_stats(read_staged_versions(spark, folder))


def track_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often the final track differs from the first announced track, per station."""
    return feed_quality.track_change_rates(read_staged_versions(spark, folder))


def retimed_announcements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stale rows of retimed trains, each with its new advertised time."""
    return feed_quality.find_retimed_announcements(read_staged_versions(spark, folder))


def suspect_actual_times(spark: SparkSession, folder: str) -> DataFrame:
    """Find actual times whose delay is an outlier against the train's adjacent observations."""
    return feed_quality.find_suspect_actual_times(timed_announcements(spark, folder))


def revision_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how long each day's announcements kept changing, to size the load lookback window."""
    return feed_quality.revision_ages(
        versions.changed_versions(Archive(spark, folder).log())
    )


def station_reporting_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure reporting completeness and lag per station."""
    return feed_quality.station_reporting_quality(read_staged_versions(spark, folder))


def conflicting_train_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Find train-days for which the train dimension had to resolve conflicting values."""
    return feed_quality.find_train_attribute_conflicts(
        current_announcements(spark, folder)
    )


def timetable_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find trains added, dropped, rerouted or retimed since the same weekday a week earlier."""
    return timetable.weekly_changes(read_staged_versions(spark, folder))


def departure_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headways between scheduled departures per station, destination and day."""
    return timetable.departure_headways(timed_announcements(spark, folder))


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often delays and cancellations break the next connection, per station and day."""
    return timetable.missed_connections(timed_announcements(spark, folder))


def network_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic and punctuality per station-day, with station, day and network totals."""
    return punctuality.network_punctuality(timed_announcements(spark, folder))


def operator_weekly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank operators by weekly on-time share and include the previous week's share."""
    return punctuality.operator_weekly_ranking(read_network_passages(spark, folder))


def hourly_station_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic and punctuality per station, weekday and local hour."""
    return punctuality.hourly_station_profile(timed_announcements(spark, folder))


def rolling_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute distinct trains and punctuality per station over a rolling seven-day window."""
    return punctuality.rolling_punctuality(timed_announcements(spark, folder))


def worst_delays_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most delayed train-days per station."""
    return punctuality.worst_delays_per_station(fct_train_passages(spark, folder))


def route_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic and exact delay percentiles per origin-destination pair."""
    return punctuality.route_delay_summary(
        timed_announcements(spark, folder), stg_train_stations(spark, folder)
    )


def cancelled_train_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return whole and partial cancellations with their first and last cancelled stations."""
    return punctuality.cancelled_train_days(read_network_passages(spark, folder))


def late_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find trains that were late on three or more consecutive running days."""
    return punctuality.late_streaks(timed_announcements(spark, folder))


def disruption_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which several trains at a station were more than ten minutes late."""
    return punctuality.disruption_episodes(timed_announcements(spark, folder))


def train_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize passages into journeys, which may span midnight."""
    return movements.build_journeys(timed_announcements(spark, folder))


def train_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each observed departure with the train's next observation, if at another station."""
    return movements.build_legs(read_network_passages(spark, folder))


def segment_delay_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delay gained and recovered between each pair of consecutive stations."""
    return movements.segment_delay_gain(train_legs(spark, folder))


def station_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compare planned and actual dwell times per station and train type."""
    return movements.dwell_times(
        movements.build_stops(read_network_passages(spark, folder))
    )


def peak_station_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak concurrent train count per station and day."""
    return movements.peak_occupancy(
        movements.build_stops(read_network_passages(spark, folder))
    )


def spot_passing_times(
    spark: SparkSession, folder: str, between: tuple[str, str] = ("Lmm", "Srp")
) -> DataFrame:
    """Interpolate passing times and delays at the midpoint of two stations, with the direction."""
    log = filter_trains_observed_at(Archive(spark, folder).log(), between)
    return movements.interpolate_midpoint_times(
        movements.build_legs(typed_passages(log)), between
    )


def fill_sparse_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing destinations and directions from other passages of the same train."""
    return sparse_stations.fill_directions(current_announcements(spark, folder))


def proxy_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest passenger station to use as a proxy for each location without data."""
    return sparse_stations.find_proxy_stations(
        timed_announcements(spark, folder), stg_train_stations(spark, folder)
    )


def fastest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest scheduled travel time from the home station to every station."""
    return network.fastest_routes(train_legs(spark, folder))


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the earliest actual arrival per station and day, from the home station at 06:00."""
    return network.earliest_arrivals(train_legs(spark, folder))


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find each day's connected components of stations, to show disconnected parts."""
    return network.daily_connected_components(train_legs(spark, folder))


def knock_on_delay_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each late train through preceding late trains to the root of its delay chain."""
    return network.trace_knock_on_delays(timed_announcements(spark, folder))


def approx_distinct_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly and overall distinct trains per station from stored daily sketches."""
    daily_sketches = sketches.write_train_hll_sketches(
        Lake.temporary(spark), read_staged_versions(spark, folder)
    )
    return sketches.estimate_distinct_trains(daily_sketches)


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail delays per station and train type."""
    return sketches.estimate_delay_percentiles(read_network_passages(spark, folder))
