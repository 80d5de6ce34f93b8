"""Queries that replay an archive folder through the streaming pipelines.

Each function lands the archived rows as files in several batches, restarts the production stream
against a temporary lake for each batch, and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from railtally.plans.queries import stg_train_stations
from railtally.schemas import DAY
from railtally.sources.archive import Archive
from railtally.sources.lake import Lake
from railtally.sources.scratch import Scratch
from railtally.streaming import ingest, monitoring, traffic
from railtally.streaming.views import LiveView


def stream_ingest_announcements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each announcement from a stream of saved responses."""
    lake = Lake.temporary(spark)
    responses = Archive(spark, folder).announcement_responses()
    with Scratch(spark) as scratch:
        ingest.replay_responses(lake, responses, scratch.path("landing"))
    return ingest.announcement_journal(lake).read().drop(DAY)


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily summary, updated incrementally as polls arrive and revise earlier days."""
    return _replay_view(
        folder,
        traffic.DailySummary(Lake.temporary(spark), stg_train_stations(spark, folder)),
    )


def stream_departure_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Return a live board of the next ten departures at each station."""
    return _replay_view(
        folder,
        traffic.DepartureBoards(
            Lake.temporary(spark), stg_train_stations(spark, folder)
        ),
    )


def stream_delay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts raised when a train is first reported late or cancelled, with active status."""
    return _replay_view(folder, traffic.DelayAlerts(Lake.temporary(spark)))


def stream_train_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each train's last known position and delay."""
    return _replay_view(
        folder,
        traffic.TrainPositions(
            Lake.temporary(spark), stg_train_stations(spark, folder)
        ),
    )


def stream_sliding_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Return punctuality per station over one-hour windows that slide every 15 minutes."""
    return _replay_view(folder, traffic.SlidingPunctuality(Lake.temporary(spark)))


def stream_feed_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return record counts per station and hour, with redelivered records deduplicated."""
    return _replay_view(folder, monitoring.FeedVolume(Lake.temporary(spark)))


def stream_station_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps of over an hour within a day in which a station sent no data."""
    return _replay_view(folder, monitoring.StationSilences(Lake.temporary(spark)))


def _replay_view(folder: str, view: LiveView) -> DataFrame:
    log = Archive(view.lake.spark, folder).log()
    with Scratch(view.lake.spark) as scratch:
        ingest.replay_polls(view.lake, log, scratch.path("landing"), [view])
    return view.read()
