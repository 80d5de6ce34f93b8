"""Backfill missing stations to fix a failed station coverage check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.jobs.raw_tables import merge_stations
from railtally.operators.joins import find_orphan_rows
from railtally.operators.merge import newest
from railtally.plans.staging import stage_stations
from railtally.plans.stations import count_passages_per_signature
from railtally.schemas import STATION
from railtally.sources import feed
from railtally.sources.lake import Lake
from railtally.sources.scratch import Scratch


def backfill_missing_stations(
    lake: Lake, responses: DataFrame, passages: DataFrame
) -> DataFrame:
    """Load stations, from any county, that passages reference but that aren't active in the lake.

    Trains can originate or terminate outside the county covered by the regular load. The latest
    record for each missing station is merged, then coverage is rechecked. Returns each missing
    station's ``signature`` and ``outcome``: ``closed`` if resolved, ``not_live`` if it isn't active
    in the feed either, or ``unknown`` if the feed has no record of it.
    """
    scratch = Scratch(lake.spark)
    referenced_stations = scratch.keep(count_passages_per_signature(passages))

    def find_missing_stations() -> DataFrame:
        return find_orphan_rows(
            referenced_stations, stage_stations(lake.stations.read()), STATION
        )

    missing_stations = scratch.keep(find_missing_stations())
    candidates = feed.extract_stations(responses).join(
        missing_stations, STATION, "left_semi"
    )
    records = scratch.keep(newest(candidates, [STATION]))
    merge_stations(lake, records)

    still_missing = find_missing_stations().select(
        STATION, F.lit(True).alias("remains")
    )
    outcome = (
        F.when(F.col("remains").isNull(), "closed")
        .when(F.col("load_seq").isNull(), "unknown")
        .otherwise("not_live")
    )
    report = missing_stations.join(records, STATION, "left").join(
        still_missing, STATION, "left"
    )
    return scratch.keep(
        report.select(
            F.col(STATION).alias("signature"),
            outcome.alias("outcome"),
            F.col("advertised_location_name").alias("station_name"),
            F.array_min("county_no").alias("county_no"),
            "n_passages",
        )
    )
