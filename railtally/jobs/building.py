"""Build the marts, either in full from the raw tables or incrementally by day from new polls."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from railtally.operators.merge import upsert
from railtally.plans import checks, marts, staging
from railtally.schemas import PASSAGE_KEY
from railtally.sources.lake import (
    DAILY_SUMMARY,
    PASSAGES,
    STAGED_ANNOUNCEMENTS,
    STAGED_STATIONS,
    TRAINS,
    Lake,
    RawTables,
    register_views,
)
from railtally.sources.scratch import Scratch
from railtally.sources.tables import Day, collect_distinct_days

logger = logging.getLogger(__name__)


def write_marts(
    lake: Lake,
    staged: DataFrame,
    stations: DataFrame,
    days: Sequence[Day] | None = None,
    is_stored: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the three marts, or only the given day partitions, and return the written data.

    Each mart is built from the stored output of the previous one, so Spark knows the train
    dimension's actual size when choosing a join strategy. ``staged`` is materialized once to
    scratch storage unless ``is_stored`` is set. A mart is unchanged until its replacement is
    fully written.
    """
    if not is_stored:
        with Scratch(lake.spark) as scratch:
            return write_marts(
                lake, scratch.keep(staged), stations, days, is_stored=True
            )

    def write_mart(name: str, df: DataFrame, arranged: bool = False) -> DataFrame:
        lake.mart(name).replace(df, days, arranged)
        return lake.mart(name).read(days)

    trains = write_mart(TRAINS, marts.build_train_dimension(staged, lake.config))
    passages = marts.build_passages_by_day(staged, stations, trains, lake.config)
    fact = write_mart(PASSAGES, passages, arranged=True)
    summary = write_mart(DAILY_SUMMARY, marts.build_daily_summary(fact, lake.config))
    return {TRAINS: trains, PASSAGES: fact, DAILY_SUMMARY: summary}


def build_marts(
    lake: Lake, raw: RawTables, days: Sequence[Day] | None = None
) -> DataFrame:
    """Rebuild the marts from raw tables and return the results of the ten data quality checks.

    The two staging models are registered as temporary views. Check results are written to
    ``mart/check_results``. Failures are logged but do not fail the job: an unmatched station code
    must not block publishing the day's metrics. If ``days`` is given, ``raw`` must contain only
    those days, and only they are rebuilt and checked.
    """
    staged = staging.stage_announcements(raw.announcements, raw.children)
    stations = staging.stage_stations(raw.stations)
    register_views({STAGED_ANNOUNCEMENTS: staged, STAGED_STATIONS: stations})
    written_marts = write_marts(lake, staged, stations, days)

    results_table = lake.table("mart", "check_results")
    results_table.replace(checks.check_marts(written_marts, stations, lake.config))
    results = results_table.read()
    for check in results.collect():
        logger.log(
            logging.INFO if check.passed else logging.WARNING,
            "%s on %s.%s: %d offending",
            check.check_name,
            check.model,
            check.column_name,
            check.n_offending,
        )
    return results


def refresh_marts(lake: Lake, polls: DataFrame, stations: DataFrame) -> list[Day]:
    """Incrementally refresh the marts from new polls, rewriting only the affected day partitions.

    Returns the affected days. Other partitions are untouched and keep the station names they were
    built with, so run a full rebuild after a station is renamed.
    """
    batch = staging.stage_versions(staging.with_operating_day(polls, lake.config))
    days = collect_distinct_days(batch)
    merge_fn = partial(upsert, key=PASSAGE_KEY, by_day=True)
    lake.staging("refresh").merge(lake.current, batch, days, merge_fn, arranged=True)
    write_marts(lake, lake.current.read(days), stations, days, is_stored=True)
    return days
