"""The end-to-end daily pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from railtally.jobs.building import build_marts
from railtally.jobs.loading import (
    DEFAULT_LOAD_WINDOW,
    LoadWindow,
    load_announcements,
    load_stations,
)
from railtally.jobs.serving import publish, served_table
from railtally.plans.staging import stage_stations
from railtally.sources.lake import MARTS, Lake


@dataclass(frozen=True)
class RefreshReport:
    """The results of the ten data quality checks and the row count of each published table."""

    checks: DataFrame
    published: DataFrame


def daily_refresh(
    lake: Lake,
    announcement_responses: DataFrame,
    station_responses: DataFrame,
    serving: str,
    window: LoadWindow = DEFAULT_LOAD_WINDOW,
    all_fields: bool = False,
    loaded_days_only: bool = False,
) -> RefreshReport:
    """Load both feeds, rebuild and check the marts, and publish them.

    The stages are idempotent and share state only through stored tables, so rerunning the pipeline
    recovers from a failure at any point.

    With ``loaded_days_only``, previously published marts are rebuilt only for the days present in
    the responses, so the cost of a run does not grow with the history. Other days keep their old
    station names until the next full run.
    """
    merge_result = load_announcements(lake, announcement_responses, window, all_fields)
    load_stations(lake, station_responses)
    days = (
        merge_result.days if loaded_days_only and _is_published(lake, serving) else None
    )
    raw = lake.raw(days)
    checks = build_marts(lake, raw, days)
    return RefreshReport(
        checks, publish(lake, stage_stations(raw.stations), serving, days)
    )


def _is_published(lake: Lake, serving: str) -> bool:
    serving_tables = (served_table(lake.spark, serving, name) for name in MARTS)
    return all(table.exists() for table in (*map(lake.mart, MARTS), *serving_tables))
