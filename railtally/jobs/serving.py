"""The serving layer: published copies of the marts and the dashboard reports built from them.

Consumers read from a separate folder, so they need no access to the lake and never see a build
in progress.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.config import DEFAULT, Config
from railtally.operators.filters import ALL_DAYS
from railtally.operators.merge import union_evolving
from railtally.plans import reports
from railtally.schemas import DAY
from railtally.sources.files import Location
from railtally.sources.lake import (
    DAILY_SUMMARY,
    MARTS,
    PASSAGES,
    STAGED_STATIONS,
    Lake,
    register_views,
)
from railtally.sources.scratch import Scratch
from railtally.sources.tables import Day, Table, run_concurrently


def served_table(spark: SparkSession, serving: str, name: str) -> Table:
    """Return a published table or report. Marts are partitioned by day, as they are in the lake."""
    return Table(Location(spark, serving) / name, DAY if name in MARTS else None)


def register_served_views(spark: SparkSession, serving: str) -> None:
    """Register published tables as temporary views, plus the aliases ``passages`` and ``daily``."""
    views = {
        name: served_table(spark, serving, name).read()
        for name in (*MARTS, STAGED_STATIONS)
    }
    register_views(views | {"passages": views[PASSAGES], "daily": views[DAILY_SUMMARY]})


def publish(
    lake: Lake, stations: DataFrame, serving: str, days: Sequence[Day] | None = None
) -> DataFrame:
    """Publish the active stations and the marts, optionally limiting the marts to ``days``.

    In a full publish, readers see all four previous tables until all four replacements are written.
    If a write fails, its error is raised; publish again to recover. Returns ``table_name`` and
    ``n_rows``, counted from the published tables.
    """
    tables = {
        name: served_table(lake.spark, serving, name)
        for name in (*MARTS, STAGED_STATIONS)
    }
    if tables[PASSAGES].folder.is_same(lake.mart(PASSAGES).folder):
        raise ValueError("the serving folder must not be the folder of the marts")
    if days is None:
        frames = {name: lake.mart(name).read() for name in MARTS} | {
            STAGED_STATIONS: stations
        }
        writes = {
            name: partial(tables[name].prepare, frames[name], True) for name in tables
        }
        # The fact table is by far the largest, so write it first and skip the rest if it fails.
        commits = [
            writes.pop(PASSAGES)(),
            *run_concurrently(lake.spark, writes.values()),
        ]
        for commit in commits:
            commit()
    else:
        mart_writes = [
            partial(
                tables[name].replace, lake.mart(name).read(days), days, arranged=True
            )
            for name in MARTS
        ]
        run_concurrently(
            lake.spark,
            [*mart_writes, partial(tables[STAGED_STATIONS].replace, stations)],
        )
    return _row_counts(tables, "table_name")


def refresh_dashboard(
    spark: SparkSession,
    serving: str,
    destination: str,
    station: str,
    days: str | None = None,
    config: Config = DEFAULT,
) -> DataFrame:
    """Write the nine reports for a station name and day pattern from the published fact table only.

    The pattern defaults to the latest published day, matching the dashboard's initial view. Returns
    ``report`` and ``n_rows``, counted from the written reports.
    """
    fact = served_table(spark, serving, PASSAGES).read()
    get_report_table = partial(served_table, spark, destination)
    calendar_table = get_report_table("operating_days")
    daily_table = get_report_table("trains_per_day")

    calendar_table.replace(reports.operating_days(fact))
    if days is None:
        days = reports.latest_day(calendar_table.read()) or ALL_DAYS
    with Scratch(spark) as scratch:
        # The fact table is partitioned by day, so filtering by station requires a full scan.
        passages = scratch.keep(reports.station_passages(fact, station))
        daily_table.replace(reports.trains_per_day(passages, station, config))
        frames = reports.dashboard(
            fact, station, days, config, passages, daily_table.read()
        )
        pending = [
            name
            for name in frames
            if get_report_table(name) not in (calendar_table, daily_table)
        ]
        run_concurrently(
            spark,
            (partial(get_report_table(name).replace, frames[name]) for name in pending),
        )
    return _row_counts({name: get_report_table(name) for name in frames}, "report")


def _row_counts(tables: Mapping[str, Table], name_column: str) -> DataFrame:
    return union_evolving(
        *(
            table.read().agg(
                F.lit(name).alias(name_column), F.count("*").alias("n_rows")
            )
            for name, table in tables.items()
        )
    )
