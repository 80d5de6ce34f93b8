"""Load saved feed responses into the raw tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.config import Config
from railtally.functions.times import operating_day
from railtally.jobs.raw_tables import MergeResult, merge_announcements, merge_stations
from railtally.operators import filters
from railtally.operators.merge import newest
from railtally.operators.partitioning import choose_task_count
from railtally.operators.summaries import summarize
from railtally.plans.load_runs import resolve_windows, with_run_outcomes
from railtally.plans.open_schema import ColumnNameRegistry, with_all_fields
from railtally.schemas import MERGE_KEY, PROVENANCE_COLUMNS
from railtally.sources import feed
from railtally.sources.lake import Lake
from railtally.sources.scratch import Scratch, held

# A record's raw text uses roughly as much memory as this many flat rows.
_ROWS_PER_RECORD = 4


@dataclass(frozen=True)
class LoadWindow:
    """The range of operating days to load from each response.

    Defaults to the day before the response was fetched through the day after. Polls overlap
    intentionally: a later poll supplies the actual times and covers for a missed run.

    Attributes:
        from_date: The first day of a backfill, regardless of fetch time. Requires ``to_date``.
        to_date: The last day of a backfill, inclusive.
        days_back: Lookback in days for a catch-up load, instead of one day; 0 starts today.
    """

    from_date: date | None = None
    to_date: date | None = None
    days_back: int | None = None

    def __post_init__(self) -> None:
        if (self.from_date is None) != (self.to_date is None):
            raise ValueError("a backfill needs both its first and its last day")
        if self.from_date is not None and self.days_back is not None:
            raise ValueError("give a range of days or a number of days back, not both")

    def select(self, records: DataFrame, tz: str) -> DataFrame:
        if self.from_date is not None:
            return filters.filter_by_date_range(
                records, self.from_date, self.to_date, tz
            )
        days = filters.REGULAR_DAYS_BACK if self.days_back is None else self.days_back
        return filters.filter_by_lookback_days(
            records, operating_day("fetched_at", tz), days, tz
        )


DEFAULT_LOAD_WINDOW = LoadWindow()


def load_announcements(
    lake: Lake,
    responses: DataFrame,
    window: LoadWindow = DEFAULT_LOAD_WINDOW,
    all_fields: bool = False,
) -> MergeResult:
    """Merge announcements for the configured stations and load window into the raw tables.

    Failed responses and records with an incomplete key are skipped. With ``all_fields``, fields
    outside the declared schema are stored too.
    """
    records = (feed.keyed_records if all_fields else feed.announcements_in)(responses)
    monitored = filters.filter_by_station_codes(records, lake.config.stations)
    batch = window.select(monitored, lake.config.time_zone)
    return (
        _merge_all_fields(lake, batch)
        if all_fields
        else merge_announcements(lake, batch)
    )


def load_stations(lake: Lake, responses: DataFrame) -> None:
    """Merge the stations in the configured county into the raw station table."""
    merge_stations(
        lake,
        filters.filter_by_county(feed.extract_stations(responses), lake.config.county),
    )


def execute_load_runs(
    lake: Lake,
    runs: DataFrame,
    announcement_responses: DataFrame,
    station_responses: DataFrame,
    all_fields: bool = False,
) -> DataFrame:
    """Execute a table of load runs, each with its own feeds and window, and return a run report.

    The highest ``load_seq`` takes precedence regardless of processing order, so all runs are
    loaded together with a single join. A rejected or failed run writes nothing. The report contains
    each run's ``outcome`` and its distinct announcement and station counts.
    """
    parsed_announcements = feed.parse_responses(
        announcement_responses, feed.ANNOUNCEMENT_LIST
    )
    parsed_stations = feed.parse_responses(station_responses, feed.STATION_LIST)
    with Scratch(lake.spark) as scratch:
        # Run outcomes and records come from the same response bodies, so parse them only once.
        with (
            held(parsed_announcements.drop("body")) as announcement_feed,
            held(parsed_stations.drop("body")) as station_feed,
        ):
            outcomes, announcements, stations = _materialize_run_results(
                runs, announcement_feed, station_feed, all_fields, lake.config, scratch
            )

        (_merge_all_fields if all_fields else merge_announcements)(lake, announcements)
        merge_stations(lake, stations)

        report = outcomes.select("load_seq", "outcome")
        for counts in (
            summarize(
                announcements,
                ["load_seq"],
                n_announcements=F.count_distinct(*MERGE_KEY),
            ),
            summarize(
                stations,
                ["load_seq"],
                n_stations=F.count_distinct("location_signature"),
            ),
        ):
            report = report.join(counts, "load_seq", "left")
        return Scratch(lake.spark).keep(
            report.fillna(0, ["n_announcements", "n_stations"])
        )


def _materialize_run_results(
    runs: DataFrame,
    announcement_responses: DataFrame,
    station_responses: DataFrame,
    all_fields: bool,
    config: Config,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return the run outcomes and the announcements and stations to load."""
    records = (feed.keyed_records if all_fields else feed.announcements_in)(
        announcement_responses
    )
    monitored = filters.filter_by_station_codes(records, config.stations)
    county_stations = filters.filter_by_county(
        feed.extract_stations(station_responses), config.county
    )
    windows = resolve_windows(runs, config.time_zone)
    outcomes = scratch.keep(
        with_run_outcomes(windows, announcement_responses, station_responses)
    )
    records_in_window = filters.filter_by_time_window(
        monitored.join(outcomes.filter("loads_announcements"), "load_seq"),
        F.col("window_start"),
        F.col("window_end"),
    )
    announcements = scratch.keep(records_in_window.select(*monitored.columns))
    stations = scratch.keep(
        county_stations.join(outcomes.filter("loads_stations"), "load_seq", "left_semi")
    )
    return outcomes, announcements, stations


def _merge_all_fields(lake: Lake, taken: DataFrame) -> MergeResult:
    """Merge all fields of the selected records. Filtered-out records do not add columns."""
    registry_table = lake.table("settings", "column_names")
    registry = (
        ColumnNameRegistry(*registry_table.read().first())
        if registry_table.exists()
        else ColumnNameRegistry()
    )
    original_json = registry.to_json()
    with Scratch(lake.spark) as scratch:
        versions = scratch.keep(taken.select(*PROVENANCE_COLUMNS, *MERGE_KEY, "record"))
        # The schema is inferred from all versions, but only the latest per key needs parsing.
        n_tasks = choose_task_count(lake.spark, versions.count() * _ROWS_PER_RECORD)
        latest = newest(versions.repartition(n_tasks, *MERGE_KEY), MERGE_KEY)
        records = with_all_fields(latest, registry, fields_of=versions)
        if registry.to_json() != original_json:
            registry_table.replace(
                lake.spark.range(1).select(F.lit(registry.to_json()).alias("names"))
            )
        return merge_announcements(lake, records, reread=True)
