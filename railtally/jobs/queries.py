"""Dry runs of the batch jobs against an archive folder, plus feed and load reports.

A dry run executes the real job against a temporary lake in the shared checkpoint folder and returns
its output. The archive is never modified, and the lake is deleted when the application ends.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.config import DEFAULT, Config
from railtally.functions.times import local_midnight, operating_day
from railtally.jobs import (
    audit,
    building,
    daily,
    loading,
    log_upkeep,
    raw_tables,
    serving,
    station_gaps,
)
from railtally.jobs.loading import LoadWindow
from railtally.operators.filters import ALL_DAYS, REGULAR_DAYS_BACK
from railtally.operators.merge import union_evolving
from railtally.operators.partitioning import choose_task_count
from railtally.operators.summaries import summarize
from railtally.plans import feed_profile, load_runs, staging, versions
from railtally.plans import queries as models
from railtally.plans import stations as station_plans
from railtally.schemas import DAY, FEED_COLUMNS, MERGE_KEY, STATION_COLUMNS
from railtally.sources import feed, landing
from railtally.sources.archive import Archive
from railtally.sources.lake import (
    ANNOUNCEMENTS,
    CHILD_PREFIX,
    DAILY_SUMMARY,
    PASSAGES,
    Lake,
)
from railtally.sources.scratch import Scratch
from railtally.sources.tables import is_in_days

_ELEMENT_COLUMNS = (
    "list_name",
    "list_idx",
    "location_name",
    "priority",
    "order_no",
    "description",
)


def read_announcement_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return all accepted response records, typed and flattened, with their poll and position."""
    responses = feed.deduplicate_responses(
        Archive(spark, folder).announcement_responses()
    )
    return staging.flatten_lists(feed.announcements_in(responses))


def preview_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five earliest feed records and the total count, without loading anything."""
    return feed_profile.preview(
        feed.announcements_in(Archive(spark, folder).announcement_responses())
    )


def discover_feed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """List every field in the feed with its JSON types and the polls it appeared in."""
    responses = feed.deduplicate_responses(
        Archive(spark, folder).announcement_responses()
    )
    records = feed.extract_records(responses, feed.ANNOUNCEMENT_LIST)
    return feed_profile.build_field_inventory(
        feed_profile.compute_field_statistics(records, Scratch(spark))
    )


def audit_feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Report each saved response's status and record counts, and quarantine unloadable data."""
    return audit.audit_responses(
        Lake.temporary(spark), Archive(spark, folder).announcement_responses()
    )


def resolve_load_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each load run's arguments and resolve them to a window of whole local days."""
    windows = load_runs.resolve_windows(Archive(spark, folder).load_runs())
    return windows.select(
        "load_seq", "status", "window_start", "window_end", "window_hours"
    )


def day_load_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the successful loads covering each day and flag days that need a catch-up load."""
    archive = Archive(spark, folder)
    windows = load_runs.resolve_windows(archive.load_runs())
    outcomes = load_runs.with_run_outcomes(
        windows, archive.announcement_responses(), archive.station_responses()
    )
    return load_runs.compute_day_coverage(outcomes, windows)


def ingest_announcements(
    spark: SparkSession, folder: str, config: Config = DEFAULT
) -> DataFrame:
    """Run the regular load and return the raw table with each announcement's child row count."""
    lake, responses = _prepare_announcement_load(spark, folder, config)
    loading.load_announcements(lake, responses)
    child_rows = _union_child_tables(_read_child_tables(lake))
    counts = summarize(child_rows, [F.col("parent_id").alias("row_id")], n=F.count("*"))
    merged = lake.announcements.read().join(counts, "row_id", "left")
    return merged.select(*FEED_COLUMNS, F.zeroifnull("n").alias("n_child_rows"))


def upsert_child_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the regular load and return the rows of all four child tables with their parent keys."""
    lake, responses = _prepare_announcement_load(spark, folder)
    loading.load_announcements(lake, responses)
    return _join_parent_keys(lake.announcements.read(), _read_child_tables(lake)).drop(
        "parent_id"
    )


def backfill_date_range(
    spark: SparkSession,
    folder: str,
    from_date: date = date(2026, 10, 21),
    to_date: date = date(2026, 10, 25),
) -> DataFrame:
    """Backfill a date range and return the raw table, marking rows inserted, replaced or kept."""
    window = LoadWindow(from_date, to_date)
    lake, responses = _prepare_announcement_load(spark, folder)
    outcomes = loading.load_announcements(lake, responses, window).written
    merged = lake.announcements.read().join(outcomes, "row_id", "left")
    return merged.select(
        *FEED_COLUMNS, F.coalesce("outcome", F.lit("kept")).alias("outcome")
    )


def catch_up_days_back(
    spark: SparkSession, folder: str, days_back: int = 2
) -> DataFrame:
    """Count rows per day and station after a catch-up, and those a regular load would miss."""
    lake, responses = _prepare_announcement_load(spark, folder)
    loading.load_announcements(lake, responses, LoadWindow(days_back=days_back))
    age_days = F.datediff(operating_day("fetched_at"), DAY)
    return summarize(
        lake.announcements.read(),
        [DAY, "location_signature"],
        n_rows=F.count("*"),
        n_loaded=F.count("load_seq"),
        n_recovered=F.count_if(age_days > REGULAR_DAYS_BACK),
        n_with_actual=F.count("time_at_location"),
    )


def ingest_open_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load all fields and profile each raw column: type, whether new, row and non-null counts.

    Runs two loads; the second uses the responses from after the feed's schema changed.
    """
    lake, responses = _prepare_announcement_load(spark, folder)

    def read_raw_tables() -> dict[str, DataFrame]:
        children = {
            CHILD_PREFIX + name: df for name, df in _read_child_tables(lake).items()
        }
        return {ANNOUNCEMENTS: lake.announcements.read(), **children}

    def profile_columns(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.lit(column not in original_columns.get(name, ())).alias("is_new"),
                F.count("*").alias("n_rows"),
                F.count(column).alias("n_values"),
            )
            for column, data_type in df.dtypes
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    original_columns = {name: df.columns for name, df in read_raw_tables().items()}
    loading.load_announcements(lake, responses, all_fields=True)
    evolved_responses = _restore_landing_files(
        lake, "evolved", Archive(spark, folder).evolved_responses()
    )
    loading.load_announcements(lake, evolved_responses, all_fields=True)
    return union_evolving(
        *(profile_columns(name, df) for name, df in read_raw_tables().items())
    )


def ingest_stations(
    spark: SparkSession, folder: str, config: Config = DEFAULT
) -> DataFrame:
    """Load the saved station responses and return the raw station table."""
    lake, _ = _build_lake_with_stations(spark, folder, config)
    return lake.stations.read().select(*STATION_COLUMNS)


def station_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report stations the load adds, renames, moves or deletes, and the passages it makes stale."""
    before = Archive(spark, folder).stations()
    after = ingest_stations(spark, folder)
    return station_plans.detect_station_changes(
        before, after, models.current_announcements(spark, folder)
    )


def close_station_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill referenced stations missing from the county load and report each outcome."""
    lake, responses = _build_lake_with_stations(spark, folder)
    passages = models.current_announcements(spark, folder)
    return station_gaps.backfill_missing_stations(lake, responses, passages)


def run_load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Execute every load run and return its outcome with announcement and station counts."""
    archive = Archive(spark, folder)
    lake, announcements = _prepare_announcement_load(spark, folder)
    raw_tables.import_stations(lake, archive.stations())
    stations = _restore_landing_files(lake, "stations", archive.station_responses())
    return loading.execute_load_runs(lake, archive.load_runs(), announcements, stations)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and check all marts from the stored raw tables and return the line's fact table."""
    lake = Lake.temporary(spark)
    building.build_marts(lake, Archive(spark, folder).raw())
    return lake.mart(PASSAGES).read()


def mart_check_results(spark: SparkSession, folder: str) -> DataFrame:
    """Build all marts from stored raw tables and return the ten checks with violation counts."""
    return building.build_marts(Lake.temporary(spark), Archive(spark, folder).raw())


def incremental_mart_refresh(
    spark: SparkSession, folder: str, increment_from: date = date(2026, 10, 26)
) -> DataFrame:
    """Build the daily summary from polls before ``increment_from``, then refresh it with the rest.

    The ``touched`` column marks the days that the refresh rewrote.
    """
    lake = Lake.temporary(spark)
    log = Archive(spark, folder).log()
    stations = models.stg_train_stations(spark, folder)
    is_new = F.col("fetched_at") >= local_midnight(F.lit(increment_from))
    building.refresh_marts(lake, log.filter(~is_new), stations)
    refreshed_days = building.refresh_marts(lake, log.filter(is_new), stations)
    return (
        lake.mart(DAILY_SUMMARY)
        .read()
        .withColumn("touched", is_in_days(refreshed_days))
    )


def publish_serving_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the network's marts and active stations to a serving folder and return row counts."""
    lake = Lake.temporary(spark)
    stations = models.stg_train_stations(spark, folder)
    building.write_marts(lake, models.current_announcements(spark, folder), stations)
    return serving.publish(lake, stations, Scratch(spark).path("serving"))


def refresh_dashboard(
    spark: SparkSession,
    folder: str,
    station: str = DEFAULT.home_name,
    days: str = ALL_DAYS,
) -> DataFrame:
    """Write the nine reports from the network's published fact table and return row counts."""
    scratch = Scratch(spark)
    serving_path = scratch.path("serving")
    serving.served_table(spark, serving_path, PASSAGES).replace(
        models.fct_train_passages(spark, folder)
    )
    return serving.refresh_dashboard(
        spark, serving_path, scratch.path("reports"), station, days
    )


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline (load, build, check, publish) and return the published daily summary."""
    archive = Archive(spark, folder)
    serving_path = Scratch(spark).path("serving")
    lake, announcements = _prepare_announcement_load(spark, folder)
    raw_tables.import_stations(lake, archive.stations())
    stations = _restore_landing_files(lake, "stations", archive.station_responses())
    daily.daily_refresh(lake, announcements, stations, serving_path)
    return serving.served_table(spark, serving_path, DAILY_SUMMARY).read()


def split_child_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the network's current announcements and return all written child table rows."""
    lake = Lake.temporary(spark)
    parents, children = log_upkeep.normalize_log(lake, Archive(spark, folder).log())
    n_tasks = choose_task_count(spark, parents.count())

    def repartition_by_parent_id(df: DataFrame) -> DataFrame:
        # The IDs are hex digests; converting them to binary halves their size in the shuffle.
        return df.withColumn("parent_id", F.unhex("parent_id")).repartition(
            n_tasks, "parent_id"
        )

    child_rows = _join_parent_keys(parents, children, repartition_by_parent_id)
    return child_rows.withColumn("parent_id", F.lower(F.hex("parent_id")))


def compact_announcement_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily log row counts before and after dropping redelivered and unchanged versions."""
    return log_upkeep.compact_log(Lake.temporary(spark), Archive(spark, folder).log())


def announcement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each announcement's revision history with validity periods."""
    return log_upkeep.write_history(Lake.temporary(spark), Archive(spark, folder).log())


def load_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new, changed and unchanged announcements in each poll."""
    return versions.change_counts(Archive(spark, folder).log())


def _prepare_announcement_load(
    spark: SparkSession, folder: str, config: Config = DEFAULT
) -> tuple[Lake, DataFrame]:
    """Return a lake seeded with the archive's raw announcements, and the responses to load."""
    archive = Archive(spark, folder)
    lake = Lake.temporary(spark, config)
    raw_tables.import_announcements(lake, archive.announcements(), archive.children())
    return lake, _restore_landing_files(
        lake, "announcements", archive.announcement_responses()
    )


def _build_lake_with_stations(
    spark: SparkSession, folder: str, config: Config = DEFAULT
) -> tuple[Lake, DataFrame]:
    """Import the archive's stations, run the regular load, and return the lake and responses."""
    archive = Archive(spark, folder)
    lake = Lake.temporary(spark, config)
    raw_tables.import_stations(lake, archive.stations())
    responses = _restore_landing_files(lake, "stations", archive.station_responses())
    loading.load_stations(lake, responses)
    return lake, responses


def _restore_landing_files(lake: Lake, name: str, responses: DataFrame) -> DataFrame:
    """Write archived responses as JSON landing files and read them back, as in production."""
    path = (lake.folder / "landing" / name).path
    landing.land_responses(responses, path)
    return landing.read_responses(lake.spark, path)


def _read_child_tables(lake: Lake) -> dict[str, DataFrame]:
    return {name: table.read() for name, table in lake.children().items()}


def _union_child_tables(children: Mapping[str, DataFrame]) -> DataFrame:
    return union_evolving(
        *(df.withColumn("list_name", F.lit(name)) for name, df in children.items())
    )


def _join_parent_keys(
    parents: DataFrame,
    children: Mapping[str, DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    parent_keys = parents.select(F.col("row_id").alias("parent_id"), *MERGE_KEY)
    joined = prepare(_union_child_tables(children)).join(
        prepare(parent_keys), "parent_id"
    )
    return joined.select(*parent_keys.columns, *_ELEMENT_COLUMNS)
