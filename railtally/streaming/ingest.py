"""Streaming ingestion of saved responses and typed polls."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railtally.operators.merge import newest
from railtally.plans.marts import with_timing
from railtally.plans.staging import flatten_lists, stage_versions, with_operating_day
from railtally.schemas import DAY, MERGE_KEY, VERSION_COLUMNS
from railtally.sources import feed, landing
from railtally.sources.lake import Lake
from railtally.sources.scratch import Scratch
from railtally.sources.tables import collect_distinct_days
from railtally.streaming.journal import Journal
from railtally.streaming.views import LiveView, PollBatch


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. If None, all new files are read.
        interval: Processing-time trigger interval, such as "5 minutes". If None, the stream
            processes all available files and then stops, which suits scheduled runs.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def announcement_journal(lake: Lake) -> Journal:
    """Return the journal that ``follow_responses`` writes to."""
    return Journal(lake, "announcements", MERGE_KEY, DAY, VERSION_COLUMNS)


def follow_responses(
    lake: Lake, landing_folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Stream landed responses into a flat table of the latest version of each announcement."""
    journal = announcement_journal(lake)

    def parse_announcements(responses: DataFrame) -> DataFrame:
        return with_operating_day(
            flatten_lists(feed.announcements_in(responses)), lake.config
        )

    def upsert_batch(responses: DataFrame, batch_number: int) -> None:
        with Scratch(lake.spark) as scratch:
            records = scratch.keep(newest(parse_announcements(responses), MERGE_KEY))
            journal.append(records, batch_number, collect_distinct_days(records))

    stream = landing.stream_responses(lake.spark, landing_folder, pace.files_per_batch)
    journal.open_like(parse_announcements(stream))
    return _start_stream(lake, "responses", stream, upsert_batch, pace)


def follow_polls(
    lake: Lake, landing_folder: str, views: Sequence[LiveView], pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that updates live views from polls landed as Parquet files.

    All views share one stream and one merge per micro-batch. Views are not backfilled with batches
    they missed, so resuming a lake's stream with a different set of views raises an error.
    """
    lake.pin("views", ", ".join(sorted(view.name for view in views)))

    def update_views(versions: DataFrame, batch_number: int) -> None:
        with Scratch(lake.spark) as scratch:
            batch = PollBatch(lake, batch_number, versions, scratch)
            for view in views:
                view.update(batch)

    polls = landing.stream_polls(lake.spark, landing_folder, pace.files_per_batch)
    # Spark doesn't prune columns through foreachBatch, so the stream itself must select them.
    required_columns = dict.fromkeys(name for view in views for name in view.reads)
    stream = with_timing(stage_versions(polls), lake.config).select(*required_columns)
    return _start_stream(lake, "polls", stream, update_views, pace)


def replay_responses(
    lake: Lake, responses: DataFrame, folder: str, runs: int = 3
) -> None:
    """Backfill a lake by landing archived responses and streaming them over several runs."""
    land_batch = partial(landing.land_responses, path=folder)
    _replay(
        landing.split_into_batches(responses, runs),
        land_batch,
        partial(follow_responses, lake, folder),
    )


def replay_polls(
    lake: Lake, log: DataFrame, folder: str, views: Sequence[LiveView], runs: int = 3
) -> None:
    """Backfill live views by landing an archived log and streaming it over several runs."""
    land_batch = partial(landing.land_polls, path=folder)
    _replay(
        landing.split_into_batches(log, runs),
        land_batch,
        partial(follow_polls, lake, folder, views),
    )


def _replay(
    batches: Sequence[DataFrame],
    land_batch: Callable[[DataFrame], None],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Run the streaming query once per input batch, landing the next batch while it runs."""
    first_batch, *remaining_batches = batches
    land_batch(first_batch)
    for batch in remaining_batches:
        query = start_query()
        try:
            land_batch(batch)
        finally:
            query.awaitTermination()
    start_query().awaitTermination()


def _start_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    pace: Pace,
) -> StreamingQuery:
    """Start a foreachBatch query, checkpointed in the lake alongside its output tables."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (lake.folder / "progress" / name).path)
        .trigger(**trigger)
        .start()
    )
