"""Write tables derived from the announcement log. The source log is never modified."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.operators.merge import newest_by_day
from railtally.operators.nesting import (
    flatten_singleton_lists,
    split_lists,
    restore_singleton_lists,
    with_row_id,
)
from railtally.operators.summaries import summarize
from railtally.plans import versions
from railtally.plans.staging import with_operating_day
from railtally.schemas import DAY, MERGE_KEY
from railtally.sources.lake import ANNOUNCEMENTS, CHILD_PREFIX, Lake
from railtally.sources.scratch import Scratch
from railtally.sources.tables import Table, run_concurrently


def compacted_log_table(lake: Lake) -> Table:
    """Return the table that ``compact_log`` writes."""
    return lake.table("log", "compacted", DAY)


def compact_log(lake: Lake, log: DataFrame) -> DataFrame:
    """Drop duplicate and unchanged versions and write ``log/compacted``, partitioned by day.

    Overlapping polls repeat most of their records. Merging the compacted log yields the same
    announcements. The input may include the compacted table itself, for example when appending new
    polls. Returns each day's row counts before and after, and its distinct announcement count.
    """
    table = compacted_log_table(lake)
    rows_per_day = summarize(
        with_operating_day(log, lake.config), [DAY], n_rows_before=F.count("*")
    )
    counts_before = Scratch(lake.spark).keep(rows_per_day)
    table.replace(
        with_operating_day(versions.changed_versions(log.drop(DAY)), lake.config)
    )
    counts_after = summarize(
        table.read(),
        [DAY],
        n_rows_after=F.count("*"),
        n_keys=F.count_distinct(*MERGE_KEY),
    )
    return counts_before.join(counts_after, DAY)


def write_history(lake: Lake, log: DataFrame) -> DataFrame:
    """Write all announcement revisions to ``log/history``, partitioned by day, and return them."""
    table = lake.table("log", "history", DAY)
    table.replace(with_operating_day(versions.revision_history(log), lake.config))
    return table.read().drop(DAY)


def normalize_log(lake: Lake, log: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write and return the latest versions as a parent table and one child table per array column.

    Intended for tools that don't support arrays. Parent IDs are deterministic across runs.
    """
    log_with_day = with_operating_day(log, lake.config)
    latest = restore_singleton_lists(
        newest_by_day(flatten_singleton_lists(log_with_day), MERGE_KEY),
        log_with_day.schema,
    )
    with Scratch(lake.spark) as scratch:
        # Partitioning by day once lets all five tables be written without another shuffle. Row IDs
        # are added after materializing, as they would take more space than all other columns.
        partitioned = scratch.keep(latest)
        parents, children = split_lists(
            with_row_id(partitioned, MERGE_KEY), carry=[DAY]
        )
        frames = {ANNOUNCEMENTS: parents} | {
            CHILD_PREFIX + name: df for name, df in children.items()
        }
        tables = {name: lake.table("log", name, DAY) for name in frames}
        run_concurrently(
            lake.spark,
            (
                partial(tables[name].replace, df, arranged=True)
                for name, df in frames.items()
            ),
        )
    return tables[ANNOUNCEMENTS].read(), {
        name: tables[CHILD_PREFIX + name].read() for name in children
    }
