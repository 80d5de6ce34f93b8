"""Maintain the raw tables: import existing tables and upsert new records."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.operators.merge import (
    conform_to_schema,
    newest,
    union_evolving,
    upsert,
    upsert_children,
)
from railtally.operators.nesting import split_lists, with_row_id
from railtally.plans.staging import with_operating_day
from railtally.schemas import (
    DAY,
    FEED_COLUMNS,
    MERGE_KEY,
    PROVENANCE_COLUMNS,
    STATION,
    STATION_COLUMNS,
    VERSION_COLUMNS,
)
from railtally.sources.lake import Lake
from railtally.sources.scratch import Scratch
from railtally.sources.tables import Day, run_concurrently, collect_distinct_days

_WRITER = "loader"


@dataclass(frozen=True)
class MergeResult:
    """The input days and written rows of a merge.

    Attributes:
        days: The operating days in the input records, whether or not their data changed.
        written: The ``row_id`` and ``outcome`` (``inserted`` or ``replaced``) of each written row.
    """

    days: list[Day]
    written: DataFrame


def import_announcements(
    lake: Lake, parents: DataFrame, children: Mapping[str, DataFrame]
) -> None:
    """Seed a lake from an external raw table and its child tables.

    Imported rows keep their IDs and are treated as older than any poll. Child rows are partitioned
    by their parent's day. Tables that already exist in the lake are skipped.
    """
    recover_interrupted_merge(lake)
    parents_with_day = with_operating_day(_with_null_provenance(parents), lake.config)
    parent_days = parents_with_day.select(F.col("row_id").alias("parent_id"), DAY)
    frames = {lake.announcements: parents_with_day} | {
        lake.child(name): df.join(parent_days, "parent_id", "left")
        for name, df in children.items()
    }
    writes = (
        partial(table.replace, df) for table, df in frames.items() if not table.exists()
    )
    run_concurrently(lake.spark, writes)


def import_stations(lake: Lake, stations: DataFrame) -> None:
    """Seed the lake's raw station table if it does not exist."""
    if not lake.stations.exists():
        lake.stations.replace(_with_null_provenance(stations))


def recover_interrupted_merge(lake: Lake) -> None:
    """Complete any merge that was interrupted while committing its staged rows."""
    lake.staging(_WRITER).finish()


def merge_announcements(
    lake: Lake, records: DataFrame, reread: bool = False
) -> MergeResult:
    """Upsert nested records into the raw table and its child tables in an all-or-nothing merge.

    The latest record per key replaces an older stored row and all its child rows. A record that is
    already stored is a no-op, unless ``reread`` is set to pick up previously omitted fields. Only
    changed day partitions are rewritten. Missing columns and child tables are added.
    """
    recover_interrupted_merge(lake)
    with Scratch(lake.spark) as scratch:
        latest = with_row_id(newest(records, MERGE_KEY), MERGE_KEY)
        batch = scratch.keep(with_operating_day(latest, lake.config))
        lake.announcements.create_like(
            batch.select("row_id", *FEED_COLUMNS, *PROVENANCE_COLUMNS, DAY)
        )

        days = collect_distinct_days(batch)
        result_scratch = Scratch(lake.spark)
        match_results = result_scratch.keep(
            _match_stored_rows(lake.announcements.read(days), batch, reread)
        )
        # Resolve version conflicts once for the raw table and all its child tables.
        conflicts = result_scratch.keep(match_results.filter(F.col("wins").isNotNull()))
        skipped_ids = conflicts.filter(~F.col("wins")).select("row_id")
        superseded_ids = conflicts.filter("wins").select("stored_id")
        if skipped_ids.isEmpty():
            _replace_rows(lake, batch, days, superseded_ids)
        else:
            accepted = scratch.keep(batch.join(skipped_ids, "row_id", "left_anti"))
            _replace_rows(
                lake, accepted, collect_distinct_days(accepted), superseded_ids
            )

    outcome = F.when(F.col("wins"), "replaced").otherwise("inserted").alias("outcome")
    written = (
        match_results.join(skipped_ids, "row_id", "left_anti")
        .select("row_id", outcome)
        .distinct()
    )
    return MergeResult(days, written)


def merge_stations(lake: Lake, records: DataFrame) -> None:
    """Upsert records into the raw station table, retaining stations absent from the batch."""
    batch = records.select(*STATION_COLUMNS, *PROVENANCE_COLUMNS)
    stored = lake.stations.create_like(batch).read()
    if not batch.isEmpty():
        lake.stations.replace(upsert(stored, batch, [STATION]))


def _match_stored_rows(
    stored: DataFrame, batch: DataFrame, replace_on_tie: bool
) -> DataFrame:
    """Left join the batch to stored rows by key; ``wins`` flags replacements, null if unmatched."""
    version = F.struct(*VERSION_COLUMNS)
    stored_versions = stored.select(
        *MERGE_KEY, F.col("row_id").alias("stored_id"), version.alias("old")
    )
    should_replace = (
        version >= F.col("old") if replace_on_tie else version > F.col("old")
    )
    joined = batch.select("row_id", *MERGE_KEY, *VERSION_COLUMNS).join(
        stored_versions, list(MERGE_KEY), "left"
    )
    return joined.select("row_id", "stored_id", should_replace.alias("wins"))


def _replace_rows(
    lake: Lake, records: DataFrame, days: list[Day], superseded_ids: DataFrame
) -> None:
    """Rewrite each table's affected partitions, adding the records and dropping superseded rows."""
    if not days:
        return
    parents, children = split_lists(records, carry=[DAY])
    stored = lake.announcements.read(days)
    unchanged = stored.join(superseded_ids.toDF("row_id"), "row_id", "left_anti")
    merged = {
        lake.announcements: union_evolving(
            unchanged, conform_to_schema(parents, stored.schema)
        )
    }
    for name, df in children.items():
        lake.child(name).create_like(df)
    for name, table in lake.children().items():
        existing = table.read(days)
        updates = (
            conform_to_schema(children[name], existing.schema)
            if name in children
            else existing.limit(0)
        )
        merged[table] = upsert_children(
            existing, updates, superseded_ids.toDF("parent_id")
        )
    lake.staging(_WRITER).rewrite(merged, days)


def _with_null_provenance(df: DataFrame) -> DataFrame:
    types = ("long", "long", "timestamp")
    return df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in zip(PROVENANCE_COLUMNS, types)
        }
    )
