"""Live views for feed monitoring: record volume and data gaps per station."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.labels import is_cancelled
from railtally.functions.times import (
    MINUTE_MICROS,
    micros_between,
    operating_day,
    slot_start,
    time_slot,
    within_minutes,
)
from railtally.operators.summaries import summarize
from railtally.schemas import PROVENANCE_COLUMNS, STATION, VERSION_COLUMNS
from railtally.sources.lake import Lake
from railtally.sources.tables import Day, Table, collect_distinct_days
from railtally.streaming.journal import Journal, matching_keys
from railtally.streaming.views import LiveView, PollBatch

POLL_DAY = "poll_day"


class FeedVolume(LiveView):
    """Record counts per station and UTC hour, with redelivered records deduplicated."""

    name = "feed_volume"
    reads = (*PROVENANCE_COLUMNS, STATION, "estimated_time", "actual_time", "canceled")

    @property
    def journal(self) -> Journal:
        return Journal(
            self.lake, self.name, (STATION, "hour_start", POLL_DAY), POLL_DAY
        )

    def read(self) -> DataFrame:
        return self.journal.read().drop(POLL_DAY)

    def update(self, batch: PollBatch) -> None:
        key = self.journal.key
        load_seq = F.col("load_seq")
        records = batch.versions.withColumns(
            {
                "hour_start": slot_start(time_slot("fetched_at", 60), 60),
                POLL_DAY: operating_day("fetched_at", "UTC"),
            }
        )
        days = collect_distinct_days(records, POLL_DAY)
        min_seq, max_seq = records.agg(F.min(load_seq), F.max(load_seq)).first()

        # The load_seq range is pushed down to the scan, so files from other batches are skipped.
        dedup_journal = Journal(
            self.lake, "received_records", VERSION_COLUMNS, POLL_DAY
        )
        dedup_journal.open_like(records.select(*VERSION_COLUMNS, POLL_DAY))
        seen = dedup_journal.read(
            days, lambda df: df.filter(load_seq.between(min_seq, max_seq)), batch.number
        )
        count_conditions = {
            "n_records": F.lit(True),
            "n_with_estimate": F.col("estimated_time").isNotNull(),
            "n_with_actual": F.col("actual_time").isNotNull(),
            "n_cancelled": is_cancelled(),
        }
        indicators = (
            flag.cast("long").alias(name) for name, flag in count_conditions.items()
        )
        deduplicated = records.select(*VERSION_COLUMNS, *key, *indicators).distinct()
        new_records = batch.scratch.keep(
            deduplicated.join(seen, list(VERSION_COLUMNS), "left_anti")
        )
        dedup_journal.append(
            new_records.select(*VERSION_COLUMNS, POLL_DAY), batch.number, days
        )

        increments = new_records.drop(*VERSION_COLUMNS)
        filter_affected = matching_keys(increments.select(*key).distinct())
        existing = self.journal.open_like(increments).read(
            days, filter_affected, batch.number
        )
        totals = summarize(
            increments.union(existing),
            key,
            **{name: F.sum(name) for name in count_conditions}
        )
        self.journal.append(totals, batch.number, days)


@dataclass
class StationSilences(LiveView):
    """Long gaps within a local day between consecutive polls that returned data for a station.

    A late-arriving poll can shorten, split or remove a previously reported gap.
    """

    name = "station_silences"
    reads = (STATION, "fetched_at")

    longer_than_minutes: int = 60

    @property
    def table(self) -> Table:
        return self.lake.table("live", self.name, POLL_DAY)

    def read(self) -> DataFrame:
        return self.table.read().drop(POLL_DAY)

    def update(self, batch: PollBatch) -> None:
        batch_polls = batch.versions.select(*self.reads)
        station_polls, days = _append_new_rows(
            self.lake, "station_contacts", batch_polls
        )
        # There is one row per station and poll, so a window partition holds at most a day's polls.
        window = Window.partitionBy(STATION, POLL_DAY).orderBy("fetched_at")
        gaps = station_polls.select(
            STATION,
            F.lag("fetched_at").over(window).alias("silent_from"),
            F.col("fetched_at").alias("silent_until"),
            POLL_DAY,
        )
        gap_minutes = F.floor(
            micros_between("silent_from", "silent_until") / MINUTE_MICROS
        )
        long_gaps = gaps.filter(
            ~within_minutes("silent_from", "silent_until", self.longer_than_minutes)
        )
        self.table.replace(long_gaps.withColumn("silent_minutes", gap_minutes), days)


def _append_new_rows(
    lake: Lake, table_name: str, df: DataFrame
) -> tuple[DataFrame, list[Day]]:
    """Append new, distinct rows to a table partitioned by fetch day. Rows must not contain nulls.

    Existing rows are skipped, so nothing is rewritten and retrying a batch is idempotent.
    Returns the table's rows for the days present in ``df``, and the list of those days.
    """
    incoming = df.withColumn(
        POLL_DAY, operating_day("fetched_at", lake.config.time_zone)
    )
    table = lake.table("live", table_name, POLL_DAY).create_like(incoming)
    days = collect_distinct_days(incoming, POLL_DAY)
    combined = incoming.withColumn("seen", F.lit(False)).union(
        table.read(days).withColumn("seen", F.lit(True))
    )
    new_rows = summarize(combined, incoming.columns, seen=F.bool_or("seen")).filter(
        ~F.col("seen")
    )
    table.append(new_rows.drop("seen"))
    return table.read(days), days
