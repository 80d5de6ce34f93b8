"""Live traffic views: daily summary, departure boards, alerts, positions and punctuality.

Each view recomputes only the train-days, stations, trains or windows affected by a batch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.config import DEPARTURE
from railtally.functions import measures
from railtally.functions.times import operating_day, slot_start, time_slot
from railtally.functions.values import round_to
from railtally.operators.filters import has_metadata
from railtally.operators.joins import with_station_names, with_train_attributes
from railtally.operators.merge import newest, union_evolving
from railtally.operators.summaries import summarize, top_n_per_group
from railtally.plans import marts
from railtally.schemas import DAY, PASSAGE_ORDER, STATION, TRAIN_DAY, VERSION_COLUMNS
from railtally.sources.tables import Table, collect_distinct_days
from railtally.streaming.journal import Journal, matching_keys
from railtally.streaming.views import MERGE_COLUMNS, LiveView, PollBatch


@dataclass
class DailySummary(LiveView):
    """The daily summary, maintained incrementally.

    Within a day, all stored metrics are additive across trains. Each batch retracts the previous
    contributions of its train-days and adds the current ones, which may fall in different groups.
    """

    name = "daily_summary"
    reads = (
        *MERGE_COLUMNS,
        *marts.TRAIN_ATTRIBUTES,
        "direction",
        "delay_minutes",
        "canceled",
    )

    stations: DataFrame

    @property
    def journal(self) -> Journal:
        return Journal(
            self.lake, self.name, (DAY, STATION, "direction", "train_type"), DAY
        )

    def read(self) -> DataFrame:
        groups = self.journal.read().filter("n_passages > 0")
        return with_station_names(groups, self.stations, station_name=STATION).select(
            *marts.SUMMARY_KEYS,
            "n_trains",
            "n_passages",
            "n_cancelled",
            round_to(F.try_divide("total_delay", "n_measured"), 1).alias(
                "avg_delay_min"
            ),
            round_to(F.try_divide("n_on_time", "n_measured"), 3).alias("pct_on_time"),
        )

    def update(self, batch: PollBatch) -> None:
        key = self.journal.key
        filter_affected = matching_keys(batch.train_days)

        def filter_and_repartition(df: DataFrame) -> DataFrame:
            # Reuse one shuffle for deduplication and for aggregating by train and station.
            return filter_affected(df).repartition(*TRAIN_DAY, STATION)

        additions = self._contributions(batch.current(filter_and_repartition), 1)
        retractions = self._contributions(batch.previous(filter_and_repartition), -1)
        stops = batch.scratch.keep(additions.union(retractions))
        enriched = with_train_attributes(
            stops, marts.build_train_dimension(stops, self.lake.config)
        )
        deltas = enriched.select(*key, *self._figures())
        existing = self.journal.open_like(deltas).read(batch.days, before=batch.number)
        totals = summarize(
            union_evolving(deltas.withColumn("is_touched", F.lit(True)), existing),
            key,
            **{name: F.sum(name) for name in deltas.columns if name not in key},
            is_touched=F.bool_or("is_touched"),
        )
        self.journal.append(
            totals.filter("is_touched").drop("is_touched"), batch.number, batch.days
        )

    def _contributions(self, df: DataFrame, sign: int) -> DataFrame:
        """Aggregate signed metrics and train type attributes by train-day, station and direction."""
        signed_metrics = {
            name: sign * metric.cast("long") for name, metric in self._figures().items()
        }
        # The train dimension takes the minimum of each attribute, so pre-aggregating is safe.
        train_attributes = {
            name: F.min(F.when(has_metadata(), F.col(name)))
            for name in marts.TRAIN_ATTRIBUTES
        }
        stops = summarize(
            df,
            [*TRAIN_DAY, STATION, "direction"],
            advertised_time=F.min("advertised_time"),
            **train_attributes,
            **signed_metrics,
        )
        # A batch may change a train's type, so prefix its ID to classify old and new rows separately.
        return stops.withColumn(
            "train_ident", F.concat(F.lit(f"{sign}:"), "train_ident")
        )

    def _figures(self) -> dict[str, Column]:
        return {
            "n_trains": F.lit(1),
            "n_passages": measures.n_passages(),
            "n_cancelled": F.count_if("canceled") > 0,
            "n_measured": measures.n_measured(),
            "n_on_time": measures.n_on_time(self.lake.config.on_time_minutes),
            "total_delay": F.zeroifnull(F.sum("delay_minutes")),
        }


@dataclass
class DepartureBoards(LiveView):
    """The next departures at each station, including cancellations, as of the latest poll.

    A board is rebuilt if its station appears in the batch or one of its expected times has passed.
    The latest poll time never decreases, so only days that may have upcoming departures are read.
    """

    name = "departure_boards"
    reads = (
        *MERGE_COLUMNS,
        "fetched_at",
        "estimated_time",
        "actual_time",
        "to_signature",
        "track",
        "canceled",
    )

    stations: DataFrame
    length: int = 10

    @property
    def table(self) -> Table:
        return self.lake.table("live", self.name)

    def read(self) -> DataFrame:
        return self.table.read()

    def update(self, batch: PollBatch) -> None:
        is_pending = (F.col("activity_type") == DEPARTURE) & F.col(
            "actual_time"
        ).isNull()
        expected_time = F.when(
            is_pending, F.coalesce("estimated_time", "advertised_time")
        )
        times = batch.versions.select(
            DAY, "fetched_at", expected_time.alias("expected_time")
        )
        latest = self._latest_times(times)
        is_upcoming = F.col("expected_time") >= latest.agg(F.max("fetched_at")).scalar()

        def build_boards(stations: DataFrame) -> DataFrame:
            current = batch.current(
                matching_keys(stations),
                collect_distinct_days(latest.filter(is_upcoming)),
            )
            upcoming = current.withColumn("expected_time", expected_time).filter(
                is_upcoming
            )
            order = ["expected_time", "train_ident", "advertised_time"]
            next_departures = top_n_per_group(upcoming, [STATION], order, self.length)
            return with_station_names(
                next_departures, self.stations, to_name="to_signature"
            ).select(
                STATION,
                "place",
                *order[1:],
                "expected_time",
                "to_name",
                "track",
                "canceled",
            )

        batch_stations = batch.versions.select(STATION)
        if not self.table.exists():
            self.table.replace(build_boards(batch_stations.distinct()))
            return
        existing = self.table.read()
        expired = existing.filter(~is_upcoming).select(STATION)
        stale = batch.scratch.keep(batch_stations.union(expired).distinct())
        self.table.replace(
            existing.join(stale, STATION, "left_anti").union(build_boards(stale))
        )

    def _latest_times(self, times: DataFrame) -> DataFrame:
        """Update and return the running maximum poll time and expected time per operating day."""
        table = self.lake.table("live", "latest_poll").create_like(times)
        max_times = {name: F.max(name) for name in times.columns if name != DAY}
        table.replace(summarize(table.read().union(times), [DAY], **max_times))
        return table.read()


class DelayAlerts(LiveView):
    """One alert per train-day and kind (``late`` or ``cancelled``) that was ever reported.

    An alert reflects the earliest such report, even if reports arrive out of order. It is never
    deleted, but is active only while a current announcement for the train-day meets its condition.
    """

    name = "delay_alerts"
    reads = (*MERGE_COLUMNS, "fetched_at", "delay_minutes", "canceled")

    @property
    def journal(self) -> Journal:
        return Journal(self.lake, self.name, (*TRAIN_DAY, "kind"), DAY)

    def read(self) -> DataFrame:
        return self.journal.read().drop(*VERSION_COLUMNS)

    def update(self, batch: PollBatch) -> None:
        key = list(self.journal.key)
        filter_affected = matching_keys(batch.train_days)
        active = summarize(
            self._reports(batch.current(filter_affected)), key, still_active=F.lit(True)
        )

        def build_alerts(reports: DataFrame) -> DataFrame:
            earliest = top_n_per_group(reports, key, VERSION_COLUMNS, 1).drop("place")
            return earliest.join(active, key, "left").fillna(False, ["still_active"])

        incoming = self._reports(batch.versions)
        existing = self.journal.open_like(build_alerts(incoming)).read(
            batch.days, filter_affected, batch.number
        )
        combined = existing.select(*incoming.columns).union(incoming)
        self.journal.append(build_alerts(combined), batch.number, batch.days)

    def _reports(self, df: DataFrame) -> DataFrame:
        alert_kinds = F.array(
            F.when(F.col("delay_minutes") > self.lake.config.on_time_minutes, "late"),
            F.when(F.col("canceled"), "cancelled"),
        )
        return df.select(
            *TRAIN_DAY,
            F.explode(alert_kinds).alias("kind"),
            F.col("fetched_at").alias("raised_at"),
            STATION,
            "delay_minutes",
            *VERSION_COLUMNS,
        ).dropna(subset="kind")


@dataclass
class TrainPositions(LiveView):
    """The last known position and delay of each train.

    The latest position per train-day is also stored. That history is read only when the feed
    retracts a train's position, since the fallback position may come from any earlier day.
    """

    name = "train_positions"
    reads = (*MERGE_COLUMNS, "actual_time", "delay_minutes")

    stations: DataFrame

    @property
    def journal(self) -> Journal:
        return Journal(self.lake, self.name, ["train_ident"], None)

    def read(self) -> DataFrame:
        positions = self.journal.read().dropna(subset="actual_time")
        enriched = with_station_names(positions, self.stations, station_name=STATION)
        output_columns = [
            "station_name",
            "activity_type",
            "actual_time",
            "delay_minutes",
        ]
        return enriched.select("train_ident", STATION, *output_columns)

    def update(self, batch: PollBatch) -> None:
        key = ["train_ident"]
        order = ["actual_time", *PASSAGE_ORDER]
        # A train-day with no actual time still gets a row, which acts as a tombstone for older rows.
        latest_per_day = newest(
            batch.current(matching_keys(batch.train_days)), TRAIN_DAY, order
        )
        incoming = batch.scratch.keep(
            latest_per_day.select(*TRAIN_DAY, *order, "delay_minutes")
        )
        history = Journal(self.lake, "last_sightings", TRAIN_DAY, DAY).open_like(
            incoming
        )
        history.append(incoming, batch.number, batch.days)

        existing = self.journal.open_like(incoming).read(
            None, matching_keys(incoming.select(key)), batch.number
        )
        combined = union_evolving(incoming.withColumn("is_new", F.lit(True)), existing)
        latest = batch.scratch.keep(newest(combined, key, [*order, "is_new"]))
        # A stored position later than its train-day's recomputed position has been retracted.
        retracted = matching_keys(batch.train_days)(
            latest.filter("is_new IS NULL")
        ).select(key)
        positions = latest.drop("is_new")
        if not retracted.isEmpty():
            fallback = newest(history.read(select=matching_keys(retracted)), key, order)
            positions = positions.join(retracted, key, "left_anti").unionByName(
                fallback
            )
        self.journal.append(positions, batch.number)


@dataclass
class SlidingPunctuality(LiveView):
    """Punctuality per station over sliding windows of advertised time.

    Windows are ``steps`` steps long and slide by one step. Each is stored in the partition for its
    start day, and may include passages from the next day.
    """

    name = "sliding_punctuality"
    reads = (*MERGE_COLUMNS, "delay_minutes")

    step_minutes: int = 15
    steps: int = 4

    @property
    def journal(self) -> Journal:
        return Journal(self.lake, self.name, (STATION, "window_start"), "start_day")

    def read(self) -> DataFrame:
        return self.journal.read().filter("n_measured > 0").drop("start_day")

    def update(self, batch: PollBatch) -> None:
        config = self.lake.config
        step = F.col("step")
        max_offset = self.steps - 1
        event_step = time_slot("advertised_time", self.step_minutes)

        # Find all steps in the affected windows, and flag the steps at which those windows start.
        batch_steps = batch.versions.select(
            STATION, event_step.alias("step")
        ).distinct()
        expanded = batch_steps.withColumn(
            "shift", F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset)))
        )
        required_steps = batch.scratch.keep(
            summarize(
                expanded,
                [STATION, (step + F.col("shift")).alias("step")],
                is_start=F.min("shift") <= 0,
            )
        )
        boundaries = required_steps.select(
            F.explode(F.array(step, step + 1)).alias("step")
        )
        start = slot_start(step, self.step_minutes)
        day = operating_day(start, config.time_zone)
        days = collect_distinct_days(boundaries.select(day.alias(DAY)))

        filter_required = matching_keys(required_steps.select(STATION, "step"))
        passages = batch.current(
            lambda df: filter_required(df.withColumn("step", event_step)), days
        )
        # Pre-aggregate by step so that only partial aggregates are exploded across windows.
        step_metrics = summarize(
            passages,
            [STATION, "step"],
            n_measured=measures.n_measured(),
            n_on_time=measures.n_on_time(config.on_time_minutes),
            worst_delay=measures.max_delay(),
        )
        window_partials = step_metrics.withColumn(
            "step", F.explode(F.sequence(step - max_offset, step))
        )
        windows = summarize(
            matching_keys(required_steps.filter("is_start").select(STATION, "step"))(
                window_partials
            ),
            [STATION, start.alias("window_start"), day.alias("start_day")],
            n_measured=F.sum("n_measured"),
            n_on_time=F.sum("n_on_time"),
            worst_delay=F.max("worst_delay"),
        )
        self.journal.open_like(windows).append(windows, batch.number, days)
