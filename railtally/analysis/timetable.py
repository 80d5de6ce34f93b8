"""Timetable analyses: week-over-week changes, departure headways and missed connections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.config import ARRIVAL, DEFAULT, DEPARTURE, Config
from railtally.functions.labels import is_cancelled
from railtally.functions.times import (
    micros_of_day,
    minutes_after,
    operating_day,
    time_slot,
    within_minutes,
)
from railtally.operators.joins import join_aggregate
from railtally.operators.merge import union_evolving
from railtally.operators.sequences import assign_time_blocks
from railtally.operators.summaries import summarize, top_n_per_group
from railtally.schemas import DAY, STATION


def weekly_changes(announcements: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Find trains added, dropped, rerouted or retimed since the same weekday a week earlier.

    A train's schedule is its set of stations, activities and local times, so a DST transition does
    not count as a change. Only key columns are read and duplicates are aggregated away, so the
    announcements do not need to be merged first.
    """
    day = operating_day("advertised_time", config.time_zone)
    days = announcements.select(day.alias(DAY)).distinct()
    comparable_days = days.intersect(days.select(F.date_add(DAY, 7)))

    # Emit each stop twice: as its own day's schedule and as the baseline for a week later.
    both_weeks = announcements.select(
        "train_ident",
        STATION,
        "activity_type",
        micros_of_day("advertised_time", config.time_zone).alias("clock"),
        day.alias(DAY),
        F.explode(F.array(F.lit(0), F.lit(7))).alias("age"),
    ).withColumn(DAY, F.date_add(DAY, F.col("age")))
    stop_key = [DAY, "train_ident", STATION, "activity_type"]
    stop_times = summarize(
        both_weeks,
        [*stop_key, "clock"],
        before=F.bool_or(F.col("age") > 0),
        after=F.bool_or(F.col("age") == 0),
    )
    stops = summarize(
        stop_times,
        stop_key,
        n_before=F.count_if("before"),
        n_after=F.count_if("after"),
        n_either=F.count("*"),
    )
    schedules = summarize(
        stops,
        [DAY, "train_ident"],
        **{name: F.sum(name) for name in ("n_before", "n_after", "n_either")},
        rerouted=F.bool_or(F.least("n_before", "n_after") == 0),
    )
    change_kind = (
        F.when(F.col("n_before") == 0, "added")
        .when(F.col("n_after") == 0, "dropped")
        .when(F.col("rerouted"), "rerouted")
        .otherwise("retimed")
    )
    changed = schedules.filter(F.least("n_before", "n_after") < F.col("n_either"))
    return changed.join(comparable_days, DAY).select(
        DAY, "train_ident", change_kind.alias("change_kind"), "n_before", "n_after"
    )


def departure_headways(passages: DataFrame) -> DataFrame:
    """Summarize the minutes between scheduled departures per station, destination and day.

    Departures are pre-aggregated by minute, which limits each window partition to one row per
    minute of the day.
    """
    group_cols = [STATION, "to_signature", DAY]
    departures = passages.filter(
        (F.col("activity_type") == DEPARTURE) & ~is_cancelled()
    )
    per_minute = summarize(
        departures.dropna(subset="to_signature"),
        [*group_cols, time_slot("advertised_time").alias("minute")],
        n=F.count("*"),
        first=F.min("advertised_time"),
        last=F.max("advertised_time"),
    )
    gap = F.col("minute") - F.lag("minute").over(
        Window.partitionBy(*group_cols).orderBy("minute")
    )
    same_minute_gap = F.when(F.col("n") > 1, 0)
    return summarize(
        per_minute.withColumn("gap", gap),
        group_cols,
        n_departures=F.sum("n"),
        first_departure=F.min("first"),
        last_departure=F.max("last"),
        min_headway=F.min(F.least("gap", same_minute_gap)),
        mean_headway=F.try_divide(F.max("minute") - F.min("minute"), F.sum("n") - 1),
        max_headway=F.max(F.greatest("gap", same_minute_gap)),
    )


def missed_connections(
    passages: DataFrame,
    min_wait: int = 5,
    max_wait: int = 30,
    transfer_minutes: int = 2,
) -> DataFrame:
    """Count arrivals and their scheduled, cancelled and missed connections per station and day.

    An arrival's connection is the first other passenger train scheduled to depart ``min_wait`` to
    ``max_wait`` minutes after it. The connection is missed if it departs less than
    ``transfer_minutes`` after the actual arrival.
    """
    advertised = passages.filter("is_advertised")
    arrivals = advertised.filter(
        (F.col("activity_type") == ARRIVAL)
        & F.col("actual_time").isNotNull()
        & ~is_cancelled()
    ).withColumn("ready", minutes_after("advertised_time", min_wait))
    next_departures = _find_next_two_departures(
        arrivals.select(STATION, "ready").distinct(),
        advertised.filter(F.col("activity_type") == DEPARTURE),
        max_wait - min_wait,
    )
    is_same_train = F.col("first.train_ident") == F.col("train_ident")
    transfers = join_aggregate(
        arrivals, next_departures, [STATION, "ready"]
    ).withColumn(
        "onward", F.when(is_same_train, F.col("second")).otherwise(F.col("first"))
    )

    has_connection = within_minutes(
        "advertised_time", "onward.advertised_time", max_wait
    )
    departs_too_soon = F.col("onward.leaves_at") < minutes_after(
        "actual_time", transfer_minutes
    )
    return summarize(
        transfers,
        [STATION, DAY],
        n_arrivals=F.count("*"),
        n_connections=F.count_if(has_connection),
        n_cancelled=F.count_if(has_connection & F.col("onward.canceled")),
        n_missed=F.count_if(
            has_connection & ~F.col("onward.canceled") & departs_too_soon
        ),
    )


def _find_next_two_departures(
    lookups: DataFrame, departures: DataFrame, minutes: int
) -> DataFrame:
    """Find the ``first`` and ``second`` distinct train to depart per station and ``ready`` time.

    Either may be null if it departs more than ``minutes`` later. Lookup rows and departures are
    unioned into one sorted timeline to avoid a range join. Only two departures per timestamp can
    matter, so even at a busy station the timeline grows only with the number of distinct times.
    """
    candidates = top_n_per_group(
        departures, ["advertised_time", STATION], ["train_ident"], 2
    )
    details = F.struct(
        "train_ident",
        "advertised_time",
        is_cancelled().alias("canceled"),
        F.coalesce("effective_time", "advertised_time").alias("leaves_at"),
    )
    outbound = candidates.select(
        STATION, F.col("advertised_time").alias("ready"), details.alias("own")
    )
    events = assign_time_blocks(
        union_evolving(outbound, lookups), "ready", look_ahead=minutes
    )

    # In descending time order, the last departure preceding a row is the next one to leave.
    later_rows = (
        Window.partitionBy("block", STATION)
        .orderBy(F.desc("ready"), F.desc_nulls_last("own.train_ident"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = events.withColumn(
        "first", F.last("own", ignorenulls=True).over(later_rows)
    )
    other_train = F.when(
        F.col("first.train_ident") != F.col("own.train_ident"), F.col("first")
    )
    timeline = timeline.withColumn(
        "second", F.last(other_train, ignorenulls=True).over(later_rows)
    )
    lookup_results = timeline.filter(F.col("own").isNull() & ~F.col("is_copy"))
    return lookup_results.select(STATION, "ready", "first", "second")
