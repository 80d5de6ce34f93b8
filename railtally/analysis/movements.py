"""Train movements derived from consecutive passages: journeys, legs between stations, and stops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.config import ARRIVAL, DEFAULT, DEPARTURE, Config
from railtally.functions import measures
from railtally.functions.labels import is_cancelled
from railtally.functions.times import (
    delay_minutes,
    operating_day,
    seconds_between,
    time_slot,
    within_minutes,
)
from railtally.operators.sequences import OrderedGroups, RunningAggregate, sessionize
from railtally.operators.summaries import exact_percentiles, summarize
from railtally.schemas import DAY, PASSAGE_ORDER, STATION

# A stop counts as an overrun if it exceeds its planned dwell time by more than this.
OVERRUN_SECONDS = 60


def build_journeys(passages: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Return one row per train run with its endpoints and delays. Runs may span midnight."""
    sort_key = F.struct(*PASSAGE_ORDER)
    measured_sort_key = F.when(F.col("delay_minutes").isNotNull(), sort_key)
    return summarize(
        sessionize(
            passages, ["train_ident"], "advertised_time", config.run_gap_minutes
        ),
        ["train_ident", "session"],
        start_time=F.min(sort_key)["advertised_time"],
        start_signature=F.min(sort_key)[STATION],
        end_time=F.max(sort_key)["advertised_time"],
        end_signature=F.max(sort_key)[STATION],
        n_passages=measures.n_passages(),
        n_stations=F.count_distinct(STATION),
        first_delay=F.min_by("delay_minutes", measured_sort_key),
        last_delay=F.max_by("delay_minutes", measured_sort_key),
        worst_delay=measures.max_delay(),
    ).drop("session")


def build_legs(passages: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Pair each observed departure with the train's next observation, if at another station.

    A leg spans any stations that failed to report. Reported times are not corrected, so
    ``run_seconds`` can be zero or negative.
    """
    departures = _with_next_observation(passages, DEPARTURE, config)
    legs = departures.filter(F.col("next_signature") != F.col(STATION))
    return legs.select(
        "train_ident",
        DAY,
        "train_type",
        F.col(STATION).alias("dep_signature"),
        F.col("advertised_time").alias("dep_advertised"),
        F.col("actual_time").alias("dep_actual"),
        delay_minutes("advertised_time", "actual_time").alias("dep_delay"),
        F.col("next_signature").alias("arr_signature"),
        F.col("next_advertised").alias("arr_advertised"),
        F.col("next_actual").alias("arr_actual"),
        delay_minutes("next_advertised", "next_actual").alias("arr_delay"),
        seconds_between("actual_time", "next_actual").alias("run_seconds"),
    )


def build_stops(passages: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Return observed arrivals whose next observation is a departure from the same station."""
    stops = _with_next_observation(passages, ARRIVAL, config).filter(
        (F.col("next_activity") == DEPARTURE)
        & (F.col("next_signature") == F.col(STATION))
    )
    return stops.select(
        STATION,
        "train_ident",
        "train_type",
        F.col("actual_time").alias("arrived_at"),
        F.col("next_actual").alias("departed_at"),
        seconds_between("advertised_time", "next_advertised").alias("planned_s"),
        seconds_between("actual_time", "next_actual").alias("actual_s"),
    )


def segment_delay_gain(legs: DataFrame) -> DataFrame:
    """Aggregate delay gained and recovered per station-to-station segment to show bottlenecks."""
    segment_keys = ["dep_signature", "arr_signature"]
    delay_gain = F.col("arr_delay") - F.col("dep_delay")
    segment_stats = exact_percentiles(
        legs,
        segment_keys,
        "run_seconds",
        {"median_run_seconds": 50},
        n_legs=F.count("*"),
        minutes_lost=F.sum(F.greatest(delay_gain, F.lit(0))),
        minutes_recovered=F.sum(F.greatest(-delay_gain, F.lit(0))),
    )
    mean_gain = (F.col("minutes_lost") - F.col("minutes_recovered")) / F.col("n_legs")
    return segment_stats.select(
        *segment_keys,
        "n_legs",
        mean_gain.alias("mean_gain"),
        "minutes_lost",
        "minutes_recovered",
        "median_run_seconds",
    )


def dwell_times(stops: DataFrame) -> DataFrame:
    """Compare planned and actual dwell times per station and train type."""
    return summarize(
        stops.filter(F.col("actual_s") >= 0),
        [STATION, "train_type"],
        n_stops=F.count("*"),
        mean_planned_s=F.avg("planned_s"),
        mean_actual_s=F.avg("actual_s"),
        max_actual_s=F.max("actual_s"),
        n_overruns=F.count_if(F.col("actual_s") - F.col("planned_s") > OVERRUN_SECONDS),
    )


def peak_occupancy(stops: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Return the peak concurrent train count per station and local day, and when it first occurred.

    Occupancy is the running sum of arrivals minus departures, which avoids comparing stops
    pairwise. A train that leaves at the instant another arrives doesn't overlap it.
    """

    def make_event(time_col: str, delta: int) -> Column:
        return F.struct(F.col(time_col).alias("instant"), F.lit(delta).alias("change"))

    events = stops.filter(F.col("departed_at") > F.col("arrived_at")).select(
        STATION,
        F.inline(F.array(make_event("arrived_at", 1), make_event("departed_at", -1))),
    )
    net_changes = summarize(
        events,
        [STATION, "instant"],
        net=F.sum("change"),
        n_arrivals=F.count_if(F.col("change") > 0),
    )
    station_groups = OrderedGroups(
        [STATION], ["instant"], slice_by=time_slot("instant", 60)
    )
    occupancy = station_groups.with_running(
        net_changes, standing=RunningAggregate(F.sum, F.col("net"))
    )
    return summarize(
        occupancy.filter(F.col("n_arrivals") > 0),
        [STATION, operating_day("instant", config.time_zone).alias("local_day")],
        n_stops=F.sum("n_arrivals"),
        peak_trains=F.max("standing"),
        peak_at=F.min_by("instant", F.struct(-F.col("standing"), "instant")),
    )


def interpolate_midpoint_times(
    legs: DataFrame, station_pair: tuple[str, str]
) -> DataFrame:
    """Interpolate passing times and delays at the midpoint of two stations, with the direction.

    Intended for locations that don't report. Only trains observed at both stations are included.
    """

    def midpoint(start_col: str, end_col: str) -> Column:
        return F.floor((F.unix_seconds(start_col) + F.unix_seconds(end_col)) / 2)

    planned_epoch = midpoint("dep_advertised", "arr_advertised")
    actual_epoch = midpoint("dep_actual", "arr_actual")
    is_on_segment = F.col("dep_signature").isin(*station_pair) & F.col(
        "arr_signature"
    ).isin(*station_pair)
    return legs.filter(is_on_segment & (F.col("run_seconds") > 0)).select(
        "train_ident",
        "dep_advertised",
        F.col("arr_signature").alias("towards"),
        "train_type",
        F.timestamp_seconds(planned_epoch).alias("planned_at"),
        F.timestamp_seconds(actual_epoch).alias("passed_at"),
        (actual_epoch - planned_epoch).alias("delay_seconds"),
    )


def _with_next_observation(
    passages: DataFrame, activity: str, config: Config
) -> DataFrame:
    """Pair each observed, non-cancelled arrival or departure with its run's next observation."""
    observed = passages.filter(
        F.col("actual_time").isNotNull()
        & ~is_cancelled()
        & F.col("activity_type").isin(ARRIVAL, DEPARTURE)
    )
    train_groups = OrderedGroups(
        ["train_ident"],
        PASSAGE_ORDER,
        slice_by=time_slot("advertised_time", 60),
        wanted=F.col("activity_type") == activity,
    )
    paired = train_groups.with_next(
        observed,
        next_signature=F.col(STATION),
        next_activity=F.col("activity_type"),
        next_advertised=F.col("advertised_time"),
        next_actual=F.col("actual_time"),
    )
    return paired.filter(
        within_minutes("advertised_time", "next_advertised", config.run_gap_minutes)
    )
