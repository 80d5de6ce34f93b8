"""Graph analyses of the observed rail network: routing, connectivity and delay propagation."""

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.config import DEFAULT, DEPARTURE, FREIGHT, Config
from railtally.functions.labels import is_cancelled
from railtally.functions.times import delay_minutes, local_instant, within_minutes
from railtally.operators.graphs import (
    connected_components,
    resolve_roots,
    propagate_min_labels,
)
from railtally.operators.joins import join_aggregate
from railtally.operators.sequences import assign_time_blocks
from railtally.operators.summaries import summarize, top_n_per_group
from railtally.schemas import DAY, STATION, TRAIN_DAY
from railtally.sources.scratch import Scratch

_EDGE_COLUMNS = {"dep_signature": "source", "arr_signature": "target"}


def fastest_routes(legs: DataFrame, origin: str = DEFAULT.home_signature) -> DataFrame:
    """Compute the shortest scheduled travel time from the origin to every reachable station.

    An edge's weight is its minimum scheduled time over all trains; waits and transfers cost zero.
    ``n_links`` is the minimum hop count among the fastest routes.
    """
    scheduled_minutes = delay_minutes("dep_advertised", "arr_advertised")
    edges = summarize(
        legs.withColumnsRenamed(_EDGE_COLUMNS).filter(scheduled_minutes > 0),
        ["source", "target"],
        minutes=F.min(scheduled_minutes),
    )
    zero = F.lit(0).cast("long")
    initial_labels = legs.sparkSession.range(1).select(
        F.lit(origin).alias("node"),
        F.struct(zero.alias("ride_minutes"), zero.alias("n_links")).alias("label"),
    )
    candidate_label = F.struct(
        (F.col("label.ride_minutes") + F.col("minutes")).alias("ride_minutes"),
        (F.col("label.n_links") + 1).alias("n_links"),
    )
    scratch = Scratch(legs.sparkSession)
    reachable = propagate_min_labels(
        initial_labels, scratch.keep(edges), candidate_label, scratch
    )
    return reachable.select(F.col("node").alias(STATION), "label.*")


def earliest_arrivals(
    legs: DataFrame, departure_time: time = time(6), config: Config = DEFAULT
) -> DataFrame:
    """Compute the earliest arrival at every other station from the home station, per day.

    Uses the actual times of that day's passenger trains and assumes zero transfer time.
    """
    rides = legs.withColumnsRenamed(_EDGE_COLUMNS).filter(
        (F.col("arr_actual") > F.col("dep_actual"))
        & (F.col("dep_actual") >= local_instant(DAY, departure_time, config.time_zone))
        & ~F.col("train_type").eqNullSafe(FREIGHT)
    )
    scratch = Scratch(legs.sparkSession)
    edges = scratch.keep(drop_dominated_rides(rides))
    initial_labels = edges.select(
        DAY,
        F.lit(config.home_signature).alias("node"),
        local_instant(DAY, departure_time, config.time_zone).alias("label"),
    ).distinct()
    candidate_label = F.when(F.col("dep_actual") >= F.col("label"), F.col("arr_actual"))
    reachable = propagate_min_labels(
        initial_labels, edges, candidate_label, scratch, [DAY]
    )
    destinations = reachable.filter(F.col("node") != config.home_signature)
    return destinations.select(
        DAY, F.col("node").alias(STATION), F.col("label").alias("earliest_arrival")
    )


def drop_dominated_rides(rides: DataFrame) -> DataFrame:
    """Drop rides for which a later departure on the same day and edge arrives at least as early."""
    edge_keys = [DAY, "source", "target"]
    fastest = summarize(
        rides, [*edge_keys, "dep_actual"], arr_actual=F.min("arr_actual")
    )
    edge_window = Window.partitionBy(*edge_keys).orderBy(F.desc("dep_actual"))
    best_later_arrival = F.min("arr_actual").over(
        edge_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = fastest.withColumn("rival", best_later_arrival)
    return candidates.filter("rival IS NULL OR arr_actual < rival").drop("rival")


def daily_connected_components(legs: DataFrame) -> DataFrame:
    """Find each day's connected components of stations, labelled by their minimum station code."""
    scratch = Scratch(legs.sparkSession)
    components = connected_components(
        legs.withColumnsRenamed(_EDGE_COLUMNS), scratch, [DAY]
    )
    sizes = summarize(components, [DAY, "component"], n_stations=F.count("*"))
    with_sizes = join_aggregate(components, sizes, [DAY, "component"], "inner")
    return with_sizes.select(
        DAY, F.col("node").alias(STATION), "component", "n_stations"
    )


def trace_knock_on_delays(
    passages: DataFrame, max_headway_minutes: int = 20, config: Config = DEFAULT
) -> DataFrame:
    """Trace every late train-day back to the root of its delay chain.

    A train-day's delay onset is its first late departure. It is attributed to the previous
    departure on the same track, if that was another late train within ``max_headway_minutes``.
    A parent's onset is always strictly earlier than its child's, so the chains are acyclic.
    """
    departures = passages.filter(
        (F.col("activity_type") == DEPARTURE) & ~is_cancelled()
    ).dropna(subset=["actual_time", "track"])
    is_late = F.col("delay_minutes") > config.on_time_minutes
    order_cols = ["actual_time", STATION, "advertised_time"]
    onsets = top_n_per_group(departures.filter(is_late), TRAIN_DAY, order_cols, 1)
    following_departures = _find_departures_after_late_trains(
        departures, is_late, max_headway_minutes
    )
    parent_edges = onsets.join(
        following_departures, [STATION, "train_ident", "advertised_time"], "left"
    ).select(
        F.struct(*TRAIN_DAY).alias("node"),
        F.col("ahead").alias("parent"),
        F.col(STATION).alias("onset_signature"),
    )
    return resolve_roots(parent_edges, Scratch(passages.sparkSession)).select(
        "node.*",
        "onset_signature",
        F.col("root.train_ident").alias("root_train_ident"),
        F.col("root")[DAY].alias("root_day"),
        "depth",
    )


def _find_departures_after_late_trains(
    departures: DataFrame, is_late: Column, max_headway_minutes: int
) -> DataFrame:
    """Find departures that closely follow another train's late departure on the same track.

    ``ahead`` holds the preceding train-day. Among departures with the same timestamp, only the
    first can follow an earlier one and only the last can precede a later one, so each timestamp is
    aggregated to those two before the window sort.
    """
    tiebreaker = F.struct("train_ident", "advertised_time")
    per_timestamp = summarize(
        departures,
        ["actual_time", STATION, "track"],
        first=F.min(tiebreaker),
        last_if_late=F.max_by(F.when(is_late, F.struct(*TRAIN_DAY)), tiebreaker),
    )
    track_window = Window.partitionBy("block", STATION, "track").orderBy("actual_time")
    is_within_headway = within_minutes(
        F.lag("actual_time").over(track_window), "actual_time", max_headway_minutes
    )
    with_predecessor = assign_time_blocks(
        per_timestamp, "actual_time", look_back=max_headway_minutes
    ).withColumn(
        "ahead", F.when(is_within_headway, F.lag("last_if_late").over(track_window))
    )
    is_other_train = F.col("ahead.train_ident") != F.col("first.train_ident")
    return with_predecessor.filter(is_other_train & ~F.col("is_copy")).select(
        STATION, "first.*", "ahead"
    )
