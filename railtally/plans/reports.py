"""The dashboard's nine reports.

All read the fact table rather than the daily summary, because distinct counts and rounded means are
not additive. Column names are the Swedish ones shown on the dashboard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.config import DEFAULT, DEPARTURE, Config
from railtally.functions import measures
from railtally.functions.labels import delay_band
from railtally.functions.values import round_to
from railtally.operators.filters import (
    ALL_DAYS,
    filter_by_station_name,
    filter_with_delay,
    filter_by_day_pattern,
)
from railtally.operators.merge import union_evolving
from railtally.operators.summaries import summarize, unpivot
from railtally.schemas import DAY


def operating_days(fact: DataFrame) -> DataFrame:
    """The days with traffic at any station, newest first, for the day picker."""
    return fact.select(DAY).distinct().orderBy(F.desc_nulls_last(DAY))


def latest_day(fact: DataFrame) -> str | None:
    """Return the latest day (the dashboard default, usually tomorrow) as a string; None if empty."""
    return fact.agg(F.max(DAY).cast("string")).first()[0]


def station_passages(fact: DataFrame, station: str) -> DataFrame:
    """Select the fact rows and columns needed by a station's full-period reports."""
    columns = (DAY, "station_name", "train_ident", "direction", "delay_minutes")
    return filter_by_station_name(fact, station).select(*columns)


def train_counts(
    fact: DataFrame, station: str, days: str = ALL_DAYS, config: Config = DEFAULT
) -> DataFrame:
    """Return one row of a station's distinct train counts on matching days, total and by direction."""
    return summarize(
        filter_by_day_pattern(filter_by_station_name(fact, station), days),
        [],
        **_train_counts(config),
    )


def train_counts_by_pattern(
    fact: DataFrame, station: str, patterns: Sequence[str], config: Config = DEFAULT
) -> DataFrame:
    """Compute a ``train_counts`` row for each distinct ``day_pattern`` in a single pass."""
    day_pattern = F.explode(F.lit(sorted(set(patterns)))).alias("day_pattern")
    candidates = filter_by_station_name(fact, station).select(
        DAY, "train_ident", "direction", day_pattern
    )
    matching = candidates.filter(F.like(F.col(DAY).cast("string"), "day_pattern"))
    placeholder_rows = fact.sparkSession.range(1, numPartitions=1).select(day_pattern)
    return summarize(
        union_evolving(matching, placeholder_rows),
        ["day_pattern"],
        **_train_counts(config),
    )


def departure_board(fact: DataFrame, station: str, days: str = ALL_DAYS) -> DataFrame:
    """List a station's departures, cancelled included, in timetable order with terminus and track."""
    departures = filter_by_day_pattern(
        filter_by_station_name(fact, station, DEPARTURE), days
    )
    return departures.select(
        "advertised_time",
        "train_ident",
        "direction",
        F.col("to_name").alias("slutstation"),
        F.col("track").alias("spar"),
        "delay_minutes",
        "canceled",
    ).orderBy(F.asc_nulls_last("advertised_time"), "train_ident")


def trains_per_day(
    fact: DataFrame, station: str, config: Config = DEFAULT
) -> DataFrame:
    """Count a station's distinct trains per day. Those bound off the line count only in the total."""
    per_day = summarize(
        filter_by_station_name(fact, station), [DAY], **_train_counts(config)
    )
    return per_day.orderBy(F.asc_nulls_last(DAY))


def mean_trains_per_day(per_day: DataFrame) -> DataFrame:
    """Return one row: the mean of ``trains_per_day`` over days with traffic, as a whole number."""
    return summarize(per_day, [], snitt=round_to(F.avg("n_trains"), 0))


def trains_per_day_by_direction(
    per_day: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Unpivot ``trains_per_day`` to a row per day and direction, keeping zeros, for a stacked chart."""
    labels = {direction.column: direction.label for direction in config.directions}
    return unpivot(per_day, [DAY], labels, "riktning", "n_trains")


def punctuality_per_day(
    fact: DataFrame, station: str, config: Config = DEFAULT
) -> DataFrame:
    """Compute daily measured passage count, mean delay and on-time share, keeping unmeasured days."""
    per_day = summarize(
        filter_by_station_name(fact, station),
        [DAY],
        n_matta=measures.n_measured(),
        **_punctuality(config),
    )
    return per_day.orderBy(F.asc_nulls_last(DAY))


def punctuality_overall(
    fact: DataFrame, station: str, config: Config = DEFAULT
) -> DataFrame:
    """Return one row with a station's overall mean delay, on-time share and maximum delay."""
    return summarize(
        filter_by_station_name(fact, station),
        [],
        **_punctuality(config),
        varsta_forsening=measures.max_delay(),
    )


def delay_distribution(fact: DataFrame, station: str) -> DataFrame:
    """Count a station's measured passages per delay band, omitting empty bands."""
    band = delay_band(F.col("delay_minutes")).alias("intervall")
    return summarize(
        filter_with_delay(filter_by_station_name(fact, station)),
        [band],
        n=measures.n_passages(),
    )


def dashboard(
    fact: DataFrame,
    station: str,
    days: str = ALL_DAYS,
    config: Config = DEFAULT,
    passages: DataFrame | None = None,
    per_day: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return all nine reports by name. ``days`` filters the train counts and the departure board.

    Pass materialized results of ``station_passages`` and ``trains_per_day`` as ``passages`` and
    ``per_day`` so that the reports sharing them don't each rescan the fact table.
    """
    if passages is None:
        passages = station_passages(fact, station)
    if per_day is None:
        per_day = trains_per_day(passages, station, config)
    return {
        "operating_days": operating_days(fact),
        "train_counts": train_counts(fact, station, days, config),
        "departure_board": departure_board(fact, station, days),
        "trains_per_day": per_day,
        "mean_trains_per_day": mean_trains_per_day(per_day),
        "trains_per_day_by_direction": trains_per_day_by_direction(per_day, config),
        "punctuality_per_day": punctuality_per_day(passages, station, config),
        "punctuality_overall": punctuality_overall(passages, station, config),
        "delay_distribution": delay_distribution(passages, station),
    }


def _train_counts(config: Config) -> dict[str, Column]:
    per_direction = {
        direction.column: measures.n_trains_where(F.col("direction") == direction.label)
        for direction in config.directions
    }
    return {"n_trains": measures.n_trains(), **per_direction}


def _punctuality(config: Config) -> dict[str, Column]:
    return {
        "snitt_forsening": round_to(measures.mean_delay(), 1),
        "andel_i_tid": round_to(measures.on_time_share(config.on_time_minutes), 3),
    }
