"""Imputation and proxy lookups for stations with sparse or missing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.config import DEFAULT, Config
from railtally.functions import measures
from railtally.functions.geo import to_unit_vector
from railtally.functions.labels import direction
from railtally.functions.times import MINUTE_MICROS, time_slot
from railtally.operators.filters import filter_with_delay
from railtally.operators.sequences import OrderedGroups, RunningAggregate
from railtally.operators.spatial import find_nearest_neighbors
from railtally.operators.summaries import summarize
from railtally.schemas import PASSAGE_KEY, STATION
from railtally.sources.scratch import Scratch


def fill_directions(passages: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Impute each missing destination from the nearest passage in the same run that has one.

    Ties are broken by the earlier passage, then the smallest code. A running minimum over the
    train's passages finds the nearest match on each side, which avoids a self-join.
    """
    flagged = passages.select(
        *PASSAGE_KEY, "to_signature", F.col("to_signature").isNull().alias("lacks")
    )
    micros = F.unix_micros("advertised_time")

    def nearest_known(sign: int) -> RunningAggregate:
        ranked = F.struct((sign * micros).alias("rank"), "to_signature")
        return RunningAggregate(
            F.min, F.when(~F.col("lacks"), ranked), backwards=sign > 0
        )

    # Rows with a destination sort first on ties, so one with the same timestamp counts as earlier.
    runs = OrderedGroups(
        ["train_ident"],
        ["advertised_time", "lacks", "activity_type", STATION],
        slice_by=time_slot("advertised_time", 60),
        wanted=F.col("lacks"),
    )
    missing = runs.with_running(
        flagged, earlier=nearest_known(-1), later=nearest_known(1)
    )

    max_gap = F.lit(config.run_gap_minutes * MINUTE_MICROS)
    prev_gap = micros + F.col("earlier.rank")
    next_gap = F.col("later.rank") - micros
    filled = F.when(
        prev_gap <= F.least(next_gap, max_gap), F.col("earlier.to_signature")
    ).when(next_gap <= max_gap, F.col("later.to_signature"))
    return missing.select(
        *PASSAGE_KEY,
        filled.alias("filled_to_signature"),
        direction(filled, config.directions).alias("filled_direction"),
    )


def find_proxy_stations(passages: DataFrame, stations: DataFrame) -> DataFrame:
    """Map each station without usable delay data to the nearest passenger station that has it."""
    counts = summarize(
        filter_with_delay(passages), [STATION], n_measured=measures.n_measured()
    )
    geolocated = stations.filter(
        (F.abs("longitude") <= 180) & (F.abs("latitude") <= 90)
    )
    positions = Scratch(stations.sparkSession).keep(
        geolocated.join(counts, STATION, "left").withColumn(
            "position", to_unit_vector("longitude", "latitude")
        )
    )
    is_usable = (
        F.col("is_advertised").eqNullSafe(True) & F.col("n_measured").isNotNull()
    )
    candidates = positions.filter(is_usable).withColumnRenamed(STATION, "candidate")
    sparse_stations = positions.filter(~is_usable).withColumnRenamed(STATION, "place")
    return (
        find_nearest_neighbors(sparse_stations, candidates)
        .join(candidates, "candidate")
        .select(
            F.col("place").alias(STATION),
            F.col("candidate").alias("proxy_signature"),
            F.col("station_name").alias("proxy_name"),
            "distance_km",
            "n_measured",
        )
    )
