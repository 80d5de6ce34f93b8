"""The three marts: the train dimension, the passage fact table and the daily summary.

Each day of a mart depends only on that day's announcements, so marts can be rebuilt by day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.config import DEFAULT, Config
from railtally.functions import measures
from railtally.functions.labels import direction, train_type
from railtally.functions.times import delay_minutes, effective_time, operating_day
from railtally.functions.values import round_to
from railtally.operators.day_layout import DayLayout
from railtally.operators.filters import has_metadata
from railtally.operators.joins import with_station_names, with_train_attributes
from railtally.operators.summaries import collapse_attributes, summarize
from railtally.schemas import DAY, TRAIN_DAY

TRAIN_ATTRIBUTES = ("operator", "train_owner", "product_name", "traffic_type")
SUMMARY_KEYS = (DAY, "location_signature", "station_name", "direction", "train_type")
FACT_COLUMNS = (
    "train_ident",
    DAY,
    "location_signature",
    "station_name",
    "activity_type",
    "train_type",
    "operator",
    "product_name",
    "from_signature",
    "from_name",
    "to_signature",
    "to_name",
    "direction",
    "advertised_time",
    "estimated_time",
    "actual_time",
    "effective_time",
    "delay_minutes",
    "track",
    "canceled",
)


def with_timing(staged: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Add the row-level derived columns: operating day, direction, effective time and delay."""
    effective = effective_time("actual_time", "estimated_time")
    return staged.withColumns(
        {
            DAY: operating_day("advertised_time", config.time_zone),
            "direction": direction(F.col("to_signature"), config.directions),
            "effective_time": effective,
            "delay_minutes": delay_minutes("advertised_time", effective),
        }
    )


def select_train_metadata(staged: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Select the source rows for the train dimension and add their operating day."""
    day = operating_day("advertised_time", config.time_zone)
    return staged.filter(has_metadata()).withColumn(DAY, day)


def build_train_dimension(staged: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Build one row per train and operating day for which any station reported train metadata.

    Attributes are aggregated before the train is classified, so a product reported at one station
    and an operator reported at another are both used.
    """
    trains = collapse_attributes(
        select_train_metadata(staged, config), TRAIN_DAY, TRAIN_ATTRIBUTES
    )
    train_type_col = train_type(
        F.col("product_name"),
        F.col("traffic_type"),
        F.col("operator"),
        config.type_rules,
    )
    return trains.withColumn("train_type", train_type_col)


def build_passages_without_names(
    staged: DataFrame, trains: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Build the fact table without station names, for callers that don't need the station table."""
    return with_train_attributes(with_timing(staged, config), trains)


def build_passages(
    staged: DataFrame, stations: DataFrame, trains: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Build the fact table: every staged row with station names, train type, direction and delay."""
    enriched = with_station_names(
        build_passages_without_names(staged, trains, config),
        stations,
        station_name="location_signature",
        from_name="from_signature",
        to_name="to_signature",
    )
    return enriched.select(*FACT_COLUMNS)


def build_passages_by_day(
    staged: DataFrame, stations: DataFrame, trains: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Run ``build_passages`` in size-bounded partitions by day, sharing the train join's shuffle.

    Rows are counted per day first, so ``staged`` should be materialized.
    """
    with_day = staged.withColumn(
        DAY, operating_day("advertised_time", config.time_zone)
    )
    layout = DayLayout.of(with_day)
    return build_passages(layout.deal(with_day), stations, layout.deal(trains), config)


def build_daily_summary(fact: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Aggregate traffic and punctuality by day, station, direction and train type.

    Cancelled passages count in every measure, and ``pct_on_time`` is a fraction. Pre-aggregating by
    train yields both distinct counts without Spark expanding each row threefold.
    """
    per_train = summarize(
        fact,
        [*SUMMARY_KEYS, "train_ident"],
        **measures.partial_aggregates(config.on_time_minutes)
    )
    totals = measures.merge_partial_aggregates()
    return summarize(
        per_train,
        SUMMARY_KEYS,
        n_trains=F.count("train_ident"),
        n_passages=totals["n_passages"],
        n_cancelled=F.count(
            F.when(F.col("n_cancelled_passages") > 0, F.col("train_ident"))
        ),
        avg_delay_min=round_to(totals["mean_delay"], 1),
        pct_on_time=round_to(totals["on_time_share"], 3),
    )
