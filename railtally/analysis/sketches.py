"""Approximate aggregations using bounded-size sketches, for queries over a long history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.analysis.punctuality import DELAY_PERCENTILES
from railtally.functions import measures
from railtally.functions.times import operating_day, week_start
from railtally.operators.filters import filter_with_delay
from railtally.operators.summaries import summarize
from railtally.schemas import DAY, STATION
from railtally.sources.lake import Lake

WHOLE_PERIOD = "all"

# 2**13 registers: a sketch takes 8 KB at most and its standard error is about 1.1 percent.
SKETCH_BITS = 13

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def write_train_hll_sketches(lake: Lake, announcements: DataFrame) -> DataFrame:
    """Write a HyperLogLog sketch of the train numbers per station and day, and return the table.

    Daily distinct counts are not additive, but their sketches can be merged. Adding a train is
    idempotent, so the announcements don't need to be deduplicated first.
    """
    day = operating_day("advertised_time", lake.config.time_zone)
    # Hash the train number because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("train_ident"), SKETCH_BITS)
    table = lake.table("mart", "train_sketches")
    table.replace(summarize(announcements, [STATION, day.alias(DAY)], trains=sketch))
    return table.read()


def estimate_distinct_trains(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trains per station for each week (labelled by its Monday) and overall."""
    periods = F.array(week_start(DAY).cast("string"), F.lit(WHOLE_PERIOD))
    return summarize(
        sketches.withColumn("period_label", F.explode(periods)),
        [STATION, "period_label"],
        n_days=F.count("*"),
        approx_trains=F.hll_sketch_estimate(F.hll_union_agg("trains")),
    )


def estimate_delay_percentiles(passages: DataFrame) -> DataFrame:
    """Estimate median and tail delays per station and train type; each is an observed value."""
    quantiles = [percent / 100 for percent in DELAY_PERCENTILES.values()]
    estimates = F.percentile_approx("delay_minutes", quantiles, PERCENTILE_ACCURACY)
    return summarize(
        filter_with_delay(passages),
        [STATION, "train_type"],
        n_measured=measures.n_measured(),
        **{name: estimates[index] for index, name in enumerate(DELAY_PERCENTILES)},
    )
