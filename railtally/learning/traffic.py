"""Freight train classification by operating pattern, and train count forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.config import DEFAULT, FREIGHT, Config
from railtally.functions import measures
from railtally.functions.times import local_hour, operating_day
from railtally.functions.values import clamp
from railtally.learning.fitting import fit_probability
from railtally.operators.summaries import summarize
from railtally.schemas import DAY, STATION, TRAIN_DAY
from railtally.sources.scratch import Scratch

# Forecast weights for historical days, relative to a weight of 1 for the same weekday.
SAME_DAY_TYPE_WEIGHT = 0.25
OTHER_DAY_WEIGHT = 0.001
HALF_LIFE_DAYS = 14


def detect_freight(
    passages: DataFrame, trains: DataFrame, cutoff: date, config: Config = DEFAULT
) -> DataFrame:
    """Predict the freight probability of train-days that are unlabelled or on or after the cutoff.

    The model uses only behavioural features, such as running unadvertised, at night or early, and
    no identifiers. It therefore also works for train-days that have no product or operator.
    """

    def fraction(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    delay = F.col("delay_minutes")
    feature_aggs = {
        "advertised": fraction(F.col("is_advertised")),
        "unadvertised": fraction(~F.col("is_advertised")),
        "at_night": fraction(
            ~local_hour("advertised_time", config.time_zone).between(5, 21)
        ),
        "early": fraction(delay < -2),
        "late": fraction(delay > config.on_time_minutes),
        "estimated": fraction(F.col("estimated_time").isNotNull()),
        "spread": F.zeroifnull(F.stddev_pop(clamp(delay, -30, 30))),
        "length": F.log(F.count("*")),
    }
    labels = trains.select(
        *TRAIN_DAY, (F.col("train_type") == FREIGHT).alias("is_freight")
    )
    train_days = Scratch(passages.sparkSession).keep(
        summarize(passages, TRAIN_DAY, **feature_aggs).join(
            labels, list(TRAIN_DAY), "left"
        )
    )
    is_training_row = (F.col(DAY) < cutoff) & F.col("is_freight").isNotNull()
    features = [*map(F.col, feature_aggs), _is_weekend(F.col(DAY))]
    probability = fit_probability(
        train_days.filter(is_training_row), features, F.col("is_freight")
    )
    return train_days.filter(~is_training_row).select(
        *TRAIN_DAY, "is_freight", probability.alias("freight_probability")
    )


def forecast_trains(
    announcements: DataFrame, cutoff: date, days: int = 7, config: Config = DEFAULT
) -> DataFrame:
    """Return forecast and actual daily train counts per known station, starting at the cutoff.

    Timetables repeat weekly and change slowly, so the forecast is a rounded weighted mean of the
    days before the cutoff, favouring the same weekday and recent days. A day on which only other
    stations had traffic counts as zero. Only key columns are read, so the input doesn't need to
    be merged first.
    """
    day = operating_day("advertised_time", config.time_zone).alias(DAY)
    counts = Scratch(announcements.sparkSession).keep(
        summarize(announcements, [STATION, day], n=measures.n_trains())
    )
    is_historical = F.col(DAY) < cutoff
    target_day = F.col("target")
    horizon = F.explode(F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days - 1))))
    similarity = (
        F.when(F.weekday(DAY) == F.weekday(target_day), 1.0)
        .when(_is_weekend(F.col(DAY)) == _is_weekend(target_day), SAME_DAY_TYPE_WEIGHT)
        .otherwise(OTHER_DAY_WEIGHT)
    )
    weight = F.when(
        is_historical,
        similarity * 0.5 ** (F.datediff(F.lit(cutoff), DAY) / HALF_LIFE_DAYS),
    )

    total_weights = summarize(
        counts.select(DAY).distinct().withColumn("target", horizon),
        ["target"],
        total=F.sum(weight),
    )
    station_totals = summarize(
        counts.withColumn("target", horizon),
        [STATION, "target"],
        n_trains=F.zeroifnull(F.max(F.when(F.col(DAY) == target_day, F.col("n")))),
        weighted=F.sum(weight * F.col("n")),
    )
    return (
        station_totals.dropna(subset="weighted")
        .join(total_weights, "target")
        .select(
            STATION,
            target_day.alias(DAY),
            "n_trains",
            F.round(F.zeroifnull(F.try_divide("weighted", "total"))).alias(
                "predicted_trains"
            ),
        )
    )


def _is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5
