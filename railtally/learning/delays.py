"""Delay prediction models and clustering of trains by delay pattern."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.config import DEFAULT, DEPARTURE, Config
from railtally.functions import measures
from railtally.functions.times import local_hour, seconds_between
from railtally.functions.values import clamp
from railtally.learning.fitting import fit_kmeans, fit_linear, fit_probability
from railtally.operators.filters import filter_with_delay
from railtally.operators.joins import join_aggregate
from railtally.operators.summaries import summarize
from railtally.schemas import DAY, PASSAGE_ORDER, STATION, TRAIN_DAY
from railtally.sources.scratch import Scratch

# Delay gains are winsorized at these quantiles. Every leg stays in the training set, but outliers
# from incidents and clock errors can't skew the prediction away from the typical run.
GAIN_QUANTILES = (0.05, 0.95)

# Smoothing priors: the sample count at which a segment, train, station or hour gets 50% weight.
SEGMENT_PRIOR = 2
LATE_RATE_PRIOR = 50

# Delays are clamped to this range before clustering, so that clock errors don't form a cluster.
PATTERN_RANGE = (-10, 60)


def predict_arrival_delays(legs: DataFrame, cutoff: date) -> DataFrame:
    """Predict the arrival delay, as of departure time, for each leg on or after the cutoff.

    The delay gained on a leg, in seconds, is modelled as a piecewise linear function of departure
    delay (late trains catch up and early ones wait), plus a smoothed residual per station pair.
    The prediction is the most likely whole minute, which keeps the absolute error low.
    """
    legs = Scratch(legs.sparkSession).keep(legs.drop("train_type"))
    segment_keys = ["dep_signature", "arr_signature"]
    dep_delay_s = seconds_between("dep_advertised", "dep_actual")
    planned_s = seconds_between("dep_advertised", "arr_advertised")
    raw_gain_s = F.col("run_seconds") - planned_s

    training_df = legs.filter(F.col(DAY) < cutoff)
    (bounds,) = training_df.agg(F.percentile_approx(raw_gain_s, GAIN_QUANTILES)).first()
    gain_s = clamp(raw_gain_s, *bounds) if bounds else raw_gain_s
    delay_features = [
        clamp(dep_delay_s / 60, low, high)
        for low, high in ((-20, 0), (0, 10), (10, 30), (30, 60))
    ]
    trend = fit_linear(
        training_df, [*delay_features, clamp(planned_s / 60, 0, 30)], gain_s
    )
    residuals = summarize(
        training_df,
        segment_keys,
        extra_s=F.sum(gain_s - trend) / (F.count("*") + SEGMENT_PRIOR),
    )

    predicted_s = dep_delay_s + trend + F.zeroifnull("extra_s")
    return join_aggregate(
        legs.filter(F.col(DAY) >= cutoff), residuals, segment_keys
    ).select(
        "train_ident",
        "dep_signature",
        "dep_advertised",
        "arr_signature",
        "dep_delay",
        "arr_delay",
        F.floor(predicted_s / 60).cast("double").alias("predicted_delay"),
    )


def predict_late_departures(
    passages: DataFrame, cutoff: date, config: Config = DEFAULT
) -> DataFrame:
    """Predict, a day ahead, the probability that each departure on or after the cutoff is late.

    Fits a logistic regression on the pre-cutoff late rates of the train, station and hour, and on
    the scheduled time since the train's first departure, as delay accumulates along a run.
    """
    scratch = Scratch(passages.sparkSession)
    is_late = F.col("delay_minutes") > config.on_time_minutes
    departures = scratch.keep(
        passages.filter(F.col("activity_type") == DEPARTURE).select(
            *TRAIN_DAY,
            STATION,
            "advertised_time",
            local_hour("advertised_time", config.time_zone).alias("hour"),
            is_late.alias("is_late"),
            F.when(F.col(DAY) < cutoff, is_late).alias("was_late"),
        )
    )
    (base_rate,) = departures.agg(
        (F.count_if("was_late") + 1) / (F.count("was_late") + 2)
    ).first()

    start_times = summarize(departures, TRAIN_DAY, sets_out=F.min("advertised_time"))
    features_df = join_aggregate(departures, start_times, TRAIN_DAY)
    category_cols = ("train_ident", STATION, "hour")
    for column in category_cols:
        features_df = join_aggregate(
            features_df,
            _leave_one_day_out_log_odds(departures, column, base_rate),
            [column, DAY],
        )
    features_df = scratch.keep(features_df)

    elapsed_h = clamp(seconds_between("sets_out", "advertised_time") / 3600, 0, 4)
    features = [
        *(F.col(f"{column}_odds") for column in category_cols),
        elapsed_h,
        F.sqrt(elapsed_h),
    ]
    probability = fit_probability(
        features_df.dropna(subset="was_late"), features, F.col("was_late")
    )
    return features_df.filter(F.col(DAY) >= cutoff).select(
        "train_ident",
        STATION,
        "advertised_time",
        "is_late",
        probability.alias("late_probability"),
    )


def cluster_train_days(passages: DataFrame, k: int = 5) -> DataFrame:
    """Compute each train-day's first, last, mean and max delay, and cluster on them with k-means.

    Cluster IDs are ordered by the centroid's first delay.
    """
    clamped_df = filter_with_delay(passages).withColumn(
        "delay_minutes", clamp(F.col("delay_minutes"), *PATTERN_RANGE)
    )
    feature_aggs = {
        "first_delay": F.min_by("delay_minutes", F.struct(*PASSAGE_ORDER)),
        "last_delay": F.max_by("delay_minutes", F.struct(*PASSAGE_ORDER)),
        "mean_delay": measures.mean_delay(),
        "worst_delay": measures.max_delay(),
    }
    train_days = Scratch(passages.sparkSession).keep(
        summarize(clamped_df, TRAIN_DAY, **feature_aggs)
    )
    return train_days.withColumn(
        "cluster_id", fit_kmeans(train_days, list(feature_aggs), k)
    )


def _leave_one_day_out_log_odds(
    departures: DataFrame, column: str, base_rate: float
) -> DataFrame:
    """Compute smoothed log odds of lateness per category and day, from all other pre-cutoff days.

    Each day's own outcomes are excluded to prevent target leakage. Otherwise a late train would
    predict its own lateness, and the regression would heavily overweight the feature.
    """
    daily_counts = summarize(
        departures,
        [column, DAY],
        late=F.count_if("was_late"),
        known=F.count("was_late"),
    )
    n_late, n_labelled = (
        F.sum(name).over(Window.partitionBy(column)) - F.col(name)
        for name in ("late", "known")
    )
    rate = (n_late + LATE_RATE_PRIOR * base_rate) / (n_labelled + LATE_RATE_PRIOR)
    return daily_counts.select(
        column, DAY, F.log(rate / (1 - rate)).alias(f"{column}_odds")
    )
