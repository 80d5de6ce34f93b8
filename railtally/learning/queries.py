"""Queries that train and apply the models on the rail network's log in an archive folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railtally.analysis.queries import train_legs
from railtally.learning import delays, traffic
from railtally.plans.from_log import read_staged_versions, timed_announcements
from railtally.plans.queries import dim_trains

# Default train/test split date: the first day excluded from training.
CUTOFF = date(2026, 10, 26)


def predict_next_stop_delay(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each train's delay at its next station from data available at departure."""
    return delays.predict_arrival_delays(train_legs(spark, folder), cutoff)


def predict_late_departures(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict, a day ahead, the probability that each scheduled departure is late."""
    return delays.predict_late_departures(timed_announcements(spark, folder), cutoff)


def detect_freight_trains(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each train-day is freight from its operating pattern alone."""
    return traffic.detect_freight(
        timed_announcements(spark, folder), dim_trains(spark, folder), cutoff
    )


def forecast_daily_trains(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast a week of daily train counts per station, beyond the feed's one-day timetable."""
    return traffic.forecast_trains(read_staged_versions(spark, folder), cutoff)


def cluster_delay_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster train-days into five delay patterns, such as recovering or worsening."""
    return delays.cluster_train_days(timed_announcements(spark, folder))
