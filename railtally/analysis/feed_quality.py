"""Feed data quality metrics: estimate accuracy, track changes, completeness and consistency.

``versions`` is the staged log before deduplication, from ``plans.staging.stage_versions``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.config import DEFAULT, Config
from railtally.functions.labels import is_cancelled
from railtally.functions.times import (
    delay_minutes,
    operating_day,
    seconds_between,
    time_slot,
    within_minutes,
)
from railtally.operators.filters import has_metadata
from railtally.operators.joins import join_aggregate
from railtally.operators.merge import newest
from railtally.operators.sequences import OrderedGroups, find_nearest_higher_rank
from railtally.operators.summaries import exact_percentiles, summarize, unpivot
from railtally.plans.marts import TRAIN_ATTRIBUTES, select_train_metadata
from railtally.plans.staging import with_operating_day
from railtally.schemas import (
    DAY,
    MERGE_KEY,
    PASSAGE_KEY,
    PROVENANCE_COLUMNS,
    PASSAGE_ORDER,
    STATION,
    TRAIN_DAY,
    VERSION_COLUMNS,
)

# Lower bounds of the forecast lead time buckets, in minutes.
LEAD_MINUTES = (0, 10, 30, 60)

# Put the timestamp first, since Spark sorts fastest on a high-cardinality leading column.
_KEY = PASSAGE_KEY[::-1]


def estimate_error_stats(versions: DataFrame) -> DataFrame:
    """Compute error statistics for estimated times, in seconds, by station and lead time bucket.

    Every version that has an estimate and no actual time is a forecast of the actual time in the
    announcement's latest version, provided that it was fetched before that time.
    """
    actuals = newest(versions, PASSAGE_KEY).select(
        *PASSAGE_KEY, F.col("actual_time").alias("truth")
    )
    estimates = (
        versions.filter(
            F.col("estimated_time").isNotNull() & F.col("actual_time").isNull()
        )
        .select(*PASSAGE_KEY, *PROVENANCE_COLUMNS, "estimated_time")
        .distinct()
    )
    forecasts = join_aggregate(estimates, actuals, PASSAGE_KEY, "inner").filter(
        F.col("truth") > F.col("fetched_at")
    )
    lead_time = seconds_between("fetched_at", "truth")
    error = seconds_between("truth", "estimated_time")
    lead_bucket = F.greatest(
        *(F.when(lead_time >= 60 * minutes, minutes) for minutes in LEAD_MINUTES)
    )
    return summarize(
        forecasts,
        [STATION, lead_bucket.alias("lead_from_min")],
        n_forecasts=F.count("*"),
        mean_error_s=F.avg(error),
        mean_abs_error_s=F.avg(F.abs(error)),
        share_within_2min=F.avg((F.abs(error) <= 120).cast("int")),
    )


def track_change_rates(versions: DataFrame) -> DataFrame:
    """Count how often the final track differs from the first announced track, per station."""
    tracks = summarize(
        versions.filter(F.col("track").isNotNull()),
        _KEY,
        planned_track=F.min_by("track", F.struct(*VERSION_COLUMNS)),
        final_track=F.max_by("track", F.struct(*VERSION_COLUMNS)),
    )
    pair_counts = summarize(
        tracks, [STATION, "planned_track", "final_track"], n_changed=F.count("*")
    )
    n_planned = F.sum("n_changed").over(Window.partitionBy(STATION, "planned_track"))
    return pair_counts.withColumn("n_planned", n_planned).filter(
        F.col("planned_track") != F.col("final_track")
    )


def find_retimed_announcements(
    versions: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Return the stale rows of retimed trains, each with its new advertised time.

    The advertised time is part of the key, so retiming inserts new rows and the old ones remain.
    A row is stale if it has no actual time, is not cancelled, and a row for the same train, station
    and activity, close in time, first appeared after it was last loaded.
    """
    announcements = summarize(
        versions,
        _KEY,
        first_load=F.min("load_seq"),
        last_load=F.max("load_seq"),
        is_pending=F.max_by(
            F.col("actual_time").isNull() & ~is_cancelled(), F.struct(*VERSION_COLUMNS)
        ),
    )
    superseded = find_nearest_higher_rank(
        announcements,
        ["train_ident", STATION, "activity_type"],
        "advertised_time",
        rank=F.col("first_load"),
        above=F.when(F.col("is_pending"), F.col("last_load")),
        minutes=config.run_gap_minutes,
    )
    return superseded.select(
        *(
            F.col(staged_col).alias(raw_col)
            for staged_col, raw_col in zip(PASSAGE_KEY, MERGE_KEY)
        ),
        F.col("nearest").alias("new_advertised_time"),
        delay_minutes("advertised_time", "nearest").alias("shift_minutes"),
    )


def find_suspect_actual_times(
    passages: DataFrame, min_spike_minutes: int = 45, config: Config = DEFAULT
) -> DataFrame:
    """Find actual times that are likely misreported, e.g. by a clock that is an hour or a day off.

    A real delay persists along a run. A passage is suspect if its delay is at least
    ``min_spike_minutes`` above, or below, both the previous and the next observation's. The marts
    keep these outliers, and a single one can become a station's maximum delay, so check them first.
    """
    observed = passages.dropna(subset="actual_time").select(
        *PASSAGE_KEY, "actual_time", "delay_minutes"
    )
    max_gap = config.run_gap_minutes
    train_groups = OrderedGroups(
        ["train_ident"], PASSAGE_ORDER, slice_by=time_slot("advertised_time", 60)
    )
    time = F.col("advertised_time")
    delay = F.col("delay_minutes")
    with_neighbours = train_groups.with_next(
        train_groups.with_previous(observed, time_before=time, delay_before=delay),
        time_after=time,
        delay_after=delay,
    )
    is_same_run = within_minutes("time_before", time, max_gap) & within_minutes(
        time, "time_after", max_gap
    )
    spike_minutes = F.greatest(
        delay - F.greatest("delay_before", "delay_after"),
        F.least("delay_before", "delay_after") - delay,
    )
    return with_neighbours.filter(
        is_same_run & (spike_minutes >= min_spike_minutes)
    ).drop("time_before", "time_after")


def revision_ages(changes: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Count announcement changes by operating day and by offset in days from that day.

    ``changes`` holds the log versions that differ from the previous version in any column.
    ``settled_share`` is the cumulative fraction of the day's announcements that have had their
    last change. It shows the lookback window a load needs to capture the final values.
    """
    age_days = F.datediff(operating_day("fetched_at", config.time_zone), DAY)
    version = F.struct(*VERSION_COLUMNS)
    changes_by_age = summarize(
        with_operating_day(changes, config),
        [*MERGE_KEY, DAY, age_days.alias("days_after")],
        n=F.count("*"),
        first=F.min(version),
        last=F.max(version),
    )
    # An announcement has one row per day here, however many versions it has.
    announcement_window = Window.partitionBy(*MERGE_KEY)
    flagged = changes_by_age.withColumns(
        {
            "is_first": F.col("first") == F.min("first").over(announcement_window),
            "is_last": F.col("last") == F.max("last").over(announcement_window),
        }
    )
    age_counts = summarize(
        flagged,
        [DAY, "days_after"],
        n_first_seen=F.count_if("is_first"),
        n_revised=F.sum("n") - F.count_if("is_first"),
        n_settled=F.count_if("is_last"),
    )
    day_window = Window.partitionBy(DAY)
    settled_share = F.sum("n_settled").over(day_window.orderBy("days_after")) / F.sum(
        "n_settled"
    ).over(day_window)
    return age_counts.withColumn("settled_share", settled_share)


def station_reporting_quality(versions: DataFrame) -> DataFrame:
    """Measure reporting completeness and lag per station.

    A station is sparse if it never reports a destination, train metadata or an estimate.
    Lag is measured from an actual time to the first poll that included one.
    """
    completeness_checks = {
        "n_with_destination": F.col("to_signature").isNotNull(),
        "n_with_metadata": has_metadata(),
        "n_with_estimate": F.col("estimated_time").isNotNull(),
        "n_with_actual": F.col("actual_time").isNotNull(),
    }
    flagged = versions.withColumns(
        {**completeness_checks, "lag_s": seconds_between("actual_time", "fetched_at")}
    )
    announcements = summarize(
        flagged,
        _KEY,
        newest=F.max_by(F.struct(*completeness_checks), F.struct(*VERSION_COLUMNS)),
        lag_s=F.min_by(
            "lag_s", F.when(F.col("lag_s").isNotNull(), F.struct(*VERSION_COLUMNS))
        ),
    )
    station_stats = exact_percentiles(
        announcements,
        [STATION],
        "lag_s",
        {"median_lag_s": 50},
        n_announcements=F.count("*"),
        **{name: F.count_if(F.col("newest")[name]) for name in completeness_checks},
    )
    is_sparse = (
        F.greatest("n_with_destination", "n_with_metadata", "n_with_estimate") == 0
    )
    return station_stats.select(
        STATION,
        "n_announcements",
        *completeness_checks,
        is_sparse.alias("is_sparse"),
        "median_lag_s",
    )


def find_train_attribute_conflicts(
    staged: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Find train-day attributes that differ across stations, with the chosen value and the mode."""
    metadata_counts = summarize(
        select_train_metadata(staged, config),
        [*TRAIN_DAY, *TRAIN_ATTRIBUTES],
        n=F.count("*"),
    )
    unpivoted = unpivot(
        metadata_counts,
        [*TRAIN_DAY, "n"],
        {name: name for name in TRAIN_ATTRIBUTES},
        "attribute",
        "value",
    )
    value_counts = summarize(
        unpivoted.dropna(subset="value"),
        [*TRAIN_DAY, "attribute", "value"],
        n=F.sum("n"),
    )
    return summarize(
        value_counts,
        [*TRAIN_DAY, "attribute"],
        n_values=F.count("*"),
        chosen_value=F.min("value"),
        commonest_value=F.min_by("value", F.struct(-F.col("n"), "value")),
    ).filter(F.col("n_values") > 1)
