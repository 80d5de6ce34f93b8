"""Announcement version history, which the merge does not retain."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.operators.sequences import (
    OrderedGroups,
    RunningAggregate,
    build_range_slices,
)
from railtally.operators.summaries import summarize
from railtally.schemas import MERGE_KEY, PROVENANCE_COLUMNS, VERSION_COLUMNS
from railtally.sources.scratch import Scratch

# Passenger-facing columns that are tracked for changes.
STATE_COLUMNS = (
    "estimated_time_at_location",
    "time_at_location",
    "track_at_location",
    "canceled",
)

# Approximate limit on the rows of one announcement that a single task sorts.
MAX_VERSIONS_PER_TASK = 50_000
_SAMPLES_PER_HOT_KEY = 25

# Put the timestamp first, since Spark sorts fastest on a selective leading column.
_KEY = list(reversed(MERGE_KEY))


def changed_versions(
    log: DataFrame, max_versions: int = MAX_VERSIONS_PER_TASK
) -> DataFrame:
    """Drop redelivered rows and versions whose content matches the previous version."""

    def drop_unchanged(versions: DataFrame, groups: OrderedGroups) -> DataFrame:
        lagged = groups.with_previous(versions, before=_content_struct(log))
        return lagged.filter(~_content_struct(log).eqNullSafe(F.col("before"))).select(
            *log.columns
        )

    return _apply_in_version_order(log, drop_unchanged, max_versions)


def revision_history(
    log: DataFrame, max_versions: int = MAX_VERSIONS_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history of each announcement's times, track and cancellation flag.

    Consecutive versions with the same state form one revision, numbered from 1. Each is valid
    from its first poll to the next revision's first poll; ``valid_to`` is null for the current one.
    """

    def build_revisions(versions: DataFrame, groups: OrderedGroups) -> DataFrame:
        state = F.struct(*STATE_COLUMNS)
        is_change = (~state.eqNullSafe(F.col("before"))).cast("int")
        numbered = groups.with_running(
            groups.with_previous(versions, before=state),
            revision=RunningAggregate(F.sum, is_change),
        )
        start_columns = (*groups.order, "fetched_at")
        revisions = summarize(
            numbered,
            [*_KEY, "revision", *STATE_COLUMNS],
            n_versions=F.count("*"),
            **{
                name: F.max(F.when(is_change == 1, F.col(name)))
                for name in start_columns
            },
        )
        return groups.with_next(revisions, valid_to=F.col("fetched_at")).select(
            *MERGE_KEY,
            F.col("revision").cast("int"),
            *STATE_COLUMNS,
            "n_versions",
            F.col("fetched_at").alias("valid_from"),
            "valid_to",
        )

    return _apply_in_version_order(
        log.select(*MERGE_KEY, *PROVENANCE_COLUMNS, *STATE_COLUMNS),
        build_revisions,
        max_versions,
    )


def change_counts(
    log: DataFrame, max_versions: int = MAX_VERSIONS_PER_TASK
) -> DataFrame:
    """Count the records and the new, changed and unchanged announcements in each poll.

    An announcement's last record in a poll is compared with its last record in the previous
    poll that included it.
    """

    def compare_polls(versions: DataFrame, groups: OrderedGroups) -> DataFrame:
        states = summarize(
            versions,
            [*_KEY, "load_seq"],
            **{name: F.max(name) for name in groups.order if name != "load_seq"},
            n_records=F.count("*"),
            content=F.max_by(_content_struct(log), "record_seq"),
        )
        lagged = groups.with_previous(states, before=F.col("content"))
        is_same = F.col("content") == F.col("before")
        return lagged.select("load_seq", "n_records", is_same.alias("is_same"))

    return summarize(
        _apply_in_version_order(log, compare_polls, max_versions),
        ["load_seq"],
        n_records=F.sum("n_records"),
        n_new=F.count_if(F.col("is_same").isNull()),
        n_changed=F.count_if(~F.col("is_same")),
        n_unchanged=F.count_if("is_same"),
    )


def _content_struct(log: DataFrame) -> Column:
    """Pack the payload columns in a struct, where null equals null but not an empty array."""
    return F.struct(
        *(name for name in log.columns if name not in (*MERGE_KEY, *PROVENANCE_COLUMNS))
    )


def _apply_in_version_order(
    log: DataFrame,
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
    max_versions: int,
) -> DataFrame:
    """Apply ``transform`` to the deduplicated log, ordered by version within each announcement.

    Most announcements have few versions, so ``transform`` needs only one shuffle. Range slicing
    needs several, so it is used only for hot keys detected by sampling. Both paths return the
    same rows, so the sample affects only performance.
    """
    scratch = Scratch(log.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max_versions)
    sample = log.select(*_KEY, *VERSION_COLUMNS).sample(fraction=fraction, seed=0)
    counts = sample.groupBy(*_KEY).count()
    hot_keys = scratch.keep(counts.filter(F.col("count") >= fraction * max_versions))

    def apply_unsliced(df: DataFrame) -> DataFrame:
        groups = OrderedGroups(_KEY, VERSION_COLUMNS)
        version = F.struct(*VERSION_COLUMNS)
        lagged = groups.with_previous(df, _before=version)
        return transform(
            lagged.filter(~version.eqNullSafe(F.col("_before"))).drop("_before"), groups
        )

    if hot_keys.isEmpty():
        return apply_unsliced(log)
    slice_id = build_range_slices(
        sample.join(hot_keys, _KEY, "left_semi"), VERSION_COLUMNS
    )
    hot_rows = (
        log.join(hot_keys, _KEY, "left_semi").distinct().withColumn("_part", slice_id)
    )
    sliced_groups = OrderedGroups(
        _KEY, ["_part", *VERSION_COLUMNS], slice_by=F.col("_part")
    )
    return apply_unsliced(log.join(hot_keys, _KEY, "left_anti")).unionByName(
        transform(hot_rows, sliced_groups)
    )
