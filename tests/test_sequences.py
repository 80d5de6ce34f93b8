"""Check the sliced operators against reference implementations that process whole groups."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from railtally.functions.times import within_minutes
from railtally.operators.sequences import (
    OrderedGroups,
    RunningAggregate,
    assign_time_blocks,
    find_nearest_higher_rank,
    build_range_slices,
    sessionize,
)
from railtally.plans import versions
from railtally.sources.archive import Archive
from tests.comparing import assert_same_rows
from tests.making import parse_instant, make_df, collect_row_set

RNG = random.Random(5)
GROUPS = {
    key: [
        (n, RNG.choice([None, *range(-3, 9)]))
        for n in sorted(RNG.sample(range(-99, 300), size))
    ]
    for key, size in {"hot": 150, "sparse": 8, "single": 1, None: 5}.items()
}
SLICE_WIDTHS = [None, 1, 16, 1000]


@pytest.fixture(scope="module")
def numbers(spark):
    data = [(key, n, value) for key, group in GROUPS.items() for n, value in group]
    return make_df(spark, RNG.sample(data, len(data)), "k string, n long, v long")


def make_ordered_groups(width, output_filter=True):
    return OrderedGroups(
        ["k"], ["n"], width and F.floor(F.col("n") / width), output_filter
    )


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_previous_and_next_values(numbers, width):
    lagged_df = make_ordered_groups(width).with_previous(numbers, before=F.col("v"))
    actual_df = make_ordered_groups(width, F.col("v") > 0).with_next(
        lagged_df, after=F.col("v")
    )
    expected = set()
    for key, group in GROUPS.items():
        padded = [None, *(value for _, value in group), None]
        expected |= {
            (key, n, v, padded[i], padded[i + 2])
            for i, (n, v) in enumerate(group)
            if v and v > 0
        }
    assert collect_row_set(actual_df) == expected


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_running_aggregates(numbers, width):
    actual_df = make_ordered_groups(width, F.col("n") % 3 != 0).with_running(
        numbers,
        total=RunningAggregate(F.sum, F.col("v")),
        high=RunningAggregate(F.max, F.col("v") + F.col("n")),
        low=RunningAggregate(F.min, F.col("v") + F.col("n"), backwards=True),
    )
    expected = set()
    for key, group in GROUPS.items():
        for n, value in group:
            preceding = [(m, v) for m, v in group if m <= n and v is not None]
            following = [m + v for m, v in group if m >= n and v is not None]
            total = sum(v for _, v in preceding) if preceding else None
            high = max(map(sum, preceding), default=None)
            low = min(following, default=None)
            if n % 3:
                expected.add((key, n, value, total, high, low))
    assert collect_row_set(actual_df) == expected


def test_range_slices_preserve_order_and_balance_skewed_keys(spark):
    skewed_poll_id = F.when(F.col("id") < 10_000, -7).otherwise(
        F.col("id") * F.col("id")
    )
    df = spark.range(20_000).select(skewed_poll_id.alias("poll"), "id")
    slice_col = build_range_slices(
        df.sample(fraction=0.05, seed=1), ["poll", "id"], bits=6
    )
    slice_ids = [
        slice_id for _, slice_id in sorted(collect_row_set(df, "id", slice_col))
    ]
    assert slice_ids == sorted(slice_ids)
    assert len(set(slice_ids)) == 64
    assert max(map(slice_ids.count, set(slice_ids))) < 1_000


@pytest.fixture(scope="module")
def moments(spark):
    """Map the groups to timestamps on a 30-second grid, so gaps often equal the threshold."""
    data = [
        (key or "", parse_instant("14 08:00") + timedelta(seconds=30 * n))
        for key in GROUPS
        for n, _ in GROUPS[key]
    ]
    return data, make_df(spark, data, "k string, t timestamp")


def test_sessionize_splits_on_gaps_above_threshold(moments):
    data, df = moments
    expected = set()
    for key, group in itertools.groupby(data, lambda row: row[0]):
        times = [time for _, time in group]
        new_session_flags = (
            later - earlier > timedelta(minutes=2)
            for earlier, later in itertools.pairwise(times)
        )
        expected |= {
            (key, *pair)
            for pair in zip(times, itertools.accumulate(new_session_flags, initial=0))
        }
    assert (
        collect_row_set(sessionize(df, ["k"], "t", 2), "k", "t", "session") == expected
    )


def test_time_blocks_cover_look_back_and_look_ahead(moments):
    _, df = moments

    def with_lag_and_lead(input_df, *partition_cols):
        window = Window.partitionBy(*partition_cols).orderBy("t")
        previous_time = F.lag("t").over(window)
        next_time = F.lead("t").over(window)
        return input_df.withColumns(
            {
                "before": F.when(within_minutes(previous_time, "t", 1), previous_time),
                "after": F.when(within_minutes("t", next_time, 2), next_time),
            }
        )

    blocked_df = with_lag_and_lead(
        assign_time_blocks(df, "t", look_back=1, look_ahead=2), "k", "block"
    )
    assert_same_rows(
        blocked_df.filter(~F.col("is_copy")).drop("block", "is_copy"),
        with_lag_and_lead(df, "k"),
    )


@pytest.mark.parametrize(
    "step", [timedelta(microseconds=1), timedelta(seconds=30), timedelta(seconds=7.3)]
)
def test_find_nearest_higher_rank_matches_brute_force(spark, step):
    rng = random.Random(2)
    data = [
        (
            key,
            parse_instant("14 08:00") + step * n,
            rng.randrange(12),
            rng.choice([None, 3, 9, 10, 11]),
        )
        for key in "ab"
        for n in rng.sample(range(-150, 150), 120)
    ]
    expected = set()
    for key, time, _, threshold in data:
        candidates = [
            (abs(other_time - time), other_time)
            for other_key, other_time, rank, _ in data
            if other_key == key
            and other_time != time
            and threshold is not None
            and rank > threshold
        ]
        if candidates and min(candidates)[0] <= timedelta(minutes=3):
            expected.add((key, time, min(candidates)[1]))
    df = make_df(spark, data, "k string, t timestamp, rank long, above long")
    assert (
        collect_row_set(
            find_nearest_higher_rank(df, ["k"], "t", F.col("rank"), F.col("above"), 3)
        )
        == expected
    )


@pytest.mark.parametrize(
    "work",
    [versions.changed_versions, versions.revision_history, versions.change_counts],
)
def test_slicing_skewed_announcements_preserves_results(spark, awkward_archive, work):
    log_df = Archive(spark, awkward_archive).log()
    sliced_df = work(log_df, max_versions=3)
    unsliced_df = work(log_df)
    assert "_slice" in sliced_df._jdf.queryExecution().toString()
    non_array_cols = [
        name
        for name, data_type in unsliced_df.dtypes
        if not data_type.startswith("array")
    ]
    assert_same_rows(
        sliced_df.select(*non_array_cols), unsliced_df.select(*non_array_cols)
    )
