"""Skew-tolerant window operations for groups that may be too large for one task.

A window function sends a whole group to one task, and a single station or train number can account
for a third of a table. These operators return the same results as a plain window, but split each
group into ranges of its sort order so that it is processed by many tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railtally.functions.times import MINUTE_MICROS, time_slot, within_minutes
from railtally.operators.joins import join_aggregate
from railtally.operators.summaries import summarize

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)

_SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``F.sum``, ``F.min`` or ``F.max`` of a value, including the current row.

    It starts at the group's first row, or at its last if ``backwards``. Nulls are skipped.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    backwards: bool = False


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    ``slice_by`` is a non-null expression that is non-decreasing in the sort order, such as the hour
    of the ordering timestamp. Each operator first runs within slices. The first row of each slice
    (its head) is then shuffled together with the group's other heads to pass values across slice
    boundaries. A task therefore holds one slice, or one row per slice, but never the whole group.

    Without ``slice_by``, plain windows are used, which suits groups known to be small.

    ``wanted`` optionally filters the output. Non-matching rows still contribute to the window
    results and are dropped as early as possible.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column | None = None
    wanted: Column | bool = True

    def with_previous(self, df: DataFrame, /, **values: Column) -> DataFrame:
        """Add the named values from the previous row (lag), or null for a group's first row."""
        return self._with_neighbour(df, values, backwards=False)

    def with_next(self, df: DataFrame, /, **values: Column) -> DataFrame:
        """Add the named values from the next row (lead), or null for a group's last row."""
        return self._with_neighbour(df, values, backwards=True)

    def with_running(self, df: DataFrame, /, **specs: RunningAggregate) -> DataFrame:
        """Add the named running aggregates."""

        def build_running_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
            return {
                name: spec.aggregate(spec.value).over(
                    self._window(partition_cols, spec.backwards).rowsBetween(
                        *_CUMULATIVE_FRAME
                    )
                )
                for name, spec in specs.items()
            }

        if self.slice_by is None:
            return self._finish(df.withColumns(build_running_columns(self.keys)))

        # A carry column first holds its own slice's aggregate, then that of all preceding slices.
        carries = {f"_carry_{name}": spec for name, spec in specs.items()}
        slice_window = self._window(["_slice", *self.keys])
        full_slice = slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        sliced = df.withColumn("_slice", self.slice_by).withColumns(
            {"_head": F.row_number().over(slice_window) == 1}
            | {
                carry: spec.aggregate(spec.value).over(full_slice)
                for carry, spec in carries.items()
            }
            | build_running_columns(["_slice", *self.keys])
        )
        with_carries = self._heads_apart(sliced).withColumns(
            {
                carry: spec.aggregate(carry).over(
                    self._heads(spec.backwards).rowsBetween(*_PRECEDING_FRAME)
                )
                for carry, spec in carries.items()
            }
        )
        totals = {
            name: _merge_partial_aggregates(
                specs[name].aggregate, F.first(carry).over(full_slice), F.col(name)
            )
            for name, carry in zip(specs, carries)
        }
        return self._finish(with_carries.withColumns(totals).drop(*carries))

    def _with_neighbour(
        self, df: DataFrame, values: dict[str, Column], backwards: bool
    ) -> DataFrame:
        if self.slice_by is None:
            shift = F.lead if backwards else F.lag
            group_window = self._window(self.keys)
            shifted = {
                name: shift(value).over(group_window) for name, value in values.items()
            }
            return self._finish(df.withColumns(shifted))

        # A head has no preceding row in its slice, so it temporarily stores the slice's last value
        # for the next head to read.
        slice_window = self._window(["_slice", *self.keys], backwards)
        full_slice = slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        is_head = F.row_number().over(slice_window) == 1
        sliced = df.withColumn("_slice", self.slice_by).withColumns(
            {"_head": is_head}
            | {
                name: F.when(is_head, F.last(value).over(full_slice)).otherwise(
                    F.lag(value).over(slice_window)
                )
                for name, value in values.items()
            }
        )
        heads_window = self._heads(backwards)
        merged_cols = {
            name: F.when(F.col("_head"), F.lag(name).over(heads_window)).otherwise(
                F.col(name)
            )
            for name in values
        }
        return self._finish(self._heads_apart(sliced).withColumns(merged_cols))

    def _window(
        self, partition_cols: Sequence[str], backwards: bool = False
    ) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, self.order))

    def _heads(self, backwards: bool) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self.keys, "_apart").orderBy(direction("_slice"))

    def _heads_apart(self, df: DataFrame) -> DataFrame:
        """Add a partition key that co-locates a group's heads; other rows stay in their slice."""
        required_rows = df.filter(F.col("_head") | self.wanted)
        return required_rows.withColumn(
            "_apart", F.when(~F.col("_head"), F.col("_slice"))
        )

    def _finish(self, df: DataFrame) -> DataFrame:
        return df.filter(F.lit(self.wanted)).drop("_slice", "_head", "_apart")


def _merge_partial_aggregates(
    agg_func: Callable[[Column], Column], a: Column, b: Column
) -> Column:
    """Merge two partial aggregates, either of which may be null."""
    if agg_func is F.sum:
        return F.coalesce(a + b, a, b)
    return {F.min: F.least, F.max: F.greatest}[agg_func](a, b)


def build_range_slices(
    sample: DataFrame, order_by: Sequence[str], bits: int = 11
) -> Column:
    """Build a ``slice_by`` for integer sort keys that, unlike time, have no natural bucket size.

    Sample quantiles define the boundaries of up to ``2**bits`` slices. A row's slice is the number
    of boundaries at or below its sort key, found by binary search. Slices are therefore similar in
    size even when the values are unevenly distributed.
    """
    randomized = sample.select(*order_by).distinct().orderBy(F.xxhash64(*order_by))
    sampled = sorted(randomized.take(_SAMPLES_PER_SLICE * 2**bits))
    if not sampled:
        return F.lit(0)
    quantiles = sorted(
        {sampled[len(sampled) * n // 2**bits] for n in range(1, 2**bits)}
    )
    literals = (
        f"array({', '.join(f'{value}L' for value in row)})" for row in quantiles
    )
    bounds = F.expr(f"array({', '.join(literals)})")
    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(bits))]),
        F.lit(0),
        lambda n, step: F.when(
            F.get(bounds, n + step - 1) <= F.array(*order_by), n + step
        ).otherwise(n),
    )


def assign_time_blocks(
    df: DataFrame, time_col: str, *, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign rows to overlapping time blocks for a window that looks a few minutes back or ahead.

    Adds ``block`` and ``is_copy``. Rows near a boundary are replicated into the adjacent block that
    may need them. Add ``block`` to the window's partition keys, then drop the copies. For short
    ranges this is cheaper than ``OrderedGroups``: a single shuffle of 1.5x the rows.
    """
    block_minutes = max(1, 2 * (look_back + look_ahead))
    minute = time_slot(time_col)
    blocks = F.sequence(
        F.floor((minute - look_ahead) / block_minutes),
        F.floor((minute + look_back) / block_minutes),
    )
    return df.withColumn("block", F.explode(blocks)).withColumn(
        "is_copy", F.col("block") != F.floor(minute / block_minutes)
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_minutes: int
) -> DataFrame:
    """Add ``session``, a per-group counter that increments after each gap over ``gap_minutes``.

    A time slot of width ``gap_minutes`` cannot contain such a gap, so sessions are computed on one
    row per slot and joined back to the input.
    """
    slotted = df.withColumn("_slot", time_slot(time_col, gap_minutes))
    slot_bounds = summarize(
        slotted, [*keys, "_slot"], _first=F.min(time_col), _last=F.max(time_col)
    )
    slot_window = Window.partitionBy(*keys).orderBy("_slot")
    is_new_session = ~within_minutes(
        F.lag("_last").over(slot_window), "_first", gap_minutes
    )
    slot_sessions = slot_bounds.withColumn("_pause", is_new_session).select(
        *keys, "_slot", F.count_if("_pause").over(slot_window).alias("session")
    )
    return join_aggregate(slotted, slot_sessions, [*keys, "_slot"], "inner").drop(
        "_slot"
    )


def find_nearest_higher_rank(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    rank: Column,
    above: Column,
    minutes: int,
) -> DataFrame:
    """For each row, find the ``nearest`` time in its group whose rank exceeds the row's ``above``.

    Timestamps must be unique within a group. Matches are at most ``minutes`` away, and ties go to
    the earlier one. Returns the keys, timestamp and ``nearest`` for rows with a match. No match is
    sought for rows where ``above`` is null.

    Avoids a self-join by recursively bisecting time: any two rows fall in opposite halves of
    exactly one interval. Scanning an interval by descending rank, a running min and max give each
    row the nearest higher-ranked row in the other half. A row only participates in intervals longer
    than the gap to its closest neighbor, so the cost is O(n log n) at worst and usually far less.
    """
    micros = F.unix_micros(time_col)
    max_distance = minutes * MINUTE_MICROS
    block_window = Window.partitionBy("block", *keys).orderBy(time_col)
    gap = F.least(
        micros - F.lag(micros).over(block_window),
        F.lead(micros).over(block_window) - micros,
    )
    candidates = (
        assign_time_blocks(df, time_col, look_back=minutes, look_ahead=minutes)
        .withColumns(
            {
                "_gap": gap,
                "_offset": micros
                - F.first(micros).over(block_window.rowsBetween(*_CUMULATIVE_FRAME)),
            }
        )
        .filter(F.col("_gap") <= max_distance)
    )

    # A block spans 6 * max_distance including its replicated rows. Bit b of an offset selects
    # the half of the interval at level b.
    bits = F.sequence(
        F.length(F.bin("_gap")) - 1, F.lit((6 * max_distance).bit_length() - 1)
    )
    rank_by_role = F.create_map(
        F.lit(False), rank, F.lit(True), F.when(~F.col("is_copy"), above)
    )
    entries = (
        candidates.withColumn("_bit", F.explode(bits))
        .select("*", F.explode(rank_by_role).alias("_asks", "_rank"))
        .dropna(subset="_rank")
    )
    interval_id = F.expr("shiftright(_offset, _bit + 1)")
    rank_window = (
        Window.partitionBy("block", *keys, "_bit", interval_id)
        .orderBy(F.desc("_rank"), F.desc("_asks"))
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    in_upper_half = F.getbit("_offset", "_bit") == 1
    candidate_time = F.when(~F.col("_asks"), F.col(time_col))
    nearest = F.when(
        in_upper_half, F.max(F.when(~in_upper_half, candidate_time)).over(rank_window)
    ).otherwise(F.min(F.when(in_upper_half, candidate_time)).over(rank_window))
    distance = F.abs(F.unix_micros("nearest") - micros)
    matches = entries.withColumn("nearest", nearest).filter(
        F.col("_asks") & (distance <= max_distance)
    )
    return summarize(
        matches,
        [*keys, time_col],
        nearest=F.min_by("nearest", F.struct(distance, "nearest")),
    )
