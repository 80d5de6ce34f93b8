"""Split a corpus into shards, minimizing the size of the largest shard.

Documents with identical text form a group, which is never split across shards. Groups are sorted
by text hash, and the sorted sequence is partitioned into contiguous shards. A binary search finds
the minimum shard capacity for which greedy packing fits all groups.

The per-group data stays in Spark. The driver collects the total size of each block of groups, and
individual groups only for blocks that contain a shard boundary: about sqrt(groups * shards) values.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm.columns import (
    constant_array,
    evaluate_once,
    unique_column_name,
    text_or_empty,
)
from railtally.llm.steps import CheckpointTables
from railtally.operators.summaries import summarize

# Maps a byte offset to the nearest group boundaries at or before it, and at or after it.
BoundaryLookup = Callable[[int], tuple[int, int]]

_MIN_GROUPS_PER_BLOCK = 256
_ROWS_PER_SLICE = 1 << 20
_MIN_SLICES = 64


def assign_shards(docs: DataFrame, n_shards: int, row_overhead: int = 16) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard``, and zero-based ``slot`` in that shard.

    The size is the text's length in UTF-8 bytes plus ``row_overhead``. Slots are contiguous and
    follow a deterministic pseudo-random order, which spreads duplicates out within their shard.

    Null text is treated as empty. Every row gets a slot, including duplicates and rows with a null
    id; rows with the same id and text get adjacent slots in arbitrary order. Shards are empty only
    if there are too few groups to fill them, and empty input gives empty output. Other columns are
    preserved, but the three new columns overwrite any with the same name.
    """
    if n_shards < 1 or row_overhead < 1:
        raise ValueError("n_shards and row_overhead must be at least 1")
    size = F.octet_length(text_or_empty()).cast("long") + row_overhead
    text_hash = F.xxhash64(text_or_empty())
    with CheckpointTables(docs.sparkSession) as checkpoints:
        groups = checkpoints.keep(
            summarize(
                docs, [text_hash.alias("group")], size=F.sum(size), n_rows=F.count("*")
            )
        )
        n_groups, n_rows = groups.agg(F.count("*"), F.sum("n_rows")).first()
        groups_per_block = max(_MIN_GROUPS_PER_BLOCK, math.isqrt(n_groups // n_shards))
        boundaries = _GroupOffsetIndex(
            groups, n_groups // groups_per_block
        ).first_groups(n_shards)
    sharded_df = docs.withColumns(
        {"size": size, "shard": _bisect_right(boundaries, text_hash)}
    )
    n_slices = max(_MIN_SLICES, (n_rows or 0) // _ROWS_PER_SLICE)
    return _with_slots(sharded_df, F.xxhash64("doc_id", text_hash), n_slices)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded_df.sort("shard", "slot").write.partitionBy("shard").parquet(folder)


def find_min_capacity(lookup: BoundaryLookup, total_size: int, n_shards: int) -> int:
    """Return the minimum capacity at which greedy packing fits all groups into ``n_shards``."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset, _ = lookup(min(offset + capacity, total_size))
        return offset == total_size

    return bisect_left(
        range(total_size + 1), True, lo=total_size // n_shards, key=is_feasible
    )


def find_shard_boundaries(
    lookup: BoundaryLookup, total_size: int, n_shards: int, capacity: int
) -> list[int]:
    """Return the start offset of each shard after the first, given a feasible capacity.

    Where the capacity allows, each shard takes an equal share of the remaining data. Otherwise one
    very large group would let the first shards take all the data and leave the last ones empty.
    """
    min_starts = [total_size]
    for _ in range(n_shards - 1):
        min_starts.append(lookup(max(min_starts[-1] - capacity, 0))[1])
    boundaries, offset = [], 0
    for shards_left in range(n_shards, 1, -1):
        target = offset - (offset - total_size) // shards_left
        lower, upper = lookup(target)
        nearest = (
            lower if offset < lower and target - lower <= upper - target else upper
        )
        if nearest - offset > capacity:
            nearest, _ = lookup(offset + capacity)
        offset = max(nearest, min_starts[shards_left - 1])
        boundaries.append(offset)
    return boundaries


class _GroupOffsetIndex:
    """Index of the groups' starting byte offsets, loaded lazily from Spark by block."""

    def __init__(self, groups: DataFrame, n_blocks: int) -> None:
        shift = _hash_shift_bits(n_blocks)
        self._groups = groups.withColumn("block", F.shiftright("group", shift))
        blocks = sorted(self._groups.groupBy("block").agg(F.sum("size")).collect())
        self._positions = [0, *accumulate(size for _, size in blocks)]
        self._unread = {
            offset: block for offset, (block, _) in zip(self._positions, blocks)
        }
        self._group_at = {
            offset: block << shift for offset, block in self._unread.items()
        }
        self._guessed: set[int] = set()

    def first_groups(self, n_shards: int) -> list[int]:
        """Return the starting hash of each shard after the first, omitting empty trailing shards.

        The search assumes that an unloaded block can be split at any offset, so the capacity it
        finds is a lower bound. Once no boundary relies on that assumption, the capacity is also
        feasible, and therefore optimal.
        """
        total_size = self._positions[-1]
        while True:
            capacity = find_min_capacity(self._around, total_size, n_shards)
            self._guessed.clear()
            boundaries = find_shard_boundaries(
                self._around, total_size, n_shards, capacity
            )
            if not self._guessed:
                return [
                    self._group_at[offset]
                    for offset in boundaries
                    if offset < total_size
                ]
            self._read_guessed_blocks()

    def _around(self, offset: int) -> tuple[int, int]:
        index = bisect_right(self._positions, offset) - 1
        lower = self._positions[index]
        if lower == offset:
            return offset, offset
        if lower in self._unread:
            self._guessed.add(lower)
            return offset, offset
        return lower, self._positions[index + 1]

    def _read_guessed_blocks(self) -> None:
        offsets = {self._unread.pop(offset): offset for offset in self._guessed}
        groups = self._groups.filter(F.col("block").isin(*offsets)).select(
            "group", "block", "size"
        )
        for group, block, size in sorted(groups.collect()):
            self._group_at[offsets[block]] = group
            offsets[block] += size
        self._positions = [*sorted(self._group_at), self._positions[-1]]


def _hash_shift_bits(n_buckets: int) -> int:
    """Return the right shift that maps a 64-bit hash to at least ``n_buckets`` buckets."""
    return 64 - max((n_buckets - 1).bit_length(), 1)


def _bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are at most ``value``, using binary search."""
    sorted_array = constant_array(sorted_values, "long")
    strides = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            can_advance = F.get(sorted_array, count + stride - 1) <= target
            return F.when(can_advance, count + stride).otherwise(count)

        return F.aggregate(constant_array(strides, "int"), F.lit(0), advance)

    return evaluate_once(value, search)


def _with_slots(df: DataFrame, sort_hash: Column, n_slices: int) -> DataFrame:
    """Number each shard's rows in hash order, with one window partition per hash range slice."""
    rank_col, slice_col, offset_col = (
        unique_column_name(df, name) for name in ("rank", "part", "first_slot")
    )
    sliced_df = df.withColumn(rank_col, sort_hash).withColumn(
        slice_col,
        F.struct(
            "shard", F.shiftright(rank_col, _hash_shift_bits(n_slices)).alias("slice")
        ),
    )
    shard_window = Window.partitionBy(f"{slice_col}.shard").orderBy(
        f"{slice_col}.slice"
    )
    offsets_df = summarize(sliced_df, [slice_col], n_rows=F.count("*")).select(
        slice_col,
        (F.sum("n_rows").over(shard_window) - F.col("n_rows")).alias(offset_col),
    )
    row_index = (
        F.row_number().over(Window.partitionBy(slice_col).orderBy(rank_col, "doc_id"))
        - 1
    )
    result = sliced_df.join(offsets_df, slice_col, "left").withColumn(
        "slot", F.col(offset_col) + row_index
    )
    return result.drop(rank_col, slice_col, offset_col)
