"""Column expressions for text and the arrays derived from it."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start int, stop int>>"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(column).cast("binary")


def document_key() -> Column:
    """Build a join key that identifies a document even if its ID is null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that doesn't collide with the DataFrame's columns."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def constant_array(values: Sequence[float], element_type: str) -> Column:
    """Build a large array literal in one JVM call, whereas ``lit`` makes one call per value."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression used inside a higher-order function for every array element.
    Moving the value to its own column doesn't prevent that, because Spark collapses projections.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def map_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements; empty for a shorter array.

    Elements are indexed individually, which is several times faster than slicing the array.
    """

    def map_windows(arr: Column) -> Column:
        def combine_window(start: Column) -> Column:
            return combine(arr[start], *(arr[start + i] for i in range(1, width)))

        return F.transform(index_range(F.size(arr) - width + 1), combine_window)

    return evaluate_once(values, map_windows)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan (running sum, max, etc.) in log2(n) passes of doubling stride."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return evaluate_once(
        values,
        lambda arr: F.aggregate(
            index_range(F.length(F.bin(F.size(arr)))), arr, scan_step
        ),
    )


def span(start: Column, stop: Column) -> Column:
    """Build a struct for the half-open interval ``[start, stop)``."""
    return F.struct(start.alias("start"), stop.alias("stop"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans."""

    def merge_sorted(bounds: Column) -> Column:
        starts, stops = bounds["start"], bounds["stop"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: F.coalesce(F.get(starts, i + 1) > stop, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_stops, span)

    # Sorting starts and stops independently preserves coverage and removes any nesting.
    bounds = evaluate_once(
        spans, lambda arr: span(F.sort_array(arr["start"]), F.sort_array(arr["stop"]))
    )
    return evaluate_once(bounds, merge_sorted)


def total_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["stop"] - x["start"]
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint spans within ``[0, length)``."""
    starts = F.concat(F.array(F.lit(0)), spans["stop"])
    return F.zip_with(starts, F.concat(spans["start"], F.array(length)), span)
