"""Helpers for the operators that run Python on Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from railtally.sources.scratch import Scratch

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this library so executors don't need it installed."""
    _distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func`` on batches of complete groups, passing the row slice of each group.

    Unlike ``applyInArrow``, this stays fast for millions of small groups. The keys must be non-null
    integers, and the caller must ensure that group sizes are bounded.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            starts = find_run_starts(*(rows[key].to_numpy() for key in keys)).tolist()
            if len(starts) > 1:
                yield from func(
                    rows[: starts[-1]], list(map(slice, starts, starts[1:]))
                )
            pending = [rows[start:] for start in starts[-1:]]
        for rows in pending:
            yield from func(rows, [slice(0, len(rows))])

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), apply_to_groups, schema
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def chunk_by_size(
    items: Iterable[Item], target_size: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each once its size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def iter_values(column: pa.Array) -> Iterator:
    """Iterate over a column's values as Python objects, without copying them all at once."""
    return (value.as_py() for value in column)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to an Arrow list array, one list per array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


@cache
def _distribute_library(spark: SparkSession) -> None:
    # If the package was imported from an archive, the executors already have that archive.
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(file, file.relative_to(_PACKAGE_DIR.parent))
    folder = Scratch(spark).folder
    target = folder / f"{folder.path.rpartition('/')[2]}.zip"
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
