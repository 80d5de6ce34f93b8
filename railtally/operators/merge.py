"""Deduplication and upserts by key. The latest version of a record replaces the entire row."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from railtally.functions.naming import NESTING_SEPARATOR
from railtally.functions.times import parse_instant
from railtally.operators import partitioning
from railtally.operators.day_layout import TASK_COLUMN, DayLayout
from railtally.operators.summaries import top_n_per_group
from railtally.schemas import DAY, ROOT_ID, VERSION_COLUMNS

# Clustering hash shared by a train's consecutive rows. Sorting by it greatly improves compression.
_RUN = "_run"
_RUN_SECONDS = 12 * 3600


def union_evolving(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def newest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Null versions count as oldest.

    Each map task keeps one row per key before the shuffle, regardless of the number of versions.
    """
    # Spark sorts on a prefix of the first column and compares whole rows only on ties. Keys end
    # with their most selective column, so reversing them makes the sort about twice as fast.
    latest_first = [F.desc_nulls_last(name) for name in order_by]
    return top_n_per_group(df, key[::-1], latest_first, 1, "_age").drop("_age")


def deduplicate_log(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stored log of any size, keeping the latest row per key.

    The key must start with the train and end with a timestamp. Keys have few versions, so map-side
    deduplication saves little while forcing each task to sort its entire input. A large log is
    therefore repartitioned first, based on its estimated row count.
    """
    n_rows = partitioning.estimate_row_count(log)
    if n_rows <= partitioning.MOST_TASK_ROWS:
        return newest(log, key)
    run_hash = F.xxhash64(key[0], F.floor(F.unix_seconds(key[-1]) / _RUN_SECONDS))
    n_tasks = partitioning.choose_task_count(log.sparkSession, n_rows)
    return newest(
        log.withColumn(_RUN, run_hash).repartition(n_tasks, _RUN), [*key, _RUN]
    ).drop(_RUN)


def newest_by_day(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Apply ``newest`` and partition by day in one shuffle, so the write needs no extra shuffle.

    The key must start with the train and determine the operating day, which must already be a
    column of ``df``.
    """
    partitioned = (
        DayLayout.of(df).deal(df, key[0]).withColumn(_RUN, F.xxhash64(key[0], DAY))
    )
    return newest(partitioned, [TASK_COLUMN, *key, _RUN], order_by).drop(
        TASK_COLUMN, _RUN
    )


def upsert(
    current: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = VERSION_COLUMNS,
    by_day: bool = False,
) -> DataFrame:
    """Upsert a batch into a table. A newer row fully replaces the old one, nulls included.

    Conflicts are resolved by version rather than arrival order, so the merge is idempotent and
    safe for late batches. With ``by_day``, the result is partitioned as in ``newest_by_day``.
    """
    return (newest_by_day if by_day else newest)(
        union_evolving(current, batch), key, order_by
    )


def upsert_children(
    current: DataFrame, batch: DataFrame, replaced_parents: DataFrame
) -> DataFrame:
    """Replace the child rows, at any depth, of each ``parent_id`` in ``replaced_parents``.

    The parents are passed separately because a list that became empty has no rows in the batch.
    """
    root_id = F.col(ROOT_ID if ROOT_ID in current.columns else "parent_id")
    stale_ids = replaced_parents.select(F.col("parent_id").alias("replaced id"))
    return union_evolving(
        current.join(stale_ids, root_id == F.col("replaced id"), "left_anti"), batch
    )


def conform_to_schema(batch: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast a batch's columns to the table's existing types without data loss.

    A column keeps the type it was first stored with, so schema drift never forces a rewrite of old
    files. Incompatible values go to a fallback column named for their type, e.g. ``zone__string``.
    """
    updates = {}
    for field in batch.schema:
        if field.name not in target_schema.names:
            continue
        source_type = field.dataType
        target_type = target_schema[field.name].dataType
        if source_type.simpleString() != target_type.simpleString():
            value = F.col(field.name)
            updates[field.name] = _cast_lossless(value, source_type, target_type)
            fallback_col = field.name + NESTING_SEPARATOR + source_type.typeName()
            fallback_value = (
                F.to_json(value) if source_type.typeName() == "array" else value
            )
            updates[fallback_col] = F.when(updates[field.name].isNull(), fallback_value)
    return batch.withColumns(updates)


def _cast_lossless(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Cast ``value`` to ``to_type``, returning null if the cast would be lossy."""
    type_names = (from_type.typeName(), to_type.typeName())
    if type_names == ("string", "timestamp"):
        return parse_instant(value)
    if set(type_names) <= {"string", "long", "double"} or set(type_names) == {
        "string",
        "boolean",
    }:
        return F.when(
            value.try_cast(to_type).try_cast(from_type) == value,
            value.try_cast(to_type),
        )
    return F.lit(None).cast(to_type)
