"""Skew-tolerant joins.

None of them forces a broadcast. Spark broadcasts a side whose size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.operators.day_layout import TASK_COLUMN
from railtally.schemas import LIST_COLUMNS, TRAIN_DAY


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate that was just grouped by ``keys``.

    Adaptive query execution splits a skewed partition only when both join sides come directly from
    a shuffle, but an aggregate would reuse its group-by shuffle. Adding a hash of the keys to the
    join key forces a separate shuffle, so a hot key can be spread across many tasks.
    """
    key_hash = {"_digest": F.xxhash64(*keys)}
    joined = df.withColumns(key_hash).join(
        agg_df.withColumns(key_hash), ["_digest", *keys], how
    )
    return joined.drop("_digest")


def with_station_names(
    df: DataFrame, stations: DataFrame, /, **signature_cols: str
) -> DataFrame:
    """Look up station names. Each keyword maps an output column to a column of station codes.

    Example: ``with_station_names(df, stations, to_name="to_signature")``. Unknown codes yield null.
    """
    for name_col, signature_col in signature_cols.items():
        lookup = stations.select(
            F.col("location_signature").alias(signature_col),
            F.col("station_name").alias(name_col),
        )
        df = df.join(lookup, signature_col, "left")
    return df


def with_train_attributes(df: DataFrame, trains: DataFrame) -> DataFrame:
    """Overwrite each row's train type, operator and product with those of its train-day.

    Passing points report none of these, so they inherit the values reported at other stations.
    DataFrames partitioned by the same ``DayLayout`` are joined without another shuffle.
    """
    attributes = ["train_type", "operator", "product_name"]
    join_keys = (
        [*TRAIN_DAY, TASK_COLUMN] if TASK_COLUMN in trains.columns else TRAIN_DAY
    )
    return join_aggregate(
        df.drop(*attributes), trains.select(*join_keys, *attributes), join_keys
    )


def join_first_children(
    parents: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the value at index 0 of each list, or null if the child row or table is missing.

    All joins are on the parent id, so the parents are shuffled at most once.
    """
    for list_name, (field, output_col) in LIST_COLUMNS.items():
        if list_name not in children:
            parents = parents.withColumn(output_col, F.lit(None).cast("string"))
            continue
        first = children[list_name].filter(F.col("list_idx") == 0)
        lookup = first.select(
            F.col("parent_id").alias("row_id"), F.col(field).alias(output_col)
        )
        parents = parents.join(lookup, "row_id", "left")
    return parents


def find_orphan_rows(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null key is missing from the dimension.

    Unlike NOT IN, this still finds orphans when the dimension contains a null key.
    """
    return fact.filter(F.col(key).isNotNull()).join(
        dimension.select(key), key, "left_anti"
    )
