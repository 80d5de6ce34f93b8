"""Grouping, ranking and reshaping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarize(
    df: DataFrame, keys: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Aggregate the named measures by ``keys``. Null keys form a group; no keys yields one row."""
    return df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def collapse_attributes(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collapse each group to one row, taking each column's minimum for a deterministic result."""
    return summarize(df, keys, **{name: F.min(name) for name in columns})


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` in every map task before the shuffle (as a partial
    ``WindowGroupLimit``, for limits up to 1,000), so no task receives all rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    /,
    **totals: Column,
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method.

    Each percentile is the smallest value with at least that percentage of values at or below it.
    Rows are first counted per distinct value, so the window runs over a histogram rather than raw
    rows, which suits whole minutes and seconds. Null values are skipped. ``totals`` are extra
    additive aggregates, such as counts and sums, computed in the same pass.
    """
    histogram = summarize(df, [*keys, value_col], _n=F.count(value_col), **totals)
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum("_n").over(window.orderBy(value_col)),
            "_all": F.sum("_n").over(window),
        }
    )
    percentiles = {
        name: F.min(
            F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value_col))
        )
        for name, percent in percents.items()
    }
    return summarize(
        cumulative, keys, **{name: F.sum(name) for name in totals}, **percentiles
    )


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    labels: Mapping[str, str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot columns into rows. ``labels`` maps each source column to its ``label_col`` value."""
    structs = [
        F.struct(F.lit(label).alias(label_col), F.col(name).alias(value_col))
        for name, label in labels.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))
