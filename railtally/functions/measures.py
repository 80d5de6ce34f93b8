"""Aggregates over passages, shared by the marts, the reports and the analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.config import DEFAULT
from railtally.functions.labels import is_on_time


def n_trains() -> Column:
    """Return the exact count of distinct train numbers."""
    return F.count_distinct("train_ident")


def n_trains_where(condition: Column) -> Column:
    """Return the exact count of distinct train numbers with a passage matching the condition."""
    return F.count_distinct(F.when(condition, F.col("train_ident")))


def n_passages() -> Column:
    """Count passages. A stop counts as two: one arrival and one departure."""
    return F.count("*")


def n_measured() -> Column:
    """Count passages with a non-null delay."""
    return F.count("delay_minutes")


def n_on_time(threshold: int = DEFAULT.on_time_minutes) -> Column:
    """Count passages with a delay at or below the threshold."""
    return F.count_if(F.col("delay_minutes") <= threshold)


def mean_delay() -> Column:
    """Return the mean signed delay of the measured passages."""
    return F.avg("delay_minutes")


def on_time_share(threshold: int = DEFAULT.on_time_minutes) -> Column:
    """Return the fraction of measured passages that are on time, from 0 to 1."""
    return F.avg(is_on_time(F.col("delay_minutes"), threshold))


def max_delay() -> Column:
    """Return the maximum delay."""
    return F.max("delay_minutes")


def partial_aggregates(threshold: int = DEFAULT.on_time_minutes) -> dict[str, Column]:
    """Return partial aggregates that can be merged across groups, unlike means and ratios."""
    return {
        "n_passages": n_passages(),
        "n_cancelled_passages": F.count_if("canceled"),
        "n_measured": n_measured(),
        "n_on_time": n_on_time(threshold),
        "total_delay": F.sum("delay_minutes"),
        "worst_delay": max_delay(),
    }


def merge_partial_aggregates() -> dict[str, Column]:
    """Merge ``partial_aggregates`` rows into final measures, weighting every passage equally."""
    return {
        "n_passages": F.sum("n_passages"),
        "n_cancelled_passages": F.sum("n_cancelled_passages"),
        "n_measured": F.sum("n_measured"),
        "mean_delay": F.try_divide(F.sum("total_delay"), F.sum("n_measured")),
        "on_time_share": F.try_divide(F.sum("n_on_time"), F.sum("n_measured")),
        "worst_delay": F.max("worst_delay"),
    }
