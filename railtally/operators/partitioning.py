"""Partition sizing by row count, so that more data means more tasks rather than larger ones."""

import math
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from railtally.sources.files import Location

MIN_ROWS_PER_TASK = 20_000
USUAL_TASK_ROWS = 250_000
MOST_TASK_ROWS = 1_500_000

# Default of spark.shuffle.sort.bypassMergeThreshold. Up to this many partitions, Spark writes
# shuffle output without buffering rows in memory.
_UNBUFFERED_TASKS = 200

# Approximate size of one announcement in Parquet.
_STORED_ROW_BYTES = 14
_MAX_SAMPLED_FILES = 32


def choose_task_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a task count that keeps the cores busy and lets each task sort its rows in memory."""
    parallelism = min(
        math.ceil(n_rows / MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    target_tasks = min(math.ceil(n_rows / USUAL_TASK_ROWS), _UNBUFFERED_TASKS)
    return max(1, parallelism, target_tasks, math.ceil(n_rows / MOST_TASK_ROWS))


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the number of announcements from input file sizes, without running a Spark job."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    mean_bytes = fmean(
        Location(df.sparkSession, unquote(uri)).size() for uri in sampled_files
    )
    return math.ceil(mean_bytes * len(files) / _STORED_ROW_BYTES)
