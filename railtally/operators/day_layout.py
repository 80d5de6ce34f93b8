"""Share one shuffle between processing by train and day and the date-partitioned write."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.operators.partitioning import choose_task_count
from railtally.schemas import DAY

TASK_COLUMN = "_task"


@dataclass(frozen=True)
class DayLayout:
    """Range partitioning by day, weighted by row count to give evenly sized partitions.

    A train's hash determines its offset within the day's range. Each partition therefore holds
    complete (train, day) groups from only a few days, and a write produces about one file per task
    plus one per day. Joins and windows whose keys include ``TASK_COLUMN`` need no further shuffle.
    """

    days: DataFrame
    n_rows: int
    n_tasks: int

    @classmethod
    def of(cls, df: DataFrame) -> "DayLayout":
        """Build a layout from daily row counts. Only one row per day is collected to the driver."""
        spark, day_ranges, n_rows = df.sparkSession, [], 0
        counts = df.groupBy(F.unix_date(DAY)).count().collect()
        for day, count in sorted(counts, key=lambda row: row[0] or 0):
            day_ranges.append({"_day": day, "_start": n_rows, "_length": count})
            n_rows += count
        ranges_array = F.from_json(
            F.lit(json.dumps(day_ranges)),
            "array<struct<_day int, _start long, _length long>>",
        )
        ranges_df = spark.range(1, numPartitions=1).select(F.inline(ranges_array))
        return cls(ranges_df, n_rows, choose_task_count(spark, n_rows))

    def deal(self, df: DataFrame, train_col: str = "train_ident") -> DataFrame:
        """Repartition rows by train and day, adding the partition id as ``TASK_COLUMN``."""
        joined_df = df.join(
            F.broadcast(self.days), F.unix_date(DAY).eqNullSafe(F.col("_day")), "left"
        )
        offset = F.zeroifnull(
            F.col("_start") + F.pmod(F.xxhash64(train_col), F.col("_length"))
        )
        partition_id = F.floor(offset / max(self.n_rows, 1) * self.n_tasks).cast("int")
        assigned_df = joined_df.withColumn(TASK_COLUMN, partition_id).drop(
            *self.days.columns
        )
        return assigned_df.repartitionById(self.n_tasks, TASK_COLUMN)
