"""Helpers for running a job as a series of checkpointed steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.sources.scratch import Scratch

BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CheckpointTables(Scratch):
    """Temporary tables in the shared checkpoint directory, for jobs that shuffle a whole corpus.

    Once a step is materialized, its shuffle files are never read again, even after executor loss.
    Eager shuffle cleanup is therefore enabled, unless the session configures it explicitly, so a
    job only needs enough disk space for its largest step.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
            return super().keep(df)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return super().keep(df)
        finally:
            conf.unset(_SHUFFLE_CLEANUP_SETTING)


def broadcast_if_small(side: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint to one side of a join if its measured size is within the threshold.

    A larger side is shuffled. It should then be a materialized table, so that adaptive query
    execution can split skewed partitions on the other side.
    """
    return F.broadcast(side) if n_bytes <= BROADCAST_BYTES else side


def disable_broadcast(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the corpus is never broadcast.

    A test run on a small corpus then uses the production plan, so its costs extrapolate reliably.
    """
    return side.hint("merge")
