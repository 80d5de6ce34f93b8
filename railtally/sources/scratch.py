"""Materialize intermediate results so they are computed once and tolerate executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from railtally.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_checkpoint_dir()


@cache
def _local_checkpoint_dir() -> str:
    return "file:" + tempfile.mkdtemp(prefix="railtally-")


class Scratch:
    """A uniquely named temporary directory under the shared checkpoint directory.

    It is deleted at the end of a ``with`` block. Otherwise it lasts until the application exits,
    so it can back DataFrames that are evaluated later.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.folder = (
            Location(spark, get_checkpoint_dir(spark)) / f"railtally-{uuid.uuid4().hex}"
        )
        self._numbers = itertools.count()
        self._system, self._path = self.folder.resolve()
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def path(self, name: str) -> str:
        return (self.folder / name).path

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame to Parquet and read it back, truncating its lineage."""
        path = self.path(f"step-{next(self._numbers)}")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to disk for the duration of a ``with`` block.

    Use this for rows too large for ``Scratch.keep``, whose files are read thousands of rows at a
    time. Like shuffle data, the blocks are stored on executor disks and recomputed if lost.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()
