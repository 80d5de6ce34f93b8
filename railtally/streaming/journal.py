"""A merge-on-read table that implements streaming upserts as appends."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.operators.merge import newest
from railtally.sources.lake import Lake
from railtally.sources.tables import Day, Table

BATCH_COLUMN = "batch_number"

# Every Nth batch compacts the day partitions it writes to, since those are the most active.
BATCHES_PER_COMPACTION = 32

RowFilter = Callable[[DataFrame], DataFrame]


def matching_keys(keys: DataFrame) -> RowFilter:
    """Return a filter that semi-joins its input to ``keys`` on all columns of ``keys``."""
    return lambda rows: rows.join(keys, keys.columns, "left_semi").select(*rows.columns)


@dataclass(frozen=True)
class Journal:
    """The table ``live/<name>``, deduplicated on read to the latest row per key by ``order``.

    Each row is tagged with the number of the batch that wrote it. A batch retried after a restart
    can therefore read the table's prior state and append the same rows again.
    """

    lake: Lake
    name: str
    key: Sequence[str]
    day_column: str | None
    order: Sequence[str] = (BATCH_COLUMN,)

    @property
    def table(self) -> Table:
        return self.lake.table("live", self.name, self.day_column)

    def open_like(self, df: DataFrame) -> "Journal":
        """Finish any interrupted compaction and create the table from ``df``'s schema if needed."""
        self.lake.staging(self.name).finish()
        self.table.create_like(_with_batch_number(df, 0))
        return self

    def read(
        self,
        days: Sequence[Day] | None = None,
        select: RowFilter = lambda rows: rows,
        before: int | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to batches earlier than ``before``.

        ``days`` and ``select`` are applied before deduplication, so they must keep either all or
        none of a key's rows.
        """
        rows = self.table.read(days)
        snapshot = rows if before is None else rows.filter(F.col(BATCH_COLUMN) < before)
        return newest(select(snapshot), self.key, self.order).drop(BATCH_COLUMN)

    def append(
        self, rows: DataFrame, batch_number: int, days: Sequence[Day] = ()
    ) -> None:
        """Append a batch's rows and periodically compact their partitions, given by ``days``."""
        table = self.table
        table.append(_with_batch_number(rows, batch_number))
        if (batch_number + 1) % BATCHES_PER_COMPACTION:
            return
        if self.day_column is None:
            table.replace(self._compacted(table.read(), batch_number))
        else:
            compacted = self._compacted(table.read(days), batch_number)
            self.lake.staging(self.name).rewrite({table: compacted}, days)

    def _compacted(self, rows: DataFrame, batch_number: int) -> DataFrame:
        """Deduplicate earlier batches only, since the current batch may still be retried."""
        is_earlier = F.col(BATCH_COLUMN) < batch_number
        return newest(rows.filter(is_earlier), self.key, self.order).union(
            rows.filter(~is_earlier)
        )


def _with_batch_number(rows: DataFrame, batch_number: int) -> DataFrame:
    return rows.withColumn(BATCH_COLUMN, F.lit(batch_number).cast("long"))
