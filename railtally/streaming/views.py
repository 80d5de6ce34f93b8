"""The base class for live views and the micro-batch context passed to them."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame

from railtally.operators.merge import newest
from railtally.schemas import DAY, PASSAGE_KEY, TRAIN_DAY, VERSION_COLUMNS
from railtally.sources.lake import Lake
from railtally.sources.scratch import Scratch
from railtally.sources.tables import Day, collect_distinct_days
from railtally.streaming.journal import Journal, RowFilter

# Columns a view must include in ``reads`` to query the current announcements.
MERGE_COLUMNS = (*PASSAGE_KEY, *VERSION_COLUMNS, DAY)


@dataclass
class PollBatch:
    """A micro-batch of polls, written to the lake once, when a view first needs it.

    Attributes:
        lake: The lake that the stream writes to.
        number: The batch number, which stays the same when the batch is retried after a restart.
        versions: The batch's rows in the staging schema, before deduplication.
        scratch: A temporary directory scoped to the batch.
    """

    lake: Lake
    number: int
    versions: DataFrame
    scratch: Scratch

    @cached_property
    def train_days(self) -> DataFrame:
        """The batch's distinct train-days, materialized to give Spark an accurate size estimate."""
        return self.scratch.keep(self.versions.select(*TRAIN_DAY).distinct())

    @cached_property
    def days(self) -> list[Day]:
        """The batch's distinct operating days."""
        # Each use of ``versions`` rescans the batch's files, so prefer ``train_days`` if cached.
        return collect_distinct_days(vars(self).get("train_days", self.versions))

    def current(
        self, row_filter: RowFilter, days: Sequence[Day] | None = None
    ) -> DataFrame:
        """Return the latest matching versions after this batch. ``days`` defaults to its days."""
        return self._announcements.read(self.days if days is None else days, row_filter)

    def previous(self, row_filter: RowFilter) -> DataFrame:
        """Return the latest matching versions for the batch's days, as of before this batch."""
        return self._announcements.read(self.days, row_filter, before=self.number)

    @cached_property
    def _announcements(self) -> Journal:
        # The key determines the day, but including both avoids reshuffling rows partitioned by day.
        journal = Journal(
            self.lake,
            "current_announcements",
            (DAY, *PASSAGE_KEY),
            DAY,
            VERSION_COLUMNS,
        )
        journal.open_like(self.versions)
        journal.append(newest(self.versions, PASSAGE_KEY), self.number, self.days)
        return journal


@dataclass
class LiveView(ABC):
    """An incremental materialized view that tolerates out-of-order and duplicate polls."""

    # Name of the output table under ``live``.
    name: ClassVar[str]

    # Staging and timing columns that the view requires. The stream prunes all other columns.
    reads: ClassVar[tuple[str, ...]]

    lake: Lake

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's current contents."""

    @abstractmethod
    def update(self, batch: PollBatch) -> None:
        """Apply a batch to the view's table. Implementations must be idempotent."""
