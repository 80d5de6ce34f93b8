"""Layout of the data lake's tables under a single root directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from railtally.config import DEFAULT, Config
from railtally.schemas import DAY
from railtally.sources.files import Location
from railtally.sources.scratch import Scratch
from railtally.sources.tables import Day, StagedOverwrite, Table

ANNOUNCEMENTS = "train_announcements"
CHILD_PREFIX = f"{ANNOUNCEMENTS}__"
STATIONS = "train_stations"

STAGED_ANNOUNCEMENTS = "stg_train_announcements"
STAGED_STATIONS = "stg_train_stations"
TRAINS = "dim_trains"
PASSAGES = "fct_train_passages"
DAILY_SUMMARY = "agg_passages_daily"
MARTS = (TRAINS, PASSAGES, DAILY_SUMMARY)


@dataclass(frozen=True)
class RawTables:
    """The merged feed: announcements, their child tables keyed by list name, and stations."""

    announcements: DataFrame
    children: Mapping[str, DataFrame]
    stations: DataFrame


@dataclass(frozen=True)
class Lake:
    """The data persisted between job runs and the configuration used to build it.

    ``raw`` holds the merged feed, ``mart`` the models and ``live`` the tables maintained by
    streams. The merge key includes the advertised time, so a row never moves to another operating
    day, and new polls affect only the partitions for the days they contain.
    """

    spark: SparkSession
    root: str
    config: Config = DEFAULT

    @classmethod
    def temporary(cls, spark: SparkSession, config: Config = DEFAULT) -> "Lake":
        """Create an empty lake in the shared checkpoint directory, deleted on application exit."""
        return cls(spark, Scratch(spark).path("lake"), config)

    def table(self, layer: str, name: str, day_column: str | None = None) -> Table:
        return Table(self.folder / layer / name, day_column)

    def staging(self, writer_name: str) -> StagedOverwrite:
        """Return a writer's staging area. Writers of different tables may run concurrently."""
        # A merge looks up a key only in its day's partition, so day boundaries must never change.
        self.pin("time_zone", self.config.time_zone)
        return StagedOverwrite(self.folder, writer_name)

    def pin(self, name: str, value: str) -> None:
        """Persist a setting that the tables depend on; raise ``ValueError`` if it has changed."""
        file = self.folder / "settings" / name
        pinned = file.read_text()
        if not pinned:
            file.write_text(value)
        elif pinned != value:
            raise ValueError(f"this lake was built with {name} {pinned}, not {value}")

    @property
    def folder(self) -> Location:
        return Location(self.spark, self.root)

    @property
    def announcements(self) -> Table:
        return self.table("raw", ANNOUNCEMENTS, DAY)

    @property
    def stations(self) -> Table:
        return self.table("raw", STATIONS)

    @property
    def current(self) -> Table:
        """The latest version of each announcement in the poll log, in the staging schema."""
        return self.table("raw", "current_announcements", DAY)

    def child(self, list_name: str) -> Table:
        return self.table("raw", CHILD_PREFIX + list_name, DAY)

    def children(self) -> dict[str, Table]:
        """Return all existing announcement child tables, keyed by list name."""
        names = (self.folder / "raw").names()
        list_names = [
            name.removeprefix(CHILD_PREFIX)
            for name in names
            if name.startswith(CHILD_PREFIX)
        ]
        return {
            name: self.child(name) for name in list_names if self.child(name).exists()
        }

    def raw(self, days: Sequence[Day] | None = None) -> RawTables:
        """Read the raw tables, optionally limiting announcements and child tables to ``days``."""
        children = {name: table.read(days) for name, table in self.children().items()}
        return RawTables(self.announcements.read(days), children, self.stations.read())

    def mart(self, name: str) -> Table:
        return self.table("mart", name, DAY)


def register_views(dataframes: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view for ``spark.sql``, without materializing it."""
    for name, df in dataframes.items():
        df.createOrReplaceTempView(name)
