"""Reader for an archive directory with one ``<table>.parquet`` export per source table."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from railtally import schemas
from railtally.sources.lake import ANNOUNCEMENTS, CHILD_PREFIX, STATIONS, RawTables


@dataclass(frozen=True)
class Archive:
    """Read-only access to archived tables, using their declared schemas."""

    spark: SparkSession
    folder: str

    def log(self) -> DataFrame:
        """Read the accepted records from all polls of the network, typed but not merged."""
        return self._read("announcement_log", schemas.ANNOUNCEMENT_LOG)

    def announcements(self) -> DataFrame:
        """Read the raw announcement table produced by previous loads."""
        return self._read(ANNOUNCEMENTS, schemas.RAW_ANNOUNCEMENTS)

    def children(
        self, list_names: Iterable[str] = schemas.LIST_COLUMNS
    ) -> dict[str, DataFrame]:
        """Read the raw announcement child tables, keyed by list name."""
        return {
            name: self._read(CHILD_PREFIX + name, schemas.RAW_CHILDREN[name])
            for name in list_names
        }

    def stations(self) -> DataFrame:
        """Read the raw station table."""
        return self._read(STATIONS, schemas.RAW_STATIONS)

    def raw(self) -> RawTables:
        return RawTables(self.announcements(), self.children(), self.stations())

    def load_runs(self) -> DataFrame:
        """Read the load history: one row per loader run, with its unparsed arguments."""
        return self._read("load_runs", schemas.LOAD_RUNS)

    def announcement_responses(self) -> DataFrame:
        """Read saved announcement responses that have not been loaded yet."""
        return self._read("announcement_responses", schemas.RESPONSES)

    def evolved_responses(self) -> DataFrame:
        """Read announcement responses saved after the feed's schema changed."""
        return self._read("evolved_responses", schemas.RESPONSES)

    def station_responses(self) -> DataFrame:
        """Read saved station responses that have not been loaded yet."""
        return self._read("station_responses", schemas.RESPONSES)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
