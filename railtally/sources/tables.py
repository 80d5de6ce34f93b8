"""Single-writer Parquet tables that support full overwrites and daily partition overwrites.

A write that fails midway leaves the table unchanged. Full overwrites are atomic for readers, but
a reader may see a mix of old and new partitions while a partition overwrite is being committed.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtally.schemas import DAY
from railtally.sources.files import Location

SCHEMA_FILE = "_schema.json"
GENERATION_FILE = "_generation"
COPY_DIRS = ("copy-a", "copy-b")

# A date, or its string form if outside the years 1 to 9999, as placeholder timestamps can be.
Day = date | str

Result = TypeVar("Result")


def collect_distinct_days(df: DataFrame, column: str = DAY) -> list[Day]:
    """Collect a column's distinct dates, sorted. Low cardinality makes this safe for the driver."""
    day = F.col(column)
    is_python_date = F.year(day).between(date.min.year, date.max.year)
    days_df = (
        df.select(day)
        .distinct()
        .select(F.unix_date(day), day.cast("string"), is_python_date)
    )
    return [
        date.fromisoformat(text) if in_range else text
        for _, text, in_range in sorted(days_df.collect())
    ]


def is_in_days(days: Sequence[Day], column: str = DAY) -> Column:
    """Return a predicate that is true when the date in ``column`` is one of ``days``."""
    return F.col(column).cast("string").isin([str(day) for day in days])


def run_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent writes as concurrent Spark jobs to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]


@dataclass(frozen=True)
class Table:
    """A directory with two copies of a plain Parquet table, partitioned by ``day_column`` if set.

    The copy with the higher number in its ``_generation`` file is active. A full overwrite writes
    to the inactive copy and commits by writing that file last.

    The schema is stored alongside the data. This makes empty tables readable and lets older files
    return null for newly added columns without scanning every footer to merge schemas.

    A table can be created only in a new or empty directory, so a mistyped path raises
    ``FileExistsError`` instead of overwriting unrelated files.
    """

    folder: Location
    day_column: str | None = None

    @property
    def data(self) -> Location:
        """The location of the active copy, which any Parquet reader can read."""
        return self._copy(max(self._generation(), 1))

    def exists(self) -> bool:
        return self._generation() > 0

    def read(self, days: Sequence[Day] | None = None) -> DataFrame:
        """Read all rows, or only the partitions for ``days`` without listing the others' files."""
        spark, data_dir = self.folder.spark, self.data
        schema = _read_schema(data_dir)
        input_dirs = [data_dir] if days is None else self._day_folders(data_dir, days)
        if not input_dirs:
            return spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = spark.read.schema(schema).option("basePath", data_dir.path)
        return reader.parquet(*(input_dir.path for input_dir in input_dirs)).to(schema)

    def has_any(self, days: Sequence[Day]) -> bool:
        """Return whether a partition directory exists for any of ``days``."""
        return bool(self._day_folders(self.data, days))

    def create_like(self, df: DataFrame) -> "Table":
        """Create an empty table with the schema of ``df`` if the table doesn't exist."""
        if not self.exists():
            self._claim_folder()
            _save_schema(df, self._copy(1))
            self._switch_to(1)
        return self

    def prepare(self, df: DataFrame, arranged: bool = False) -> Callable[[], None]:
        """Stage a full overwrite and return a function that commits it.

        ``df`` may read from this table. Set ``arranged`` to skip the shuffle if its rows are
        already clustered by day.
        """
        self._claim_folder()
        generation = self._generation() + 1
        inactive_dir = self._copy(generation)
        self._writer(df, inactive_dir, arranged).save(
            mode="overwrite", partitionOverwriteMode="static"
        )
        _save_schema(df, inactive_dir)
        return partial(self._switch_to, generation)

    def replace(
        self, df: DataFrame, days: Sequence[Day] | None = None, arranged: bool = False
    ) -> None:
        """Overwrite the whole table, or only the partitions for ``days``.

        If given, ``days`` must cover every row of ``df``. Other partitions are left untouched.
        """
        if days is None:
            self.prepare(df, arranged)()
            return

        data_dir = self.create_like(df).data
        _save_schema(df, data_dir)
        old_files = {
            day_dir: day_dir.any_data_file()
            for day_dir in self._day_folders(data_dir, days)
        }
        self._writer(df, data_dir, arranged).save(
            mode="overwrite", partitionOverwriteMode="dynamic"
        )
        # A dynamic overwrite skips partitions that no longer have rows, so clear them explicitly.
        for day_dir, old_file in old_files.items():
            if old_file and old_file.exists():
                df.drop(self.day_column).limit(0).write.parquet(
                    day_dir.path, mode="overwrite"
                )

    def append(self, df: DataFrame) -> None:
        data_dir = self.create_like(df).data
        _save_schema(df, data_dir)
        self._writer(df, data_dir).save(mode="append")

    def _generation(self) -> int:
        markers = (
            (self.folder / copy_name / GENERATION_FILE).read_text()
            for copy_name in COPY_DIRS
        )
        return max(int(marker) if marker.endswith("\n") else 0 for marker in markers)

    def _copy(self, generation: int) -> Location:
        return self.folder / COPY_DIRS[(generation - 1) % len(COPY_DIRS)]

    def _switch_to(self, generation: int) -> None:
        (self._copy(generation) / GENERATION_FILE).write_text(f"{generation}\n")

    def _claim_folder(self) -> None:
        marker_file = self.folder / "_railtally"
        if not marker_file.exists():
            if self.folder.names():
                raise FileExistsError(
                    f"{self.folder.path} holds files that railtally didn't write"
                )
            marker_file.write_text("")

    def _writer(
        self, df: DataFrame, data_dir: Location, arranged: bool = False
    ) -> DataFrameWriter:
        partition_columns = [self.day_column] if self.day_column else []
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        output_df = (
            df.hint("rebalance", *partition_columns)
            if partition_columns and not arranged
            else df
        )
        # Child tables are mostly hexadecimal IDs, which Zstandard halves in size and Snappy can't.
        writer = output_df.write.format("parquet").option("compression", "zstd")
        return writer.partitionBy(partition_columns).option("path", data_dir.path)

    def _day_folders(self, data_dir: Location, days: Sequence[Day]) -> list[Location]:
        partition_names = {f"{self.day_column}={day}" for day in days}
        return [data_dir / name for name in data_dir.names() if name in partition_names]


def _read_schema(data_dir: Location) -> StructType:
    try:
        return StructType.fromJson(json.loads((data_dir / SCHEMA_FILE).read_text()))
    except json.JSONDecodeError:
        return data_dir.spark.read.parquet(data_dir.path, mergeSchema=True).schema


def _save_schema(df: DataFrame, data_dir: Location) -> None:
    schema_file = data_dir / SCHEMA_FILE
    schema_json = df.schema.toNullable().json()
    if schema_file.read_text() != schema_json:
        schema_file.write_text(schema_json)


@dataclass(frozen=True)
class StagedOverwrite:
    """Safely overwrites partitions whose new rows are derived from their existing rows.

    Overwriting in place would lose rows if the job failed midway. Instead, the new rows are staged
    in a per-writer directory under ``root``, a manifest records their targets, the rows are copied
    into place, and the manifest is cleared. A failure before the manifest is written leaves the
    tables unchanged. After that, ``finish`` recovers by repeating the copy, so a writer must call
    it before reading the tables.
    """

    root: Location
    writer: str

    def merge(
        self,
        table: Table,
        batch: DataFrame,
        days: Sequence[Day],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions for ``days`` with ``merge_fn(existing, batch)``.

        ``days`` must cover every row of the batch. Set ``arranged`` to skip an extra shuffle if
        ``merge_fn`` returns rows already clustered by day.
        """
        self.finish()
        merged = merge_fn(table.create_like(batch).read(days), batch)
        if table.has_any(days):
            self.rewrite({table: merged}, days, arranged)
        else:
            table.replace(merged, days, arranged)

    def rewrite(
        self,
        replacements: Mapping[Table, DataFrame],
        days: Sequence[Day],
        arranged: bool = False,
    ) -> None:
        """Overwrite the ``days`` partitions of tables under the root, all or nothing."""
        run_concurrently(
            self.root.spark,
            (
                partial(self._slot(index).replace, df)
                for index, df in enumerate(replacements.values())
            ),
        )
        manifest = {
            "tables": [
                [
                    table.folder.path.removeprefix(self.root.path).lstrip("/"),
                    table.day_column,
                ]
                for table in replacements
            ],
            "days": [str(day) for day in days],
            "arranged": arranged,
        }
        self._note.write_text(json.dumps(manifest))
        self.finish()

    def finish(self) -> None:
        """Complete any pending overwrite by copying the staged rows to their target tables."""
        try:
            manifest = json.loads(self._note.read_text())
        except json.JSONDecodeError:
            return
        days = manifest["days"]
        arranged = manifest.get("arranged", False)
        tables = (
            Table(self.root / name, day_column)
            for name, day_column in manifest["tables"]
        )
        writes = (
            partial(table.replace, self._slot(index).read(), days, arranged)
            for index, table in enumerate(tables)
        )
        run_concurrently(self.root.spark, writes)
        self._note.write_text("")

    @property
    def _note(self) -> Location:
        return self.root / "staging" / self.writer / "pending.json"

    def _slot(self, index: int) -> Table:
        return Table(self.root / "staging" / self.writer / f"table-{index}")
