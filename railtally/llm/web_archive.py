"""Store web pages as WARC files and retrieve them through a two-level capture index.

An archive directory contains:

- ``warc``: the records, one gzip member per record and one file per task;
- ``captures``: a Parquet table with the location of every record;
- ``index``: the same locations as sorted lines in compressed blocks, with sparse block indexes;
- ``parts``: a Parquet table listing the index files, written last.

Each task attempt writes its own file, which is visible only if one of the two tables references
it. Spark commits those tables, so orphaned files from a lost executor are never read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from railtally.llm import capture_index
from railtally.llm.capture_index import CaptureIndex, IndexEntry, surt_key
from railtally.llm.columns import utf8_bytes
from railtally.llm.member_files import GzipMemberStore
from railtally.llm.steps import CheckpointTables, disable_broadcast
from railtally.llm.tasks import Batches, map_batches, chunk_by_size, iter_values
from railtally.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    format_capture,
    format_warcinfo,
    parse_capture,
)
from railtally.operators.summaries import summarize
from railtally.sources.files import Location

MIN_REVISIT_BYTES = 1000

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WebArchive:
    """A web archive whose directory every executor can access through both Spark and Arrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        captured_at: datetime | None = None,
        block_lines: int = capture_index.BLOCK_LINES,
    ) -> None:
        """Write and index one record per row, with its UTF-8 encoded ``html`` as the payload.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
        ``page_id`` is stored as a response, and the others as revisits that reference it. All
        records are dated ``captured_at``, which defaults to now. The directory must be new or empty.

        Null html becomes an empty payload, and a null or empty URL is stored as ``about:blank``.
        Null ids sort first. Rows tied for the largest id are all responses, and duplicate rows each
        get a record. Other columns are ignored, and empty input produces an empty archive.
        """
        if Location(self.spark, self.folder).names():
            raise FileExistsError(f"{self.folder} isn't empty")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        with CheckpointTables(self.spark) as checkpoints:
            records = _build_captures(pages, min_revisit_bytes, checkpoints)
            metadata_ddl = records.drop("payload").schema.toDDL()
            write = partial(_write_records, folder=self._uri(), date=date)
            locations = map_batches(
                records, write, f"{metadata_ddl}, file string, offset long, length long"
            )
            locations.write.parquet(f"{self.folder}/captures")

        original_key = _index_key(F.col("refers_to_url"), F.col("refers_to"))
        line = F.concat_ws(
            " ",
            _index_key(F.col("url"), F.col("page_id")),
            *("digest", "file", "offset", "length"),
            F.when(F.col("record_type") == REVISIT, original_key),
        )
        lines = self.captures().select(line.alias("line"))
        parts = capture_index.write_index(lines, self._uri(), block_lines)
        parts.write.parquet(f"{self.folder}/parts")

    def captures(self) -> DataFrame:
        """Return each record's page, type and digest, with its ``file``, ``offset`` and ``length``."""
        return self.spark.read.parquet(f"{self.folder}/captures")

    def fetch_urls(self, requests: DataFrame) -> DataFrame:
        """Like ``fetch_pages``, but match captures on the SURT key of ``url`` alone."""
        return self._fetch(requests, surt_key(F.col("url")))

    def fetch_pages(self, requests: DataFrame) -> DataFrame:
        """Fetch the captures matching each ``url`` and ``page_id``, ignoring duplicate requests.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``. A
        revisit's payload is read from the response it references. Missing pages are omitted.
        """
        return self._fetch(requests, _index_key(F.col("url"), F.col("page_id")))

    def _fetch(self, requests: DataFrame, key: Column) -> DataFrame:
        # There is one part per partition of the index sort.
        parts = self.spark.read.schema(capture_index.PARTS_SCHEMA).parquet(
            f"{self.folder}/parts"
        )
        parts_bc = self.spark.sparkContext.broadcast(
            sorted(IndexEntry(*row) for row in parts.collect())
        )
        # Sort requests so a task reads each sparse index and block once. Set the partition count
        # explicitly, or Spark would size partitions by the small requests, not the fetched pages.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        prefix = F.concat(key, F.lit(" ")).cast("binary").alias("prefix")
        prefixes = (
            requests.select(prefix)
            .repartitionByRange(n_partitions, "prefix")
            .distinct()
        )
        return map_batches(
            prefixes.sortWithinPartitions("prefix"),
            partial(_read_records, folder=self._uri(), parts=parts_bc),
            from_arrow_schema(_CAPTURE_SCHEMA).toDDL(),
        )

    def _uri(self) -> str:
        fs, path = Location(self.spark, self.folder).resolve()
        return fs.makeQualified(path).toUri().toASCIIString()


def _index_key(url: Column, page_id: Column) -> Column:
    """Build an index line's leading key. The id spreads one URL's captures across tasks."""
    return F.concat_ws(
        " ", surt_key(url), F.coalesce(page_id.cast("string"), F.lit("-"))
    )


def _build_captures(
    pages: DataFrame, min_revisit_bytes: int, checkpoints: CheckpointTables
) -> DataFrame:
    """Build the ``Capture`` fields for each page, marking large duplicate payloads as revisits."""
    page_id = F.col("page_id")
    payload = utf8_bytes("html")
    hashed_df = pages.select(
        page_id.cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.sha1(payload).alias("digest"),
        payload.alias("payload"),
    )
    candidates = hashed_df.where(F.length("payload") >= min_revisit_bytes)
    groups = summarize(
        candidates, ["digest"], last=F.max(F.struct(page_id, "url")), n=F.count("*")
    )
    is_revisit = F.col("last").isNotNull() & ~page_id.eqNullSafe(F.col("last.page_id"))
    return hashed_df.join(
        disable_broadcast(checkpoints.keep(groups.where("n > 1"))), "digest", "left"
    ).select(
        page_id,
        "url",
        F.when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        "digest",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, F.col("last.page_id")).alias("refers_to"),
        F.when(is_revisit, F.col("last.url")).alias("refers_to_url"),
    )


def _write_records(batches: Batches, folder: str, date: str) -> Batches:
    non_empty_batches = (batch for batch in batches if len(batch))
    if (first_batch := next(non_empty_batches, None)) is None:
        return
    with GzipMemberStore(folder).create("warc", ".warc.gz") as file:
        file.add(format_warcinfo(file.name.rpartition("/")[2], date))
        for batch in chain([first_batch], non_empty_batches):
            captures = map(
                Capture, *(iter_values(batch[field]) for field in Capture._fields)
            )
            offsets, lengths = zip(
                *(file.add(format_capture(capture, date)) for capture in captures)
            )
            metadata = batch.drop_columns("payload")
            yield pa.record_batch(
                [*metadata.columns, [file.name] * len(batch), offsets, lengths],
                [*metadata.column_names, "file", "offset", "length"],
            )


def _read_records(batches: Batches, folder: str, parts: Broadcast) -> Batches:
    store = GzipMemberStore(folder)
    index = CaptureIndex(store, parts.value)

    def read_captures(prefix: bytes) -> Iterator[Capture]:
        for line in index.search(prefix):
            _, _, digest, file, offset, length, *original_key = line.split(b" ")
            capture = parse_capture(store.read(file.decode(), int(offset), int(length)))
            if capture.record_type == REVISIT:
                capture = capture._replace(
                    payload=read_payload(b" ".join([*original_key, digest]))
                )
            yield capture

    @lru_cache(maxsize=8)
    def read_payload(prefix: bytes) -> bytes:
        return next(read_captures(prefix)).payload

    prefixes = chain.from_iterable(iter_values(batch["prefix"]) for batch in batches)
    captures = chain.from_iterable(map(read_captures, prefixes))
    for chunk in chunk_by_size(
        captures, 1 << 22, lambda capture: len(capture.payload) + 256
    ):
        yield pa.RecordBatch.from_pylist(
            [capture._asdict() for capture in chunk], _CAPTURE_SCHEMA
        )
