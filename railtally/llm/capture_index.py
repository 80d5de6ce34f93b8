"""A two-level capture index, modelled on the ZipNum indexes used by web archives.

Each capture is a line that starts with its URL's SURT key. Spark sorts the lines, and each task
writes its range partition as one file: independently compressed blocks of lines, followed by a
sparse directory holding the first line of each block. A lookup binary-searches the directory,
reads one block by byte range, then binary-searches that block. A small manifest of the files
determines which directory to search.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.member_files import GzipMemberStore
from railtally.llm.tasks import Batches, map_batches, chunk_by_size, iter_values

BLOCK_LINES = 512
PARTS_SCHEMA = "first_line binary, file string, offset long, length long"

# Skips the scheme and user info, then captures host, port, path and query.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)


class IndexEntry(NamedTuple):
    """The location of a block or directory, and the first line that it covers."""

    first_line: bytes
    file: str
    offset: int
    length: int


def surt_key(url: Column) -> Column:
    """Build a SURT key, such as ``org,example,news)/a?x=1&y=2``, so a domain's pages sort together.

    Ignores case, scheme, user info, a leading ``www``, ports 80 and 443, the fragment and query
    parameter order. Invalid URLs also get a key, and null is treated as an empty string.
    """
    normalized = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def write_index(
    lines: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Sort the ``line`` column, which must not contain line feeds, and write it to index files.

    Files are written lazily, when the result is evaluated. The result has one ``PARTS_SCHEMA`` row
    per file, pointing to that file's directory.
    """

    def write_partition(batches: Batches) -> Batches:
        sorted_lines = chain.from_iterable(
            iter_values(batch["line"]) for batch in batches
        )
        blocks = chunk_by_size(sorted_lines, block_lines, lambda _: 1)
        if (first_block := next(blocks, None)) is None:
            return
        with GzipMemberStore(folder).create("index", ".cdx.gz") as file:
            directory = [
                b"%d %d %b" % (*file.add(b"\n".join(block) + b"\n"), block[0])
                for block in chain([first_block], blocks)
            ]
            part = IndexEntry(
                first_block[0], file.name, *file.add(b"\n".join(directory) + b"\n")
            )
        yield pa.RecordBatch.from_pylist([part._asdict()])

    partitioned_df = lines.select(F.col("line").cast("binary")).repartitionByRange(
        "line"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("line"), write_partition, PARTS_SCHEMA
    )


class CaptureIndex:
    """Index reader for use inside a task, with LRU caches for directories and blocks."""

    def __init__(self, store: GzipMemberStore, parts: Sequence[IndexEntry]) -> None:
        """``parts`` must be the rows returned by ``write_index``, in sorted order."""
        self._files, self._parts = store, parts
        self._directory = lru_cache(maxsize=16)(self._read_directory)
        self._block = lru_cache(maxsize=64)(self._read_lines)

    def search(self, prefix: bytes) -> Iterator[bytes]:
        """Yield all lines that start with the prefix, in sorted order."""
        for part in _entries_for_prefix(self._parts, prefix):
            for block in _entries_for_prefix(self._directory(part), prefix):
                lines = self._block(block)
                candidates = (
                    lines[i] for i in range(bisect_left(lines, prefix), len(lines))
                )
                yield from takewhile(lambda line: line.startswith(prefix), candidates)

    def _read_lines(self, entry: IndexEntry) -> list[bytes]:
        return self._files.read(entry.file, entry.offset, entry.length).split(b"\n")[
            :-1
        ]

    def _read_directory(self, part: IndexEntry) -> list[IndexEntry]:
        rows = (line.split(b" ", 2) for line in self._read_lines(part))
        return [
            IndexEntry(first_line, part.file, int(offset), int(length))
            for offset, length, first_line in rows
        ]


def _entries_for_prefix(
    entries: Sequence[IndexEntry], prefix: bytes
) -> Iterator[IndexEntry]:
    """Yield the last entry that sorts before the prefix, then all whose first line starts with it."""
    start = bisect_left(entries, (prefix,))
    yield from entries[max(start - 1, 0) : start]
    candidates = (entries[i] for i in range(start, len(entries)))
    yield from takewhile(lambda entry: entry.first_line.startswith(prefix), candidates)
