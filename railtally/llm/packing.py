"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Bin packing shuffles only the piece lengths. Pieces are hash-partitioned into groups of bounded
size, each a representative sample of the corpus, and a task packs each group using local search.
Packing groups independently wastes about half a sequence per group.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.bin_search import pack_bins
from railtally.llm.columns import unique_column_name, text_or_empty
from railtally.llm.steps import CheckpointTables
from railtally.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    chunk_by_size,
    iter_values,
)
from railtally.llm.token_ids import encode_texts
from railtally.operators.summaries import summarize

SEQUENCE_CAPACITY = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, a zero-based ``piece`` index, ``start``, ``length``
    and ``ids`` (little-endian uint32 token ids). ``eos_token_id`` is appended to each document.
    When a document is split, the first piece holds the remainder and all others are full.
    ``tokenizer_file`` must be readable from every executor. It defaults to the byte-level BPE
    tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable.

    Null or empty text yields one piece containing only ``eos_token_id``. Every row produces its own
    pieces, including duplicates and rows with a null id. Other columns are ignored. Empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    eos_suffix = np.array([eos_token_id], _TOKEN_ID_DTYPE)

    def split_document(doc_id: int | None, text_token_ids: np.ndarray) -> list[tuple]:
        token_ids = np.concatenate((text_token_ids, eos_suffix), dtype=_TOKEN_ID_DTYPE)
        stops = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        return [
            (doc_id, piece_index, start, stop - start, token_ids[start:stop].tobytes())
            for piece_index, (start, stop) in enumerate(zip((0, *stops), stops))
        ]

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            encoded = encode_texts(iter_values(batch["text"]), tokenizer_file)
            documents = zip(batch["doc_id"].to_pylist(), encoded)
            pieces = (
                piece for document in documents for piece in split_document(*document)
            )
            for rows in chunk_by_size(pieces, 1 << 22, lambda piece: len(piece[-1])):
                yield pa.record_batch(list(zip(*rows)), _PIECES_SCHEMA)

    text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pieces_per_group: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    The input must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. A task
    packs about ``pieces_per_group`` pieces at a time. The result is independent of the input
    partitioning, except that pieces tied on those three columns may swap positions. Each row is
    assigned exactly once. Other columns are preserved, but existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    row_id_col = unique_column_name(pieces, "piece_number")
    indexed_pieces = CheckpointTables(pieces.sparkSession).keep(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    n_groups = max(-(-indexed_pieces.count() // pieces_per_group), 1)

    def pack_groups(rows: pa.RecordBatch, groups: list[slice]) -> Batches:
        for group in groups:
            group_rows = rows[group].sort_by(
                [("rank", "ascending"), ("length", "ascending")]
            )
            lengths = group_rows["length"].to_pylist()
            group_id = group_rows["group"][0].as_py()
            sequence_ids = [0] * len(group_rows)
            offsets = [0] * len(group_rows)
            for bin_index, row_indices in enumerate(pack_bins(lengths, capacity)):
                offset = 0
                for row_index in row_indices:
                    sequence_ids[row_index], offsets[row_index] = (
                        group_id + bin_index * n_groups,
                        offset,
                    )
                    offset += lengths[row_index]
            yield pa.record_batch(
                {
                    row_id_col: group_rows[row_id_col],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    piece_hash = F.xxhash64("doc_id", "piece", "length")
    bucketed_lengths = indexed_pieces.select(
        row_id_col,
        "length",
        piece_hash.alias("rank"),
        F.pmod(piece_hash, n_groups).alias("group"),
    )
    assignments = map_groups(
        bucketed_lengths,
        ["group"],
        pack_groups,
        f"{row_id_col} long, sequence_id long, offset long",
    )
    return indexed_pieces.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its token ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return summarize(packed_pieces, ["sequence_id"], pieces=sorted_pieces).select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
