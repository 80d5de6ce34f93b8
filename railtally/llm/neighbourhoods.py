"""Assign documents to neighbourhoods by prefix filtering, so that every similar pair shares one.

Under any global shingle ordering, two sets with Jaccard similarity of at least t share a shingle in
the first 1 - t fraction of each (Chaudhuri, Ganti and Kaushik, 2006). A cell is the posting list of
similarly sized documents with a given shingle in this prefix. Frequent shingles are ordered last so
that a common line or passage doesn't put every document containing it in the same cell.

Near-duplicates share hundreds of cells. Cells with the same leader (smallest document id) are
therefore merged into a neighbourhood, so each document belongs to only a few neighbourhoods.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from railtally.llm.count_tree import count_vector
from railtally.llm.hashing import shingle_sets
from railtally.llm.steps import CheckpointTables, disable_broadcast
from railtally.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    chunk_by_size,
    find_run_starts,
    iter_values,
)
from railtally.operators.summaries import summarize

# Number of shingles counted per batch, and the maximum number of frequent shingles to broadcast.
# Both only influence the shingle ordering, so they affect performance but not results.
_COUNT_BATCH_SIZE = 1 << 21
_MAX_FREQUENT_SHINGLES = 1 << 20

# A shingle's frequency tier is looked up by the high bits of its hash. The tier is stored in the
# high bits of its sort key, and the size class is stored in the low bits of a cell id.
_SLOT_BITS = 24
_TIER_BITS = _CLASS_BITS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and the inclusive Jaccard ``threshold`` for matching documents."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, checkpoints: CheckpointTables
) -> DataFrame:
    """Return one signature row per document and ``size_class`` that could hold a smaller match.

    Each row has ``doc_id``, ``n_shingles``, a ``digest`` of the shingle set, the count vector
    ``counts`` and the prefix ``cells``. ``is_own_class`` is true for exactly one row per document.
    """
    tiers = texts.sparkSession.sparkContext.broadcast(
        _frequency_tiers(texts, similarity.width, checkpoints)
    )
    schema = (
        "doc_id long, n_shingles long, digest binary, size_class long, is_own_class boolean,"
        " counts array<int>, cells array<long>"
    )
    build_signatures = partial(_points, similarity=similarity, tiers=tiers)
    return checkpoints.keep(map_batches(texts, build_signatures, schema))


def assign_neighbourhoods(
    signatures: DataFrame, checkpoints: CheckpointTables
) -> DataFrame:
    """Map each ``doc_id`` to the ``leader`` and ``size_class`` of each of its neighbourhoods."""
    postings = signatures.select(F.explode("cells").alias("cell"), "doc_id")
    cells = summarize(postings, ["cell"], leader=F.min("doc_id"), last=F.max("doc_id"))
    shared_cells = checkpoints.keep(cells.filter("leader < last").drop("last"))
    size_class = F.col("cell").bitwiseAND((1 << _CLASS_BITS) - 1).alias("size_class")
    postings_with_leader = postings.join(disable_broadcast(shared_cells), "cell")
    return checkpoints.keep(
        postings_with_leader.select("leader", size_class, "doc_id").distinct()
    )


def _frequency_tiers(
    texts: DataFrame, width: int, checkpoints: CheckpointTables
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots and frequency tiers (log2 counts) of the most frequent shingles."""

    def count_repeated_shingles(batches: Batches) -> Batches:
        doc_shingles = (
            hashes
            for batch in batches
            for hashes in shingle_sets(iter_values(batch["text"]), width)
        )
        for chunk in chunk_by_size(doc_shingles, _COUNT_BATCH_SIZE):
            shingles = np.sort(np.concatenate(chunk))
            run_starts = find_run_starts(shingles)
            counts = np.diff(run_starts, append=len(shingles))
            repeated = shingles[run_starts[counts > 1]].view(np.int64)
            yield pa.record_batch({"shingle": repeated, "n": counts[counts > 1]})

    partial_counts = map_batches(
        texts.select("text"), count_repeated_shingles, "shingle long, n long"
    )
    slot = F.shiftrightunsigned("shingle", 64 - _SLOT_BITS).cast("int").alias("slot")
    tiers = checkpoints.keep(
        summarize(
            partial_counts, ["shingle"], tier=F.log2(F.sum("n")).cast("byte")
        ).select(slot, "tier")
    )
    remaining_capacity = _MAX_FREQUENT_SHINGLES
    top_tiers = []
    for tier, n_shingles in sorted(
        tiers.groupBy("tier").count().collect(), reverse=True
    ):
        if (remaining_capacity := remaining_capacity - n_shingles) < 0:
            break
        top_tiers.append(tier)
    frequent_shingles = tiers.filter(F.col("tier").isin(top_tiers)).toArrow()
    return frequent_shingles["slot"].to_numpy(), frequent_shingles[
        "tier"
    ].to_numpy().astype(np.uint8)


def _points(
    batches: Batches, similarity: SimilarityConfig, tiers: Broadcast
) -> Batches:
    tier_by_slot = np.zeros(1 << _SLOT_BITS, np.uint8)
    np.maximum.at(tier_by_slot, *tiers.value)
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def build_signature_rows(doc_id: int | None, shingles: np.ndarray) -> list[tuple]:
        size = len(shingles)
        digest = xxh3_128_digest(shingles)
        min_overlap = -(-size * numerator // denominator)
        tier = tier_by_slot[shingles >> (64 - _SLOT_BITS)].astype(np.uint64)
        sort_keys = np.sort(tier << (64 - _TIER_BITS) | shingles >> _TIER_BITS)
        prefix = (sort_keys[: size - min_overlap + 1] << _CLASS_BITS).view(np.int64)
        doc_size_class = size.bit_length()
        return [
            (
                doc_id,
                size,
                digest,
                size_class,
                size_class == doc_size_class,
                # Four to eight shingles per bucket is enough to separate unrelated sets.
                count_vector(shingles, max((1 << size_class) // 8, 32)),
                prefix | size_class,
            )
            for size_class in range(min_overlap.bit_length(), doc_size_class + 1)
        ]

    for batch in batches:
        doc_shingles = shingle_sets(iter_values(batch["text"]), similarity.width)
        rows = [
            row
            for doc in zip(batch["doc_id"].to_pylist(), doc_shingles)
            for row in build_signature_rows(*doc)
        ]
        if rows:
            doc_ids, *scalar_columns, counts, cells = zip(*rows)
            yield pa.record_batch(
                [
                    pa.array(doc_ids, pa.int64()),
                    *scalar_columns,
                    to_list_array(counts),
                    to_list_array(cells),
                ],
                "doc_id n_shingles digest size_class is_own_class counts cells".split(),
            )
