"""Exact Jaccard self-join on word shingles, using R-trees of count vectors.

Documents with identical shingle sets are deduplicated to one representative, the smallest id.
Representatives are assigned to neighbourhoods, and large neighbourhoods are split into tiles of
bounded size. Within each tile, an R-tree of low-dimensional count vectors finds candidate groups.
Only candidates are joined to their text, and a finer-grained tree then selects the pairs to verify
by exact overlap.

Clustering can skip pairs that are already connected. A large neighbourhood is therefore searched
within random blocks first, and only documents outside its largest component are then compared
against all blocks. This keeps the cost of a large near-duplicate cluster roughly linear in its size
rather than quadratic. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from railtally.llm import neighbourhoods
from railtally.llm.columns import utf8_bytes, index_range, unique_column_name
from railtally.llm.count_tree import CountTree, count_vector, is_similar
from railtally.llm.hashing import shingle_sets
from railtally.llm.neighbourhoods import SimilarityConfig
from railtally.llm.steps import CheckpointTables, disable_broadcast
from railtally.llm.tasks import Batches, map_groups, chunk_by_size, iter_values
from railtally.operators.graphs import connected_components
from railtally.operators.joins import join_aggregate
from railtally.operators.summaries import summarize

# Target number of shingles per block. Each document adds a fixed overhead of 1,000 shingles.
BLOCK_SHINGLES = 1 << 20
_DOCUMENT_SHINGLES = 1000

_NEIGHBOURHOOD_KEY = ["leader", "size_class"]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the row's connected component of the similarity graph.
    Words are split on ASCII whitespace, and only ASCII letters are case-folded. A text shorter than
    the shingle width yields one shingle. The threshold is inclusive. ``block_shingles`` limits how
    much a task compares at once and doesn't affect the result.

    Null or blank text has no shingles and no edges. A row with a null id has no edges and a null
    ``component_id``. Rows with a duplicate id are all returned, in one component that combines
    their edges. Other columns are ignored. Empty input produces empty output.
    """
    with CheckpointTables(docs.sparkSession) as checkpoints:
        join = _SimilarityJoin(docs, similarity, block_shingles, checkpoints)
        duplicate_edges = join.documents.filter("doc_id != representative").select(
            F.col("doc_id").alias("source"), F.col("representative").alias("target")
        )
        components = _label_components(
            duplicate_edges.union(join.links(join.within_blocks())), checkpoints
        )
        tiles = join.across_blocks(components)
        if tiles is not None and not (cross_block_edges := join.links(tiles)).isEmpty():
            components = _label_components(
                cross_block_edges.union(components.filter("doc_id != label")),
                checkpoints,
            )

        labelled = join.documents.join(components, "doc_id", "left")
        component_id = F.coalesce("label", "doc_id").alias("component_id")
        return CheckpointTables(docs.sparkSession).keep(
            labelled.select("doc_id", "n_shingles", component_id)
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    The first DataFrame has representative ids ``source`` < ``target`` and their ``jaccard``
    similarity. The second maps each ``doc_id`` to its ``representative``. The number of pairs is
    roughly quadratic in cluster size, so prefer ``cluster_near_duplicates`` if only clusters are
    needed. Edge cases are handled as in that function.
    """
    result_checkpoints = CheckpointTables(docs.sparkSession)
    with CheckpointTables(docs.sparkSession) as checkpoints:
        join = _SimilarityJoin(docs, similarity, block_shingles, checkpoints)
        probe_entries = join.entries.withColumns(
            {
                "label": F.col("doc_id"),
                "is_probe": F.lit(True),
                "n_probes": F.col("n_blocks"),
            }
        )
        edges = join.links(_build_tiles(probe_entries), spanning=False).distinct()
        return result_checkpoints.keep(edges), result_checkpoints.keep(
            join.documents.select("doc_id", "representative")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Ties on id are broken by the text that sorts first. All rows with a null id are kept.
    """
    temp_col = unique_column_name(docs, "survivor")
    clusters = cluster_near_duplicates(docs, similarity)
    canonical_ids = clusters.filter("doc_id = component_id").select(
        F.col("doc_id").alias(temp_col)
    )
    canonical_docs = docs.join(
        disable_broadcast(canonical_ids),
        F.col("doc_id") == F.col(temp_col),
        "left_semi",
    )
    deduplicated = canonical_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), utf8_bytes()).alias(temp_col)
    )
    return deduplicated.select(f"{temp_col}.*").union(
        docs.filter(F.col("doc_id").isNull())
    )


class _SimilarityJoin:
    """Precomputed state for a similarity self-join over a corpus.

    ``documents`` maps every row to its ``representative``. ``entries`` lists the representatives in
    each neighbourhood, with their ``weight`` and the neighbourhood's ``n_blocks``.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        block_shingles: int,
        checkpoints: CheckpointTables,
    ) -> None:
        self._similarity = similarity
        self._steps = checkpoints
        self._texts = docs.select(
            F.col("doc_id").cast("long"), utf8_bytes().alias("text")
        )
        signatures = neighbourhoods.compute_signatures(
            self._texts, similarity, checkpoints
        )
        valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")

        min_id_by_digest = summarize(
            valid_signatures, ["digest"], first=F.min("doc_id")
        )
        representative = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")
        )
        with_representatives = checkpoints.keep(
            join_aggregate(signatures.drop("cells"), min_id_by_digest, ["digest"])
            .withColumn("representative", representative)
            .drop("digest", "first")
        )
        self.documents = with_representatives.filter("is_own_class")
        self._vectors = with_representatives.filter(
            "doc_id = representative AND n_shingles > 0"
        )

        weight = ((F.col("n_shingles") + _DOCUMENT_SHINGLES) / block_shingles).alias(
            "weight"
        )
        members = neighbourhoods.assign_neighbourhoods(
            valid_signatures, checkpoints
        ).join(
            self._vectors.select("doc_id", "size_class", weight),
            ["doc_id", "size_class"],
        )
        n_blocks = F.ceil(F.sum("weight")).cast("int")
        sizes = summarize(
            members, _NEIGHBOURHOOD_KEY, n_blocks=n_blocks, n=F.count("*")
        )
        self.entries = checkpoints.keep(
            join_aggregate(
                members, sizes.filter("n > 1").drop("n"), _NEIGHBOURHOOD_KEY, "inner"
            )
        )

    def within_blocks(self) -> DataFrame:
        """Hash-partition each neighbourhood into blocks, with one tile per block.

        Multi-block neighbourhoods are partitioned twice so that their blocks' components overlap.
        """
        hash_round = F.explode(index_range(F.least("n_blocks", F.lit(2))))
        block = F.pmod(F.xxhash64("doc_id", "deal"), F.col("n_blocks"))
        return self.entries.withColumn("deal", hash_round).withColumns(
            {"tile": F.xxhash64("leader", "deal", block), "label": F.col("doc_id")}
        )

    def across_blocks(self, components: DataFrame) -> DataFrame | None:
        """Return tiles for cross-block pairs not yet connected in ``components``, or None."""
        multi_block_entries = self.entries.filter("n_blocks > 1")
        if multi_block_entries.isEmpty():
            return None
        labelled = multi_block_entries.join(components, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
        component_weights = summarize(
            labelled, [*_NEIGHBOURHOOD_KEY, "label"], weight=F.sum("weight")
        )
        neighbourhood_stats = summarize(
            component_weights,
            _NEIGHBOURHOOD_KEY,
            largest=F.max(F.struct("weight", "label"))["label"],
            n_probes=F.greatest(
                F.ceil(F.sum("weight") - F.max("weight")), F.lit(1)
            ).cast("int"),
            n_classes=F.count("*"),
        )
        neighbourhood_stats = self._steps.keep(
            neighbourhood_stats.filter("n_classes > 1")
        )
        if neighbourhood_stats.isEmpty():
            return None
        entries = labelled.join(neighbourhood_stats, _NEIGHBOURHOOD_KEY)
        return _build_tiles(
            entries.withColumn("is_probe", F.col("label") != F.col("largest"))
        )

    def links(self, tiles: DataFrame, spanning: bool = True) -> DataFrame:
        """Return edges (``source``, ``target``) between the labels of similar documents per tile.

        If ``spanning`` is true, return only enough edges to preserve connectivity. Otherwise,
        return all edges with their ``jaccard`` similarity.
        """
        vectors = tiles.select("tile", "size_class", "doc_id", "label").join(
            self._vectors.select("doc_id", "size_class", "counts"),
            ["doc_id", "size_class"],
        )
        candidate_groups = map_groups(
            vectors,
            ["tile", "size_class"],
            partial(_find_candidate_groups, similarity=self._similarity),
            "group long, doc_id long, label long",
        )
        verified_edges = map_groups(
            disable_broadcast(self._steps.keep(candidate_groups.distinct())).join(
                self._texts, "doc_id"
            ),
            ["group"],
            partial(_verify_candidates, similarity=self._similarity, spanning=spanning),
            "source long, target long, jaccard double",
        )
        return self._steps.keep(
            verified_edges.drop("jaccard") if spanning else verified_edges
        )


def _build_tiles(entries: DataFrame) -> DataFrame:
    """Build tiles as the cross product of ``n_probes`` probe blocks and ``n_blocks`` entry blocks."""
    doc_hash = F.xxhash64("doc_id")
    member_block, probe_block = (
        F.pmod(doc_hash, F.col(n)).cast("int") for n in ("n_blocks", "n_probes")
    )
    member_tiles = F.transform(
        index_range(F.col("n_probes")),
        lambda probe_index: F.xxhash64("leader", member_block, probe_index),
    )
    probe_tiles = F.transform(
        index_range(F.when(F.col("is_probe"), F.col("n_blocks"))),
        lambda block_index: F.xxhash64("leader", block_index, probe_block),
    )
    return entries.withColumn(
        "tile", F.explode(F.array_union(member_tiles, probe_tiles))
    )


def _label_components(edges: DataFrame, checkpoints: CheckpointTables) -> DataFrame:
    """Return each ``doc_id`` in ``edges`` with the smallest id in its component as ``label``."""
    return checkpoints.keep(
        connected_components(edges, checkpoints).toDF("doc_id", "label")
    )


def _find_candidate_groups(
    rows: pa.RecordBatch, tiles: list[slice], similarity: SimilarityConfig
) -> Batches:
    """Yield groups connected by pairs that pass the similarity bound, keyed by a member id hash."""
    doc_ids = rows["doc_id"].to_numpy()
    labels = rows["label"].to_numpy()
    counts = rows["counts"].values.to_numpy()
    offsets = rows["counts"].offsets.to_numpy()
    threshold = similarity.ratio
    group_ids = []
    row_indices = []
    for tile in tiles:
        merged_labels = labels[tile].copy()
        is_paired = np.zeros(len(merged_labels), bool)
        vectors = counts[offsets[tile.start] : offsets[tile.stop]].reshape(
            len(merged_labels), -1
        )
        for index, candidates in CountTree(vectors, threshold).surviving_pairs(
            merged_labels
        ):
            is_paired |= _merge_components(merged_labels, index, candidates)
        for label in set(merged_labels[is_paired].tolist()):
            members = tile.start + np.flatnonzero(merged_labels == label)
            group_ids += [xxh3_64_intdigest(np.sort(doc_ids[members])) >> 1] * len(
                members
            )
            row_indices += members.tolist()
    candidate_rows = rows.select(["doc_id", "label"]).take(
        pa.array(row_indices, pa.int64())
    )
    yield candidate_rows.add_column(0, "group", pa.array(group_ids, pa.int64()))


def _verify_candidates(
    rows: pa.RecordBatch,
    groups: list[slice],
    similarity: SimilarityConfig,
    spanning: bool,
) -> Batches:
    labels = rows["label"].to_numpy()
    doc_shingles = shingle_sets(iter_values(rows["text"]), similarity.width)
    edges = chain.from_iterable(
        _find_edges_in_group(
            labels[group],
            list(islice(doc_shingles, len(labels[group]))),
            similarity,
            spanning,
        )
        for group in groups
    )
    for chunk in chunk_by_size(edges, 1 << 16):
        yield pa.record_batch(list(zip(*chunk)), ["source", "target", "jaccard"])


def _find_edges_in_group(
    labels: np.ndarray,
    doc_shingles: list[np.ndarray],
    similarity: SimilarityConfig,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    threshold = similarity.ratio
    merged_labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    vectors = np.stack(
        [count_vector(shingles, int(sizes.mean()) + 1) for shingles in doc_shingles]
    )
    for index, candidates in CountTree(vectors, threshold).surviving_pairs(
        merged_labels
    ):
        overlaps = np.array(
            [
                _intersection_size(doc_shingles[index], doc_shingles[other])
                for other in candidates
            ]
        )
        is_match = is_similar(overlaps, sizes[candidates], sizes[index], threshold) & (
            overlaps > 0
        )
        for other, overlap in zip(candidates[is_match], overlaps[is_match]):
            source, target = sorted((labels[index], labels[other]))
            yield source, target, overlap / (sizes[index] + sizes[other] - overlap)
        if spanning:
            _merge_components(merged_labels, index, candidates[is_match])


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate((left, right)), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _merge_components(
    labels: np.ndarray, index: int, neighbours: np.ndarray
) -> np.ndarray:
    """Relabel the neighbours' components to ``labels[index]`` in place and return their mask."""
    is_relabelled = np.isin(labels, labels[neighbours], kind="sort")
    labels[is_relabelled] = labels[index]
    return is_relabelled
