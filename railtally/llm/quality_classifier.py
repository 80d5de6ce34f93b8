"""Document quality scoring with weighted k-nearest neighbours (kNN) in a latent semantic space.

Documents are represented as TF-IDF vectors and projected onto the top singular vectors of the
labelled document-term matrix. The labelled embeddings are broadcast, and each block of documents
is scored by brute-force cosine similarity, so scoring needs no index or shuffle.
"""

import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.columns import utf8_bytes
from railtally.llm.hashing import word_hashes
from railtally.llm.tasks import Batches, map_batches, chunk_by_size, iter_values

# Byte classes. Unlisted ASCII characters count as symbols, and non-ASCII bytes as lowercase.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
)
_N_CLASSES = len(_BYTE_CLASSES) + 1

# There are three term families: hashed words, byte-class trigrams (shapes), and the bit length of
# the distance from each word to its previous occurrence.
_N_WORD_TERMS = 1024
_N_SHAPE_TERMS = _N_CLASSES**3
_N_DISTANCE_TERMS = 32
_TERM_FAMILY_ENDS = np.cumsum([_N_WORD_TERMS, _N_SHAPE_TERMS, _N_DISTANCE_TERMS])

_BLOCK_ROWS = 256

# Latent coordinates are quantized to this step so that dot products are exact in float32. This
# makes cosine similarities independent of how rows are split into blocks.
_QUANTIZATION_STEP = 2.0**-11


@dataclass(frozen=True)
class QualityModel:
    """A kNN model: IDF ``weights``, latent ``axes``, and training ``vectors`` and ``labels``."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(
        self, counts: np.ndarray, n_neighbours: int, sharpness: float
    ) -> np.ndarray:
        """Return the weighted mean label of the nearest neighbours of each row of term counts."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        similarities = (
            _project_to_latent(_tf_idf(counts, self.weights), self.axes)
            @ self.vectors.T
        )
        kth = -min(n_neighbours, len(self.labels))
        cutoff = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]], _QUANTIZATION_STEP**2
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(similarities >= cutoff), len(self.labels)
        )
        votes = similarities[rows, neighbours].astype(float) ** sharpness
        positive_votes = np.bincount(rows, votes * self.labels[neighbours], len(counts))
        total_votes = np.bincount(rows, votes, len(counts))
        return np.divide(
            positive_votes,
            total_votes,
            out=np.zeros(len(counts)),
            where=total_votes > 0,
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    n_components: int = 48,
) -> QualityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to binary (0 or 1) ``quality`` labels.

    To bound the model size, at most ``max_labelled`` documents are sampled by a hash of the id.
    Rows with a null id or any other quality value are ignored, and duplicate rows count once. If
    there are no labelled documents, the model always scores 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    matched = valid_labels.distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled)
    examples = docs.select("doc_id", utf8_bytes().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )

    def vectorize_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                zlib.compress(row, 1) for row in term_counts(iter_values(batch["text"]))
            ]
            yield batch.drop_columns("text").append_column(
                "counts", pa.array(rows, pa.binary())
            )

    vectorized = map_batches(
        examples.select(
            F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text"
        ),
        vectorize_batches,
        "doc_id long, quality int, counts binary",
    )
    sample = vectorized.distinct().orderBy(*vectorized.columns).take(max_labelled)
    counts = np.zeros((len(sample), _TERM_FAMILY_ENDS[-1]), np.int32)
    for i, example in enumerate(sample):
        counts[i] = np.frombuffer(zlib.decompress(example.counts), np.int32)

    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    blocks = np.array_split(counts, len(counts) // (4 * _BLOCK_ROWS) + 1)
    gram_matrix = sum((rows := _tf_idf(block, idf)).T @ rows for block in blocks)
    axes = (
        np.linalg.eigh(gram_matrix)
        .eigenvectors[:, -min(n_components, len(counts) or 1) :]
        .copy()
    )
    vectors = np.concatenate(
        [_project_to_latent(_tf_idf(block, idf), axes) for block in blocks]
    )
    return QualityModel(
        idf, axes, vectors, np.array([example.quality for example in sample])
    )


def score(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 10, sharpness: float = 16
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` in [0, 1] based only on its full text.

    Each neighbour is weighted by its cosine similarity to the power ``sharpness``. Ties with the
    k-th neighbour are included. Null or empty texts, and texts with no similar labelled document,
    score 0. Ids may be null or duplicated, other columns are ignored, and empty input returns an
    empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            blocks = chunk_by_size(
                term_counts(iter_values(batch["text"])), _BLOCK_ROWS, lambda _: 1
            )
            scores = [
                broadcast_model.value.scores(np.stack(b), n_neighbours, sharpness)
                for b in blocks
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": np.hstack([[], *scores])}
            )

    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes().alias("text"))
    return map_batches(texts, score_batches, "doc_id long, score double")


def term_counts(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Yield a term count vector for each text."""
    class_table = bytearray([_N_CLASSES - 1] * 128 + [0] * 128)
    for class_id, members in enumerate(_BYTE_CLASSES):
        for code in members.encode():
            class_table[code] = class_id

    texts, texts_to_hash = tee(texts)
    for text, hashes in zip(texts, word_hashes(texts_to_hash)):
        codes = np.frombuffer(text.translate(class_table), np.uint8).astype(np.int16)
        shapes = (codes[:-2] * _N_CLASSES + codes[1:-1]) * _N_CLASSES + codes[2:]

        # Pack the position into the low 32 bits so sorting groups each word's occurrences in order.
        packed = np.sort(hashes << 32 | np.arange(len(hashes), dtype=np.uint64))
        distances = np.zeros(len(hashes))
        distances[1:] = np.where(
            packed[1:] >> 32 == packed[:-1] >> 32, np.diff(packed), 0
        )

        families = (
            np.bincount(
                (hashes % _N_WORD_TERMS).astype(np.intp), minlength=_N_WORD_TERMS
            ),
            np.bincount(shapes, minlength=_N_SHAPE_TERMS),
            np.bincount(np.frexp(distances)[1], minlength=_N_DISTANCE_TERMS),
        )
        yield np.concatenate(families, dtype=np.int32)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, L2-normalized per term family."""
    families = np.split(np.sqrt(counts) * idf, _TERM_FAMILY_ENDS[:-1], axis=1)
    return np.hstack([_l2_normalize(family) for family in families])


def _project_to_latent(features: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return (
        np.round(_l2_normalize(features @ axes) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    ).astype(np.float32)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
