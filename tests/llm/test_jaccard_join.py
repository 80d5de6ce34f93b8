import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from railtally.llm.count_tree import CountTree
from railtally.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from railtally.llm.neighbourhoods import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, similarity):
    pairs = combinations(enumerate(shingle_sets), 2)
    scored_pairs = (
        (i, j, Fraction(len(a & b), len(a | b))) for (i, a), (j, b) in pairs if a & b
    )
    return {
        (i, j): float(jaccard)
        for i, j, jaccard in scored_pairs
        if jaccard >= similarity.ratio
    }


def reference_components(n, edges):
    labels = list(range(n))
    for i, j in edges:
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts():
    """Generate near-threshold clusters, a transitive chain, a skewed cluster and shared boilerplate."""
    rng = random.Random(1)
    boilerplate = generate_prose(rng, 60)
    hot_text = generate_prose(rng, 130)
    chain = [generate_prose(rng, 120)]
    samples = [*EDGE_CASE_TEXTS, "X", "two words", "Two\tWORDS", "words two", "É", "é"]
    for size in (20, 66, 70, 131, 400):
        base = generate_prose(rng, size)
        samples += [base, base.upper().replace("É", "é"), base[: len(base) * 9 // 10]]
        samples += [
            replace_random_words(rng, base, rng.randint(1, 1 + size // 30))
            for _ in range(8)
        ]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    samples += chain + [
        replace_random_words(rng, hot_text, rng.choice([1, 1, 1, 2, 3, 4]))
        for _ in range(90)
    ]
    samples += [
        f"{boilerplate} {generate_prose(rng, rng.randint(3, 12))}" for _ in range(60)
    ]
    rng.shuffle(samples)
    return samples


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [
        (SimilarityConfig(4, 0.85), 1 << 20),
        (SimilarityConfig(4, 0.85), 9000),
        (SimilarityConfig(), 20_000),
    ],
)
def test_clusters_match_brute_force(spark, texts, similarity, block_shingles):
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    expected = reference_components(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets, similarity)
    )
    actual = cluster_near_duplicates(
        documents(spark, texts), similarity, block_shingles
    )
    assert sorted(actual.collect()) == list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), expected)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts):
    shingle_sets = [shingles(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(s) if s else i for i, s in enumerate(shingle_sets)
    ]
    edges = brute_force_similar_pairs(shingle_sets, SimilarityConfig())
    pairs, members = find_similar_pairs(documents(spark, texts), block_shingles=20_000)
    assert sorted(members.collect()) == list(enumerate(canonical_ids))
    assert sorted(pairs.collect()) == sorted(
        (i, j, jaccard)
        for (i, j), jaccard in edges.items()
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix, n):
        return " ".join(f"{prefix}{i}" for i in range(n + 3))

    texts = [
        make_numbered_text("a", 17),
        make_numbered_text("a", 20),
        make_numbered_text("b", 84),
        make_numbered_text("b", 99),
    ]
    actual = cluster_near_duplicates(documents(spark, texts), SimilarityConfig(4, 0.85))
    assert sorted(actual.collect()) == [(0, 17, 0), (1, 20, 0), (2, 84, 2), (3, 99, 3)]


def test_count_tree_returns_exactly_the_pairs_satisfying_jaccard_bound():
    rng = np.random.default_rng(1)
    threshold = Fraction(4, 5)
    points = rng.poisson(4, (12, 16)).repeat(30, axis=0) + rng.poisson(0.6, (360, 16))
    rng.shuffle(points)
    pairs = CountTree(points, threshold).surviving_pairs(np.arange(len(points)))
    actual = [
        (point, candidate) for point, candidates in pairs for candidate in candidates
    ]
    min_sums, max_sums = (
        f(points[:, None], points).sum(axis=2) for f in (np.minimum, np.maximum)
    )
    assert sorted(actual) == list(
        zip(*np.nonzero(np.triu(5 * min_sums >= 4 * max_sums, 1)))
    )


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rng = random.Random(2)
    long_text = generate_prose(rng, 40_000)
    text_a = "a " + generate_prose(rng, 50)
    text_b = "b " + generate_prose(rng, 50)
    expected_rows = [
        (1, long_text),
        (3, text_a),
        (None, text_a),
        (None, text_a),
        (7, None),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [
        (2, replace_random_words(rng, long_text, 50)),
        (3, text_a),
        (3, text_b),
        (4, text_b),
        (9, ""),
    ]
    ids, texts = zip(*duplicate_rows, *expected_rows)
    docs = with_conflicting_columns(documents(spark, texts, ids, None, None))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected_rows, key=str)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
