import random

import numpy as np
import pytest

from railtally.llm import quality_classifier
from railtally.llm.quality_classifier import fit, score, term_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_example(rng, index):
    """Return a synthetic (text, quality label) pair. Every fourth is deliberately corrupted."""
    text = generate_prose(rng, rng.randint(30, 300))
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join(word for word in text.split()[:9] for _ in range(20)),
    ]
    return (rng.choice(corrupted_texts), 0) if index % 4 == 0 else (text, 1)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [make_labelled_example(rng, index) for index in range(500)]


@pytest.fixture(scope="module")
def docs(spark, examples):
    return documents(spark, [text for text, _ in examples])


@pytest.fixture(scope="module")
def labels(spark, examples):
    return table(
        spark,
        [(i, quality) for i, (_, quality) in enumerate(examples[:200])],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit(docs, labels)


def test_classifies_held_out_documents_accurately(docs, examples, model):
    scores = dict(score(docs, model).collect())
    is_correct = [
        (scores[i] >= 0.3) == quality for i, (_, quality) in enumerate(examples)
    ]
    assert len(scores) == len(examples) and np.mean(is_correct[200:]) >= 0.98


def test_scores_match_reference_weighted_knn(docs, examples, model):
    scores = dict(
        score(docs.repartition(7), model, n_neighbours=60, sharpness=2).collect()
    )
    for i, counts in enumerate(term_counts(text.encode() for text, _ in examples)):
        tf_idf = quality_classifier._tf_idf(counts[None], model.weights)
        (doc_vector,) = quality_classifier._project_to_latent(tf_idf, model.axes)
        similarities = model.vectors.astype(float) @ doc_vector.astype(float)
        is_neighbour = similarities >= sorted(similarities)[-60]
        expected = np.average(
            model.labels[is_neighbour], weights=similarities[is_neighbour] ** 2
        )
        assert scores[i] == pytest.approx(expected)
    assert any(0.05 < value < 0.95 for value in scores.values())


def test_training_sample_is_capped_and_ignores_partitioning_and_invalid_labels(
    spark, docs, labels
):
    edge_case_labels = table(
        spark, [(None, 1), (300, None), (301, 7), (9999, 0), (1, 1)], LABELS_SCHEMA
    )
    baseline_model = fit(docs, labels, max_labelled=50)
    edge_case_model = fit(
        with_conflicting_columns(docs.union(docs).repartition(5)),
        with_conflicting_columns(labels.union(edge_case_labels)),
        max_labelled=50,
    )
    assert len(baseline_model.labels) == 50 and np.array_equal(
        baseline_model.vectors, edge_case_model.vectors
    )


def test_scores_every_edge_case_row(spark, model):
    clean_text = generate_prose(random.Random(2), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        clean_text,
        clean_text[:2000] + " spam" * 100_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[1] * 8], None, None)
    )
    scores = [row.score for row in score(docs, model).collect()]
    assert len(scores) == len(texts) and all(0 <= value <= 1 for value in scores)
    assert scores[:2] == [0, 0] and scores[-3] == scores[-2] > 0.9 and scores[-1] < 0.3
    assert score(docs.limit(0), model).collect() == []


def test_scores_default_to_one_half_without_labels(docs, labels):
    assert {row.score for row in score(docs, fit(docs, labels.limit(0))).collect()} == {
        0.5
    }
