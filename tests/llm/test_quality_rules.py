import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtally.llm import robust_covariance
from railtally.llm.columns import text_or_empty
from railtally.llm.quality_rules import (
    filter_by_quality,
    evaluate_quality,
    text_statistics,
)
from railtally.llm.steps import CheckpointTables
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
)

BASE_STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def base_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_base_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "😀", " ", " ", " ", "\n", "\r\n", "\v", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(100)]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n \n \nx\nx ",
        generate_prose(rng, 30_000) * 2,
    ]
    stats_df = documents(spark, texts).select(
        "text", F.inline(F.array(text_statistics(text_or_empty())))
    )
    for text, *actual in stats_df.select("text", *BASE_STATISTIC_COLUMNS).collect():
        assert tuple(actual) == base_statistics(text or "")


def test_chi_square_quantiles_match_tabulated_values():
    quantile = robust_covariance.chi_square_quantile
    assert quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-3)
    assert quantile(0.975, 7) == pytest.approx(16.0128, abs=1e-3)


def test_robust_covariance_recovers_correlation_with_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[400.0, 380.0], [380.0, 400.0]])
    rows = []
    for stratum, centre in (("a", 0), ("b", 500)):
        inliers = rng.multivariate_normal([centre, centre], true_covariance, 1600)
        # Multivariate outliers that cannot be detected from either coordinate alone.
        outliers = rng.normal([centre + 35, centre - 35], 2, (400, 2))
        rows += [(stratum, point) for point in np.vstack([inliers, outliers]).tolist()]
    with CheckpointTables(spark) as checkpoints:
        points = table(spark, rows, "stratum string, point array<double>")
        models = robust_covariance.fit(points, 2, checkpoints).sort("stratum").collect()
    for model, centre in zip(models, (0, 500), strict=True):
        assert model.centre == pytest.approx([centre, centre], abs=2)
        covariance = np.linalg.inv(np.reshape(model.precision, (2, 2)))
        assert covariance == pytest.approx(true_covariance, rel=0.15)


def test_rejects_outliers_using_per_stratum_baselines(spark):
    rng = random.Random(2)

    def make_clean_text():
        return generate_prose(rng, rng.randint(40, 400))

    # Deliberately corrupted synthetic text. The last variant makes up a third of its stratum.
    corrupted_texts = [
        make_clean_text().replace(" ", " | "),
        make_clean_text().replace(" ", "### "),
        make_clean_text().upper(),
    ]
    corrupted_texts += [
        " ".join(word for word in corpus.generate_words(rng, 20) for _ in range(5))
    ] * 100
    cases = [
        *((make_clean_text(), "en", "web", True) for _ in range(200)),
        *((make_clean_text().upper(), None, "telegrams", True) for _ in range(120)),
        *((make_clean_text(), "en", None, True) for _ in range(3)),
        *((text, "en", "web", False) for text in corrupted_texts),
        (make_clean_text().upper(), "en", "tiny", False),
    ]
    rows = [
        (i, text, lang, source, 0) for i, (text, lang, source, _) in enumerate(cases)
    ]
    quality_df = evaluate_quality(table(spark, rows, DOCUMENTS_SCHEMA))
    corpus.assert_native_plan(quality_df)
    actual = quality_df.sort("doc_id").collect()
    assert [row.kept for row in actual] == [case[-1] for case in cases]
    assert not any(row.base_failed for row in actual)


def test_handles_base_rule_thresholds_and_edge_case_rows(spark):
    rng = random.Random(3)
    repeated_words = corpus.generate_words(rng, 5)
    at_limit, over_limit = (
        " ".join([*repeated_words, *corpus.generate_words(rng, n), *repeated_words])
        for n in (40, 39)
    )
    clean_texts = [generate_prose(rng, 80) for _ in range(20)]
    ten_words = "Anberco dafin gohail jokalu menno orpa queri solta unviwer zéan."
    valid_texts = [
        *clean_texts,
        clean_texts[0],
        generate_prose(rng, 50_000),
        at_limit,
        ten_words,
    ]
    invalid_texts = [
        *EDGE_CASE_TEXTS,
        over_limit,
        " ".join(corpus.generate_words(rng, 9)),
    ]
    ids = [0, *range(1, 20), 0, None, 5, 21, *[5] * len(invalid_texts)]
    docs = corpus.with_conflicting_columns(
        documents(spark, valid_texts + invalid_texts, ids, None, None)
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(valid_texts)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
