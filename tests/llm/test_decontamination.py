import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railtally.llm import sieve, steps
from railtally.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    winnow_fingerprints,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, table

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, window):
    """Return the word count, matched word positions and matched item IDs by exhaustive search."""
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        width = min(window, len(item))
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        frozenset(hit_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def assert_matches_reference(spark, docs, items, window):
    benchmark = corpus.with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    result = find_contamination(docs, benchmark, window)
    corpus.assert_native_plan(result)
    actual = Counter()
    for row in result.collect():
        hit_positions = frozenset(
            pos for start, stop in row.spans for pos in range(start, stop)
        )
        assert row.n_hit == len(hit_positions)
        actual[row.doc_id, row.n_words, hit_positions, tuple(row.item_ids)] += 1
    assert actual == Counter(
        (d.doc_id, *brute_force_overlap(d.text, items, window)) for d in docs.collect()
    )


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(10, 1 << 20), (10, 0), (3, 1 << 20)]
)
def test_small_vocabulary_texts_match_brute_force(
    spark, monkeypatch, set_conf, window, broadcast_bytes
):
    monkeypatch.setattr(steps, "BROADCAST_BYTES", broadcast_bytes)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(window)

    def generate_text(n):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", "_", "!\n"]) for _ in range(n)
        )

    items = list(
        enumerate(generate_text(n) for n in (4, 5, 6, 7, 8, 9, 9, 10, 10, 11, 15, 30))
    )
    assert_matches_reference(
        spark, documents(spark, [generate_text(n) for n in range(80)]), items, window
    )


def test_handles_boundary_length_overlaps_and_edge_case_rows(spark):
    rng = random.Random(2)
    item = corpus.generate_words(rng, 40)
    null_id_text = generate_prose(rng, 12)
    long_text = generate_prose(rng, 50_000)
    items = [
        (2, " ".join(item)),
        (10, ", ".join(item[5:20])),
        (10, "Zürich"),
        (None, null_id_text),
    ]
    items += [items[0], (3, None), (4, "..."), (5, "la " * 30), (6, "deux mots")]
    excerpts = [" ".join(item[i : i + n]) for i in range(0, 31, 3) for n in (9, 10)]
    texts = [
        f"{generate_prose(rng, 15)} {excerpt} {generate_prose(rng, 15)}"
        for excerpt in excerpts
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        null_id_text,
        "ZüRICH",
        "ZÜRICH",
        "Deux-mots",
        "la " * 3000,
    ]
    texts += [
        f"{long_text} {excerpts[1]}",
        excerpts[1],
        excerpts[1],
        excerpts[3],
        "clean",
    ]
    ids = [*range(len(texts) - 4), 0, 0, None, None]
    docs = corpus.with_conflicting_columns(documents(spark, texts, ids))
    assert_matches_reference(spark, docs, items, 10)

    clean_df = drop_contaminated(docs, table(spark, items, BENCHMARK_SCHEMA))
    assert clean_df.columns == docs.columns
    expected_texts = (
        text for text in texts if not brute_force_overlap(text, items, 10)[1]
    )
    assert Counter(row.text for row in clean_df.collect()) == Counter(expected_texts)


def test_word_boundaries_match_reference_tokenizer(spark):
    texts = [
        f"Left{chr(code)}right"
        for code in (*range(256), 0x130, 0x212A, 0x2028, 0x1F600)
    ]
    items = [
        (1, "left right"),
        (2, "leftkright"),
        (3, "left😀right"),
        (4, "leftéright"),
    ]
    assert_matches_reference(spark, documents(spark, texts), items, 10)


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BYTES", 8)
    rng = random.Random(3)
    texts = [generate_prose(rng, 30) for _ in range(80)]
    docs = documents(spark, texts)
    items = list(enumerate(texts[:30]))
    assert_matches_reference(spark, docs, items, 10)
    clean_df = drop_contaminated(docs, table(spark, items, BENCHMARK_SCHEMA))
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(30, 80))


def test_winnowing_has_expected_density_and_bounded_gaps(spark):
    word_hashes = F.sequence(F.lit(1), F.lit(5000)).cast("array<long>")
    (positions,) = (
        spark.range(1).select(winnow_fingerprints(word_hashes, 10)["at"]).first()
    )
    assert len(positions) == pytest.approx(2000, rel=0.05)
    assert {b - a for a, b in zip([-1, *positions], positions)} == {1, 2, 3, 4}


def test_handles_empty_benchmark_or_documents(spark):
    assert_matches_reference(spark, documents(spark, ["some words"]), [], 10)
    assert_matches_reference(spark, documents(spark, []), [(1, "some words")], 10)
