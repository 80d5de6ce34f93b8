import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.llm import suffix_array
from railtally.llm.repeated_spans import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)


def reference_remove_repeats(texts, width):
    """Yield each text's byte size, removed byte and span counts, and remaining bytes by brute force."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + width] for i in range(len(data) - width + 1)] for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(encoded, windows):
        removal_mask = bytearray(len(data))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[i : i + width] = b"\1" * width
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield len(data), sum(removal_mask), (b"\0" + removal_mask).count(
            b"\0\1"
        ), remaining


def assert_matches_reference(docs, width, **options):
    ids, texts = zip(*docs.select("doc_id", "text").collect())
    actual = remove_repeats(docs, width, **options).collect()
    assert Counter(
        (row.doc_id, (row.n_bytes, row.n_removed, len(row.spans), row.kept))
        for row in actual
    ) == Counter(zip(ids, reference_remove_repeats(texts, width)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abababab"])),
    st.integers(1, 40),
)
def test_suffix_array_is_sorted_and_lcp_array_matches_reference(fragments, depth):
    data = b"".join(fragments)
    order = suffix_array.build_suffix_array(data, depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert list(suffix_array.compute_lcp_array(data, order, depth)) == expected_lcp


def test_suffix_array_resolves_ties_across_multiple_batches(monkeypatch):
    monkeypatch.setattr(suffix_array, "_COMPARED_BYTES", 500)
    data = bytes(random.Random(1).choices(b"ab", k=5000))
    prefixes = [
        data[start : start + 50] for start in suffix_array.build_suffix_array(data, 50)
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    ("width", "anchor_bytes"), [(1, 1000), (14, 1 << 20), (26, 60)]
)
def test_binary_alphabet_texts_match_brute_force(spark, width, anchor_bytes):
    rng = random.Random(width)
    texts = ["".join(rng.choices(["a", "b", "aaaa", "abab"], k=n)) for n in range(60)]
    assert_matches_reference(documents(spark, texts), width, anchor_bytes=anchor_bytes)


def test_handles_boundary_length_repeats_and_edge_case_rows(spark):
    rng = random.Random(2)
    at_limit, below_limit, split_passage, inner_repeat = (
        generate_prose(rng, 200).replace("é", "e")[:400] for _ in range(4)
    )
    long_text = generate_prose(rng, 25_000)
    duplicate_text = generate_prose(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{marker}{passage}{marker}"
            for passage in (at_limit, below_limit[:399])
            for marker in "12"
        ),
        # This passage would count as a repeat if matches could cross document boundaries.
        split_passage,
        generate_prose(rng, 90) + split_passage[:200],
        split_passage[200:] + generate_prose(rng, 90),
        f"<{inner_repeat}|{inner_repeat}>",
        "y" * 400,
        "z" * 401,
        "ab" * 3000,
        long_text,
        replace_random_words(rng, long_text[60_000:80_000], 30),
        duplicate_text,
        duplicate_text,
        generate_prose(rng, 100),
    ]
    ids = [*range(len(texts) - 4), None, 0, 0, None]
    assert_matches_reference(
        with_conflicting_columns(documents(spark, texts, ids)), 400
    )


def test_repartitions_skewed_anchor_shared_by_all_documents(spark):
    rng = random.Random(3)
    boilerplate = generate_prose(rng, 100)[:380]
    suffixes = [generate_prose(rng, 30) for _ in range(50)]
    texts = [
        generate_prose(rng, 30) + boilerplate + rng.choice(suffixes) for _ in range(60)
    ]
    assert_matches_reference(documents(spark, texts), 400, anchor_bytes=3000)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
