"""Benchmark contamination detection for training documents, using winnowing in pure Spark SQL.

Every word k-gram is hashed, and the minimum of each w consecutive hashes is kept as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). Two texts that share k + w - 1 consecutive words then share
a fingerprint at the same offset in those words. Document and benchmark fingerprints are joined,
and each match (seed) is extended in both directions by comparing the actual words, so hash
collisions don't affect the result.

A Bloom filter of the benchmark fingerprints discards most document fingerprints during the scan.
The rest carry their surrounding words as context, so matching never shuffles the full text.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.columns import (
    SPANS_TYPE,
    document_key,
    evaluate_once,
    merge_spans,
    index_range,
    map_sliding_windows,
    span,
    unique_column_name,
    text_or_empty,
    total_length,
)
from railtally.llm.sieve import Sieve
from railtally.llm.steps import CheckpointTables, broadcast_if_small, disable_broadcast
from railtally.operators.summaries import summarize

WINDOW = 10

# Words are delimited by ASCII control characters, space and punctuation. Java matches an explicit
# character list about three times as fast as the five equivalent ranges.
_WORD_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_WORD_PATTERN = "[^{}]+".format(
    "".join(f"\\x{ord(separator):02X}" for separator in _WORD_SEPARATORS)
)

# Longer k-grams give fewer false-positive candidates; shorter ones give fewer fingerprints.
_KGRAM_RATIO = 0.7


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched word ``spans``, ``n_hit`` and ``item_ids`` per row.

    ``benchmark`` has ``item_id`` and ``text``. Words are sequences of ASCII letters, digits and
    non-ASCII characters, compared ignoring ASCII case. A word is a hit if it is part of a match
    with ``window`` consecutive words of an item, or with the whole of a shorter item. ``item_ids``
    holds the distinct IDs of those items as sorted strings.

    Null or empty text has no words, in either input. An item with a null ID produces hits but isn't
    listed. Each row is evaluated on its own text, even if its ID is null or duplicated. Other
    columns are ignored. Empty ``docs`` gives no rows, and an empty ``benchmark`` gives no hits.
    """
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    word_counts = docs.select(document_key().alias("key"), n_words.alias("n_words"))
    matches = summarize(
        _find_matching_spans(docs, benchmark, window),
        ["key"],
        spans=merge_spans(F.collect_set("run")),
        item_ids=F.sort_array(F.collect_set("item_id")),
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        spans.alias("spans"),
        total_length(spans).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a hit, preserving all columns.

    Only rows that match a Bloom filter of the contaminated text hashes are shuffled.
    """
    key_col = unique_column_name(docs, "contaminated")
    matched_keys = (
        _find_matching_spans(docs, benchmark, window)
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    checkpointed = CheckpointTables(docs.sparkSession).keep(matched_keys)
    is_candidate = Sieve.of(checkpointed, F.col(key_col)["text_hash"]).passes(
        document_key()["text_hash"]
    )
    candidates = docs.filter(is_candidate)
    false_positives = candidates.join(
        disable_broadcast(checkpointed), document_key() == F.col(key_col), "left_anti"
    )
    return docs.filter(~is_candidate).union(false_positives)


def winnow_fingerprints(word_hashes: Column, guarantee: int) -> Column:
    """Return the ``fingerprint`` and word position ``at`` of each k-gram selected by winnowing.

    Any ``guarantee`` consecutive words contain a fingerprint that depends only on those words.
    Ties are broken by taking the leftmost hash.
    """
    k = math.ceil(guarantee * _KGRAM_RATIO)

    def select_fingerprints(hashes: Column) -> Column:
        def make_seed(position: Column) -> Column:
            return F.struct(hashes[position].alias("fingerprint"), position.alias("at"))

        if k == guarantee:
            return F.transform(index_range(F.size(hashes)), make_seed)
        # Pack the position into the low 32 bits so that it can be recovered from the minimum.
        packed = F.transform(hashes, lambda value, i: F.shiftleft(value, 32) + i)
        minima = F.array_distinct(
            map_sliding_windows(packed, guarantee - k + 1, F.least)
        )
        return F.transform(
            minima, lambda x: make_seed(x.bitwiseAND(0xFFFFFFFF).cast("int"))
        )

    return evaluate_once(
        map_sliding_windows(word_hashes, k, F.xxhash64), select_fingerprints
    )


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word.cast("binary")))


def _words() -> Column:
    """Tokenize ``text``, lowercasing A-Z and replacing separators with spaces in a single pass."""
    normalized = F.translate(
        text_or_empty(),
        string.ascii_uppercase + _WORD_SEPARATORS,
        string.ascii_lowercase + " " * len(_WORD_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _find_matching_spans(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the document ``key``, ``item_id`` and word span (``run``) of each long enough match."""
    if window < 1:
        raise ValueError("window must be at least 1")
    item_seeds = CheckpointTables(docs.sparkSession).keep(
        _benchmark_fingerprints(benchmark, window)
    )
    n_bytes, guarantees = item_seeds.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + 32 * window),
        F.collect_set("guarantee"),
    ).first()
    bloom_filter = Sieve.of(item_seeds, F.col("fingerprint"))

    def extract_seeds(words: Column) -> Column:
        def all_fingerprints(hashes: Column) -> Column:
            return F.concat(
                *(
                    winnow_fingerprints(hashes, length)
                    for length in guarantees or [window]
                )
            )

        seeds = evaluate_once(_hash_words(words), all_fingerprints)
        filtered_seeds = F.filter(
            seeds, lambda seed: bloom_filter.passes(seed["fingerprint"])
        )
        return _with_context(filtered_seeds, words, window)

    doc_seeds = docs.select(document_key().alias("key"), "text").select(
        "key", F.inline(evaluate_once(_words(), extract_seeds))
    )
    n_left, n_right = (
        _common_prefix_length(F.col(f"context.{side}"), F.col(f"item_context.{side}"))
        for side in ("before", "after")
    )
    candidates = doc_seeds.join(
        broadcast_if_small(item_seeds, n_bytes or 0), "fingerprint"
    )
    return candidates.filter(n_left + n_right >= F.col("needed")).select(
        "key", "item_id", span(F.col("at") - n_left, F.col("at") + n_right).alias("run")
    )


def _benchmark_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's fingerprints with their context and minimum match length (``needed``).

    An item shorter than the window needs a lower guarantee threshold. Each threshold in use costs a
    pass over the documents' words, so they are limited to the window size and its repeated halvings.
    """
    guarantees = [window >> shift for shift in range(window.bit_length())]
    items = benchmark.select(F.col("item_id").cast("string"), _words().alias("words"))
    n_words = F.size("words")
    items = items.withColumns(
        {
            "needed": F.least(n_words, F.lit(window)),
            "guarantee": F.coalesce(
                *(F.when(n_words >= length, length) for length in guarantees)
            ),
        }
    )

    def extract_seeds(words: Column) -> Column:
        cases = (
            F.when(
                F.col("guarantee") == length,
                winnow_fingerprints(_hash_words(words), length),
            )
            for length in guarantees
        )
        return _with_context(F.coalesce(*cases), words, window)

    item_seeds = items.select(
        "item_id",
        "needed",
        "guarantee",
        F.inline(evaluate_once(F.col("words"), extract_seeds)),
    )
    return item_seeds.drop("at").withColumnRenamed("context", "item_context").distinct()


def _with_context(seeds: Column, words: Column, window: int) -> Column:
    """Add each seed's context words: ``before`` (nearest first) and ``after`` (starting at the seed).

    One window in each direction is enough, because every window of a longer match has its own seed.
    """

    def add_context(seed: Column) -> Column:
        position = seed["at"]
        n_before = F.least(position, F.lit(window))
        before = F.slice(words, position - n_before + 1, n_before)
        after = F.slice(words, position + 1, window)
        context = F.struct(F.reverse(before).alias("before"), after.alias("after"))
        return seed.withField("context", context)

    return F.transform(seeds, add_context)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    is_equal = F.array_append(
        F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
    )
    return F.array_position(is_equal, False).cast("int") - 1
