"""Quality filtering of documents whose text statistics are outliers for their language and source.

Two base rules reject texts that are too short or too repetitive to evaluate. Each remaining
document is converted to a feature vector and rejected if its Mahalanobis distance from a minimum
covariance determinant (MCD) estimate exceeds a threshold. Implemented entirely in Spark SQL.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm import robust_covariance
from railtally.llm.columns import (
    document_key,
    evaluate_once,
    merge_spans,
    map_sliding_windows,
    span,
    unique_column_name,
    text_or_empty,
    total_length,
)
from railtally.llm.steps import CheckpointTables, broadcast_if_small, disable_broadcast
from railtally.operators.summaries import summarize

REPEAT_WINDOW = 5

# Maps each feature expression to its scale: the smallest difference that matters for quality.
# Square roots stabilize the variance of proportions. The last is Herdan's C (vocabulary richness).
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.03,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated windows. ``strata`` lists the columns used
    to group documents for comparison. A stratum with fewer than ``min_stratum`` distinct vectors
    falls back to its parent (dropping the last column), and ultimately to the whole corpus.
    ``support`` is the fraction of a stratum assumed to be inliers. ``confidence`` is the fraction
    of normally distributed points that would pass the distance threshold.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    strata: Sequence[str] = ("lang", "source")
    min_stratum: int = 100
    support: float = 0.75
    confidence: float = 0.9999


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``base_failed``, ``distance`` and ``kept``.

    Null or empty texts have zero counts and fail the base rules. Rows that fail the base rules
    have a null distance. A null language or source forms its own group. Duplicates are removed
    before fitting so they cannot bias the estimate, and identical rows get identical results. Ids
    may be null or duplicated, other columns are ignored, and empty input returns an empty result.
    """
    return (
        _with_quality_flags(docs, rules).select("key.doc_id", "*").drop("key", "cell")
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving duplicates and all columns."""
    key_col = unique_column_name(docs, "rejected")
    rejected = (
        _with_quality_flags(docs, rules)
        .filter("NOT kept")
        .select(F.struct("key", "cell").alias(key_col))
    )
    join_key = F.struct(document_key().alias("key"), _stratum_key(rules).alias("cell"))
    return docs.join(
        disable_broadcast(rejected), join_key == F.col(key_col), "left_anti"
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for the full ``text``, which must not be null.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points: ``n_capitals``
    are uppercase, ``n_non_letters`` are not letters and ``n_symbols`` are in ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a 5-gram that occurs more than once in the text.
    """

    def build_counts(parts: Column, hashes: Column) -> Column:
        def count_chars_excluding(pattern: str) -> Column:
            return F.length(F.regexp_replace(parts["notable"], pattern, ""))

        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars_excluding("[^#*$%&|<>]+"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words, hashes),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "n_lines": F.size(lines),
            "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}\x09-\x0D]+"),
            "n_capitals": count_chars_excluding(r"\P{Lu}+"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_statistics(parts: Column) -> Column:
        hashes = F.transform(
            parts["words"], lambda word: F.xxhash64(word.cast("binary"))
        )
        return evaluate_once(
            hashes, lambda word_hashes: build_counts(parts, word_hashes)
        )

    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    # Strip spaces and lowercase or caseless letters: they are most of a text but in no counted class.
    stripped = F.regexp_replace(text, r"[\p{Ll} \p{Lo}]+", "")
    parts = F.struct(
        words.alias("words"), lines.alias("lines"), stripped.alias("notable")
    )
    return evaluate_once(parts, compute_statistics)


def _count_repeat_words(words: Column, hashes: Column) -> Column:
    """Count words in repeated n-grams, prefiltering cheaply by hash before comparing the text."""

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(ordered: Column) -> Column:
            def is_duplicate(item: Column, i: Column) -> Column:
                return key(item).isin(
                    key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
                )

            return F.filter(ordered, is_duplicate)

        return evaluate_once(F.sort_array(items), keep_adjacent_duplicates)

    def extract_ngram(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(ngram_hashes: Column) -> Column:
        packed = F.transform(
            ngram_hashes, lambda value, start: F.shiftleft(value, 32) + start
        )
        candidates = find_duplicates(packed, lambda value: F.shiftright(value, 32))
        repeated = find_duplicates(
            F.transform(candidates, extract_ngram), lambda ngram: ngram["text"]
        )
        spans = F.transform(
            repeated["start"], lambda start: span(start, start + REPEAT_WINDOW)
        )
        has_repeats = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
        return F.when(has_repeats, total_length(merge_spans(spans))).otherwise(0)

    return evaluate_once(
        map_sliding_windows(hashes, REPEAT_WINDOW, F.xxhash64), count_covered_words
    )


def _stratum_key(rules: QualityRules) -> Column:
    """Return the ``strata`` column values as an array. Each prefix identifies a stratum."""
    return F.array(*(F.col(name).cast("string") for name in rules.strata)).cast(
        "array<string>"
    )


def _with_quality_flags(docs: DataFrame, rules: QualityRules) -> DataFrame:
    result_tables = CheckpointTables(docs.sparkSession)
    keyed = docs.select(
        document_key().alias("key"),
        _stratum_key(rules).alias("cell"),
        text_or_empty().alias("text"),
    )
    stats = result_tables.keep(
        keyed.select("key", "cell", F.inline(F.array(text_statistics(F.col("text")))))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    feature_vector = F.array(
        *(F.expr(feature) / scale for feature, scale in FEATURES.items())
    )
    features = stats.withColumns(
        {"base_failed": base_failed, "point": F.when(~base_failed, feature_vector)}
    )

    with CheckpointTables(docs.sparkSession) as checkpoints:
        vectors = features.filter(~base_failed).select("cell", "point").distinct()
        models = result_tables.keep(
            _fit_stratum_models(checkpoints.keep(vectors), rules, checkpoints)
        )
    model_bytes = models.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0

    max_distance = (
        robust_covariance.chi_square_quantile(rules.confidence, len(FEATURES)) ** 0.5
    )
    return (
        features.join(broadcast_if_small(models, model_bytes), "cell", "left")
        .withColumn(
            "distance", F.sqrt(robust_covariance.squared_mahalanobis(len(FEATURES)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
        .withColumn("distance", F.round("distance", 4))
        .drop("point", "centre", "precision")
    )


def _fit_stratum_models(
    vectors: DataFrame, rules: QualityRules, checkpoints: CheckpointTables
) -> DataFrame:
    """Return, for each ``cell``, the model of its most specific stratum with enough vectors."""
    prefixes = (F.slice("cell", 1, length) for length in range(len(rules.strata) + 1))
    stratum = F.explode(F.array(*prefixes)).alias("stratum")
    cells = summarize(vectors, ["cell"], n=F.count("*")).select("cell", "n", stratum)
    eligible_strata = summarize(cells, ["stratum"], n=F.sum("n")).filter(
        (F.col("n") >= rules.min_stratum) | (F.size("stratum") == 0)
    )
    models = robust_covariance.fit(
        vectors.select("point", stratum), len(FEATURES), checkpoints, rules.support
    )
    candidates = cells.join(
        models.join(eligible_strata, "stratum", "left_semi"), "stratum"
    )
    most_specific = F.max_by(F.struct("centre", "precision"), F.size("stratum"))
    return summarize(candidates, ["cell"], model=most_specific).select(
        "cell", "model.*"
    )
