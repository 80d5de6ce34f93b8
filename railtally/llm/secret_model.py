"""Classify tokens as random strings or ordinary identifiers with two character-level Markov models.

Each model gives the probability of a character given the previous one. A token's score is the mean
log-likelihood ratio of its transitions, and is positive when the random model fits better.
Counting and scoring run in Spark SQL; only the counts, bounded by the alphabet size, are collected.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.columns import (
    constant_array,
    evaluate_once,
    index_range,
    text_or_empty,
)

# Token characters grouped by class, covering identifiers and standard and URL-safe base64.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/_-",
)
TOKEN_CHARACTERS = "A-Za-z0-9+/_-"

# Common words in identifiers, so the model can learn identifiers even from a prose-only corpus.
PROGRAMMING_TERMS = """
    abstract access account adapter address application array authentication background buffer
    builder cache callback change check class client column command component configuration
    connection content context controller count create current customer database default delete
    description directory display document download element engine environment error event exception
    execute export factory field file filter format function get global group handler header image
    import index information input instance interface item job key language layout length library
    license list listener load location manager mapping maximum memory message method module name
    network node number object option order output package parameter parse path policy position
    process project property provider public query queue read record region remove request
    resource response result schema security server service session settings size source status
    stream string system table target template test thread timeout type update user validate value
    version view window worker write
""".split()

# Characters commonly repeated in separator lines or placeholder values.
_FILLER_CHARS = "_-+/xX0"

Transition = tuple[str, str]

_CHAR_TO_CLASS = {
    character: members for members in CHARACTER_CLASSES for character in members
}
_CODE_POINTS = range(ord(min(_CHAR_TO_CLASS)), ord(max(_CHAR_TO_CLASS)) + 1)

# Interpolation weight of the character-class model. This smoothing keeps words in languages absent
# from the training data from scoring as random.
_CLASS_MODEL_WEIGHT = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of every transition between two token characters."""

    log_ratios: Mapping[Transition, float]

    def score(self, token: Column) -> Column:
        """Return the mean log ratio in nats for a string of token characters; null at length 1."""
        characters = [chr(code) for code in _CODE_POINTS]
        ratios = (
            self.log_ratios.get(pair, 0) for pair in product(characters, repeat=2)
        )
        table = constant_array([round(ratio, 3) for ratio in ratios], "double")
        total = F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, index: acc + table[index],
        )
        return F.try_divide(total, F.length(token) - 1)


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on samples with ``token`` and ``is_random`` columns.

    Rows with a null are ignored, and characters outside the token alphabet are stripped. A label
    with no samples gets a uniform distribution over character classes.
    """
    token = F.regexp_replace("token", f"[^{TOKEN_CHARACTERS}]+", "")
    transitions = samples.filter(F.col("is_random").isNotNull()).select(
        "is_random", F.explode(_transition_indices(token)).alias("cell")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, index, n in (
        transitions.groupBy("is_random", "cell").count().collect()
    ):
        first, second = divmod(index, len(_CODE_POINTS))
        counts[is_random][chr(_CODE_POINTS[first]), chr(_CODE_POINTS[second])] = n
    random = _estimate_transition_probabilities(counts[True])
    ordinary = _estimate_transition_probabilities(counts[False])
    return RandomnessModel(
        {pair: math.log(random[pair] / ordinary[pair]) for pair in random}
    )


def generate_labelled_samples(
    docs: DataFrame, n_documents: int = 2000, n_random: int = 5000
) -> DataFrame:
    """Generate synthetic samples for ``train`` when no hand-labelled data is available.

    Negative samples are identifiers in common naming styles, built from programming terms and the
    words of about ``n_documents`` documents sampled by hash. Positive samples are ``n_random``
    digests, each in the encodings commonly used for secret keys.
    """
    spark = docs.sparkSession
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", text_or_empty()), max(docs.count(), 1))
        < n_documents
    )
    doc_words = docs.filter(is_sampled).select(
        F.regexp_extract_all(text_or_empty(), F.lit("[A-Za-z]+"), 0).alias("words")
    )
    vocabulary = F.split(F.lit(" ".join(PROGRAMMING_TERMS)), " ")
    sampled_terms = F.transform(
        index_range(F.lit(64)),
        lambda i: vocabulary[F.pmod(F.xxhash64("id", i), len(PROGRAMMING_TERMS))],
    )
    seeds = spark.range(n_random)
    negatives = doc_words.union(seeds.select(sampled_terms)).select(
        F.explode(evaluate_once(F.col("words"), _names))
    )
    positives = seeds.select(
        F.explode(_digest_encodings(F.sha2(F.col("id").cast("string"), 256)))
    )
    labelled = negatives.select("*", F.lit(False)).union(
        positives.select("*", F.lit(True))
    )
    return labelled.toDF("token", "is_random")


def _names(words: Column) -> Column:
    """Build one identifier per three words, adding filler characters, a number or a date to some."""

    def build_identifier(i: Column) -> Column:
        phrase = F.lower(F.concat_ws(" ", F.slice(words, 3 * i + 1, 3)))
        number = F.pmod(F.xxhash64(phrase), 20_000).cast("int")
        filler = F.substring(F.lit(_FILLER_CHARS), number % len(_FILLER_CHARS) + 1, 1)

        def join_words(text: Column, separator: str) -> Column:
            return F.replace(text, F.lit(" "), F.lit(separator))

        styles = [
            join_words(phrase, ""),
            join_words(phrase, "_"),
            join_words(phrase, "-"),
            join_words(phrase, "/"),
            F.concat(F.repeat(filler, 6), join_words(phrase, "")),
            join_words(F.upper(phrase), "_"),
            join_words(F.initcap(phrase), ""),
            F.concat(join_words(F.initcap(phrase), ""), number.cast("string")),
            F.concat_ws(
                "_",
                join_words(phrase, "_"),
                F.date_from_unix_date(number).cast("string"),
            ),
        ]
        return F.elt(i % len(styles) + 1, *styles)

    return F.transform(index_range((F.size(words) / 3).cast("int")), build_identifier)


def _digest_encodings(digest: Column) -> Column:
    """Return hex, base64, URL-safe base64 and alphanumeric forms of a digest, with case variants."""
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    return F.array(
        digest,
        F.upper(F.substring(digest, 1, 32)),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )


def _transition_indices(token: Column) -> Column:
    """Return the index of each character bigram in the flattened transition matrix."""
    char_codes = F.transform(
        F.split(token, ""), lambda character: F.ascii(character) - _CODE_POINTS.start
    )
    return evaluate_once(
        char_codes,
        lambda codes: F.transform(
            index_range(F.size(codes) - 1),
            lambda i: codes[i] * len(_CODE_POINTS) + codes[i + 1],
        ),
    )


def _estimate_transition_probabilities(
    counts: Counter[Transition],
) -> dict[Transition, float]:
    """Estimate transition probabilities from counts, interpolated with a character-class model."""
    char_totals = Counter()
    class_totals = Counter()
    class_counts = Counter()
    for (first, second), n in counts.items():
        char_totals[first] += n
        class_totals[_CHAR_TO_CLASS[first]] += n
        class_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += n

    def estimate_probability(first: str, second: str) -> float:
        source = _CHAR_TO_CLASS[first]
        target = _CHAR_TO_CLASS[second]
        class_prob = (class_counts[source, target] + 1) / (
            class_totals[source] + len(CHARACTER_CLASSES)
        )
        backoff_prob = class_prob / len(target)
        bigram_prob = (counts[first, second] + backoff_prob) / (char_totals[first] + 1)
        return (
            _CLASS_MODEL_WEIGHT * backoff_prob + (1 - _CLASS_MODEL_WEIGHT) * bigram_prob
        )

    return {
        pair: estimate_probability(*pair) for pair in product(_CHAR_TO_CLASS, repeat=2)
    }
