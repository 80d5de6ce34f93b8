"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from railtally.llm import secret_model
from tests.llm.corpus import documents, generate_prose, table

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

NON_SECRET_TOKENS = """
    getElementsByTagName ConcurrentModificationException internationalization MAX_RETRY_ATTEMPTS
    Donaudampfschifffahrt state-of-the-art-results org/apache/spark/sql/functions 4000123412341234
    sha256_checksum_of_file quarterly_report_2019-03-31 XMLHttpRequestUpload ________________
""".split()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = documents(spark, [generate_prose(rng, 300) for _ in range(50)])
    return secret_model.train(secret_model.generate_labelled_samples(docs))


def test_model_scores_reflect_training_labels(spark):
    samples = [
        ("abababab", True),
        ("aaaa bbbb é", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = secret_model.train(table(spark, samples, "token string, is_random boolean"))
    scores = spark.range(1).select(
        *(model.score(F.lit(token)) for token in ("baba", "aaa", "a"))
    )
    alternating_score, repeated_score, single_char_score = scores.first()
    assert alternating_score > 0 > repeated_score and single_char_score is None
