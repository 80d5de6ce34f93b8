import pytest
from pyspark.sql import functions as F

from railtally.llm import sieve
from railtally.llm.sieve import Sieve


def pass_rate(bloom_filter, df):
    return df.filter(bloom_filter.passes(F.xxhash64("id"))).count() / df.count()


@pytest.mark.parametrize(
    ("max_bytes", "strangers"), [(1 << 20, 0.003), (8192, 0.015), (8, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_bytes, strangers
):
    monkeypatch.setattr(sieve, "MAX_BYTES", max_bytes)
    bloom_filter = Sieve.of(spark.range(3000), F.xxhash64("id"))
    assert len(bloom_filter.bits) <= max_bytes
    assert pass_rate(bloom_filter, spark.range(3000)) == 1
    assert pass_rate(bloom_filter, spark.range(3000, 50_000)) <= strangers


@pytest.mark.parametrize("n_rows", [0, 3])
def test_bloom_filter_from_null_or_empty_input_matches_nothing(spark, n_rows):
    bloom_filter = Sieve.of(spark.range(n_rows), F.lit(None).cast("long"))
    assert pass_rate(bloom_filter, spark.range(1000)) == 0
