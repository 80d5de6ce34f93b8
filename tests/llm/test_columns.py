import operator
import random
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import functions as F

from railtally.llm import columns
from railtally.llm.hashing import shingle_sets, word_hashes
from railtally.llm.steps import CheckpointTables
from railtally.llm.tasks import map_groups
from tests.llm.corpus import table


def test_prefix_scan_computes_cumulative_sums_for_any_length(spark):
    arrays = [list(range(1, n + 1)) for n in (0, 1, 2, 3, 4, 5, 8, 9, 100)]
    df = table(spark, [(array,) for array in arrays], "values array<int>")
    actual = df.select(columns.prefix_scan(F.col("values"), operator.add)).collect()
    assert [row[0] for row in actual] == [list(accumulate(array)) for array in arrays]


def test_sliding_windows_handle_arrays_shorter_and_longer_than_window(spark):
    arrays = [list(range(n)) for n in range(7)]
    widths = (1, 2, 5)
    df = table(spark, [(array,) for array in arrays], "values array<int>")
    actual = df.select(
        *(
            columns.map_sliding_windows(F.col("values"), width, F.array)
            for width in widths
        )
    )
    for array, row in zip(arrays, actual.collect(), strict=True):
        for width, windows in zip(widths, row):
            assert windows == [
                array[i : i + width] for i in range(len(array) - width + 1)
            ]


def test_merge_spans_returns_contiguous_covered_ranges(spark):
    rng = random.Random(1)
    cases = [
        [(start := rng.randrange(40), start + rng.randint(1, 9)) for _ in range(n % 8)]
        for n in range(80)
    ]
    df = table(spark, [(case,) for case in cases], f"spans {columns.SPANS_TYPE}")
    for case, (actual,) in zip(
        cases, df.select(columns.merge_spans(F.col("spans"))).collect()
    ):
        covered = sorted({pos for start, stop in case for pos in range(start, stop)})
        runs = (
            list(run) for _, run in groupby(enumerate(covered), lambda p: p[1] - p[0])
        )
        assert list(map(tuple, actual)) == [(run[0][1], run[-1][1] + 1) for run in runs]


def test_word_hashes_match_only_for_equal_words():
    stem = b"abcdefghij" * 5
    variants = [
        stem[:n] + suffix for n in range(1, 50) for suffix in (b"", b"\0", "é".encode())
    ]
    lower, blank, upper = word_hashes(
        [b" ".join(variants), b" \n", b"\t".join(variants).upper()]
    )
    assert len(set(lower)) == len(variants) and len(blank) == 0
    assert list(lower) == list(upper)


def test_short_texts_produce_single_shingle():
    sets = list(
        shingle_sets([b"", b"a", b"a b", b"b a", b"a b c", b"a a a a a"], width=3)
    )
    assert [len(shingles) for shingles in sets] == [0, 1, 1, 1, 1, 1]
    assert len({shingles[0] for shingles in sets[1:]}) == 5


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def count_group_rows(rows, groups):
        yield pa.record_batch({"n": [len(rows[group]) for group in groups]})

    keyed_df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    actual = map_groups(keyed_df, ["key"], count_group_rows, "n long").collect()
    assert sorted(n for (n,) in actual) == list(range(1, 40, 2))


def test_checkpoint_preserves_session_config_and_allows_recomputation(spark):
    original_conf = spark.conf.getAll
    counts = spark.range(100).groupBy(F.col("id") % 7).count()
    with CheckpointTables(spark) as checkpoints:
        assert sorted(checkpoints.keep(counts).collect()) == sorted(counts.collect())
    assert spark.conf.getAll == original_conf
