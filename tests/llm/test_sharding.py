import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railtally.llm.sharding import (
    assign_shards,
    find_shard_boundaries,
    find_min_capacity,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def make_boundary_lookup(sizes):
    offsets = [0, *accumulate(sizes)]
    return lambda pos: (
        offsets[bisect_right(offsets, pos) - 1],
        offsets[bisect_left(offsets, pos)],
    )


def assert_well_formed(rows):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 16
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=9), st.integers(1, 4))
def test_boundaries_minimise_max_shard_size(sizes, n_shards):
    def get_max_shard_size(boundaries):
        return max(b - a for a, b in pairwise([0, *boundaries, sum(sizes)]))

    offsets = [0, *accumulate(sizes)]
    boundary_lookup = make_boundary_lookup(sizes)
    capacity = find_min_capacity(boundary_lookup, sum(sizes), n_shards)
    boundaries = find_shard_boundaries(boundary_lookup, sum(sizes), n_shards, capacity)
    assert capacity == min(
        map(get_max_shard_size, combinations_with_replacement(offsets, n_shards - 1))
    )
    assert (
        set(boundaries) <= set(offsets)
        and boundaries == sorted(boundaries)
        and get_max_shard_size(boundaries) == capacity
    )


@pytest.mark.parametrize("n_copies", [2, 3000])
def test_partial_block_scan_finds_same_capacity_as_full_scan(spark, n_copies):
    rng = random.Random(2)
    texts = [generate_prose(rng, rng.randint(2, 40)) for _ in range(6000)] + [
        "a hot text " * 9
    ] * n_copies
    sharded = assign_shards(documents(spark, texts), 7)
    rows = sharded.withColumn("group", F.xxhash64("text")).collect()
    assert_well_formed(rows)

    size_by_group = Counter()
    size_by_shard = Counter()
    for row in rows:
        size_by_group[row.group] += row.size
        size_by_shard[row.shard] += row.size
    sizes = [size for _, size in sorted(size_by_group.items())]
    assert max(size_by_shard.values()) == find_min_capacity(
        make_boundary_lookup(sizes), sum(sizes), 7
    )
    assert sorted(size_by_shard) == list(range(7))
    shards_in_hash_order = [
        row.shard for row in sorted(rows, key=lambda row: row.group)
    ]
    assert len(rows) == len(texts) and shards_in_hash_order == sorted(
        shards_in_hash_order
    )


def test_assigns_shard_and_slot_to_every_edge_case_row(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, "twice", "twice", "no id"]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(7), 7, 7, None], None, None)
    )
    sharded = assign_shards(docs, 40)
    rows = sharded.collect()
    assert_well_formed(rows)
    assert len(rows) == len(texts) and sorted(sharded.columns) == sorted(docs.columns)
    assert {(row.rank, row.part) for row in rows} == {("rank", "part")}
    assert assign_shards(docs.limit(0), 40).collect() == []
    assert {row.shard for row in assign_shards(docs, 1).collect()} == {0}


def test_writes_shards_in_slot_order_regardless_of_partitioning(spark, tmp_path):
    docs = documents(spark, [f"text {n % 150}" for n in range(200)])
    write_shards(assign_shards(docs.repartition(5), 3), str(tmp_path / "shards"))
    expected = assign_shards(docs, 3).sort("shard", "slot").select("doc_id").collect()
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [row.doc_id for row in expected]
