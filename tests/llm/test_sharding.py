"""Tests for shard assignment by size class against a min-heap reference that assigns one group at a time."""

import heapq
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglab.llm.queries import balanced_shards
from loglab.llm.sharding import assign_shards, allocate_groups, shard_documents
from tests.llm.corpora import (
    documents,
)
from tests.support import bag


def assign_shards_reference(sizes, n_shards):
    loads = [(0, shard) for shard in range(n_shards)]
    assignments = Counter()
    for size in sorted(sizes, reverse=True):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        assignments[size, shard] += 1
    return assignments


def assert_follows_the_schedule(rows, n_shards):
    """Assert that `(text, shard, slot)` rows match the reference assignment and have contiguous slots per shard."""
    sizes = Counter()
    shards_by_text = defaultdict(set)
    slots = defaultdict(list)
    for text, shard, slot in rows:
        sizes[text or ""] += len((text or "").encode()) + 8
        shards_by_text[text or ""].add(shard)
        slots[shard].append(slot)
    assert Counter(
        (sizes[text], *shards_by_text[text]) for text in sizes
    ) == assign_shards_reference(sizes.values(), n_shards)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.integers(0, 40) | st.integers(0, 3000), st.integers(1, 60), max_size=8
    ),
    st.integers(1, 7),
)
def test_allocation_by_size_class_matches_per_group_allocation(counts, n_shards):
    histogram = sorted(counts.items(), reverse=True)
    allocations = zip(
        histogram, allocate_groups(histogram, [(0, shard) for shard in range(n_shards)])
    )
    assignments = Counter(
        {
            (size, shard): n
            for (size, _), shard_counts in allocations
            for shard, n in shard_counts.items()
        }
    )
    assert assignments == assign_shards_reference(Counter(counts).elements(), n_shards)


def test_null_keys_share_a_shard_and_null_sizes_count_as_zero(spark):
    df = spark.createDataFrame(
        [(None, 2), (None, 2), ("a", 3), ("b", None), ("b", -1)],
        "name STRING, weight INT",
    )
    assigned_df = assign_shards(df, F.col("name"), F.col("weight"), 2)
    assert bag(assigned_df, "name", "shard") == {(None, 0): 2, ("a", 1): 1, ("b", 1): 2}


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, [])).collect() == []
