"""Tests for SimHash fingerprints, bit-sliced comparison and near-duplicate grouping against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loglab.llm.bit_slices import LANES, to_bit_planes, find_lanes_within_radius
from loglab.llm.queries import simhash_groups
from loglab.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import bag


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def components_of_all_pairs(fingerprints, radius):
    return components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= radius
        ),
    )


def groups_by_brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = components_of_all_pairs({value for _, value in fingerprints}, 3)
    return [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if n is not None and other in groups[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def generate_fingerprint_chains(seed, size, mutable_bits):
    """Generate fingerprints by chaining random bit flips, so many pairs fall just inside or outside the Hamming radius."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < size:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(mutable_bits, rng.randint(1, 7)))
        )
    return sorted(set(fingerprints))


def near_duplicate_rows():
    original = generate_text("original", 1500)
    rows = [(100 - n, f"{original} {generate_text(n, n)}") for n in range(40)]
    rows += [(n, generate_text(n % 5, 30)) for n in range(30)]
    return [
        *rows,
        (200, "One two"),
        (201, "one\t\nTWO "),
        (202, "É a b"),
        (203, "é a b"),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_counters_match_popcount(radius):
    fingerprints = np.array(
        generate_fingerprint_chains(radius, 200, range(64))[: 2 * LANES], np.uint64
    )
    queries = fingerprints.repeat(2)
    blocks = np.tile([0, 1], len(fingerprints))
    hits, lanes = find_lanes_within_radius(
        to_bit_planes(fingerprints),
        queries,
        blocks,
        np.full(len(queries), 2**64 - 1),
        radius,
    )
    match_masks = np.zeros(len(queries), np.uint64)
    match_masks[hits] = lanes
    expected = [
        (a ^ b).bit_count() <= radius
        for a in fingerprints.tolist()
        for b in fingerprints.tolist()
    ]
    assert (
        np.unpackbits(match_masks.view(np.uint8), bitorder="little").tolist()
        == expected
    )


@pytest.mark.parametrize("radius, bucket_size", [(3, 4096), (3, 100), (1, 100)])
def test_connected_components_match_all_pairs_regardless_of_bucket_size(
    spark, radius, bucket_size
):
    fingerprints = generate_fingerprint_chains(
        1, 500, range(64)
    ) + generate_fingerprint_chains(2, 500, range(0, 64, 3))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = build_fingerprint_edges(
        spark.createDataFrame(zip(signed), "fingerprint BIGINT"), radius, bucket_size
    ).collect()
    assert components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == components_of_all_pairs(fingerprints, radius)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = near_duplicate_rows()
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    expected = {
        (doc_id, value)
        for doc_id, value, min_doc_id in groups_by_brute_force(rows)
        if doc_id == min_doc_id
    }
    assert Counter(
        (row.doc_id, fingerprint(row.text)) for row in deduplicated
    ) == Counter(expected)
    assert_clashing_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
