"""Bit-sliced Hamming distance comparison of 64-bit fingerprints, 64 at a time.

Fingerprints are stored in transposed blocks: word `b` of a block holds bit `b` of its 64 lanes.
A single XOR compares one query bit against all lanes, and the per-lane distances accumulate in
bit-sliced counters that use one word per binary digit.
"""

from __future__ import annotations

import numpy as np

from loglab.llm.arrays import changes, concat_ranges

BITS = LANES = 64
PLANES_BETWEEN_CHECKS = 8
QUERY_BATCH_SIZE = 2048
ONE = np.uint64(1)
# Entry n has the n lowest bits set.
LOW_LANE_MASKS = np.array([2**n - 1 for n in range(LANES + 1)], np.uint64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into `planes[bit, block]`, zero-padding the last block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query against the lanes of its block selected by the `lanes` bitmask.

    Returns the indices of the queries with a match within Hamming distance `radius`, and the bitmasks
    of their matching lanes. The counters are biased to overflow exactly when a lane exceeds the
    radius, and a block is pruned once all its lanes have overflowed.
    """
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full(len(queries), LOW_LANE_MASKS[LANES * (bias >> digit & 1)])
        for digit in range(n_digits)
    ]
    query_indices = np.arange(len(queries))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[b][blocks] ^ -(queries >> np.uint64(b) & ONE) for b in (bit, bit + 1)
        )
        # Carry-save adder: add two planes into the lowest digit and propagate a single carry.
        partial_sum = low_diff ^ high_diff
        carry = low_diff & high_diff | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            query_indices, queries, blocks, lanes = (
                query_indices[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            counters = [counter[active] for counter in counters]
            if not len(active):
                break
    return query_indices, lanes


def find_component_roots(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within its bucket. Input must be sorted by bucket."""
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    bucket_starts = np.maximum.accumulate(np.where(changes(buckets), roots, 0))
    all_query_ids = np.flatnonzero(bucket_starts < roots)
    for batch_start in range(0, len(all_query_ids), QUERY_BATCH_SIZE):
        # Compare each fingerprint against the blocks holding the earlier fingerprints in its bucket.
        query_ids = all_query_ids[batch_start : batch_start + QUERY_BATCH_SIZE]
        first_blocks = bucket_starts[query_ids] // LANES
        n_blocks = (query_ids - 1) // LANES - first_blocks + 1
        query_ids, blocks = np.repeat(query_ids, n_blocks), concat_ranges(
            first_blocks, n_blocks
        )
        low, high = (
            np.clip(bound - blocks * LANES, 0, LANES)
            for bound in (bucket_starts[query_ids], query_ids)
        )
        hits, lanes = find_lanes_within_radius(
            planes,
            fingerprints[query_ids],
            blocks,
            LOW_LANE_MASKS[high] ^ LOW_LANE_MASKS[low],
            radius,
        )
        hit_indices, lane_indices = np.nonzero(_unpack_bits(lanes))
        roots = _union_pairs(
            roots,
            query_ids[hits][hit_indices],
            blocks[hits][hit_indices] * LANES + lane_indices,
        )
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.view(np.uint8).reshape(-1, BITS // 8), axis=1, bitorder="little"
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each (`left`, `right`) pair and return the updated roots."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
