"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993).

A tile pairs a run of tokens in a pattern with an identical run in a text. Tiles never overlap and
may appear in any order, so a passage still matches after its parts are reordered.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

from loglab.llm.arrays import GOLDEN_RATIO_64, window_coverage_mask

INVERSE_BASE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two hashed token sequences as (pattern start, text start, length) tuples.

    Repeatedly marks the longest match between unmarked tokens until no match of at least `min_match`
    tokens remains. Ties are broken by earliest position in the pattern, then in the text.
    """
    pattern_tokens = _MarkedTokens(pattern)
    # Only text spans covered by a minimum-length match can contain a tile. Keep one marked token
    # after each span as a separator so that matches cannot cross spans.
    candidate_mask = window_coverage_mask(
        _MarkedTokens(text).shared_with(pattern_tokens, min_match)[0],
        min_match,
        len(text),
    )
    text_positions = np.flatnonzero(candidate_mask | np.roll(candidate_mask, 1))
    text_tokens = _MarkedTokens(text[text_positions])
    text_tokens.free[:] = candidate_mask[text_positions]

    tiles = []
    lengths = range(min_match, min(len(pattern), len(text_positions)) + 1)
    while n_matching_lengths := bisect_left(
        lengths,
        True,
        key=lambda length: not len(text_tokens.shared_with(pattern_tokens, length)[0]),
    ):
        lengths, length = (
            lengths[: n_matching_lengths - 1],
            lengths[n_matching_lengths - 1],
        )
        text_starts, text_hashes = text_tokens.shared_with(pattern_tokens, length)
        for start, pattern_hash in zip(
            *pattern_tokens.shared_with(text_tokens, length)
        ):
            if pattern_tokens.is_free(start, length):
                window = pattern[start : start + length]
                matches = (
                    pos
                    for pos in text_starts[text_hashes == pattern_hash]
                    if text_tokens.is_free(pos, length) and text_tokens.has(pos, window)
                )
                if (match := next(matches, None)) is not None:
                    pattern_tokens.free[start : start + length] = text_tokens.free[
                        match : match + length
                    ] = False
                    tiles.append((int(start), int(text_positions[match]), length))
        lengths = lengths[: max(int(pattern_tokens.free.sum()) - min_match + 1, 0)]
    return tiles


class _MarkedTokens:
    """A token sequence with a mask of unmarked tokens (`free`) and prefix sums for O(1) window hashing."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.full(len(tokens), GOLDEN_RATIO_64).cumprod(), out=self.sums[1:]
        )
        self.unshift = np.full(len(tokens), INVERSE_BASE).cumprod()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of windows that contain no marked tokens."""
        cumulative_free = np.concatenate(((0,), self.free.cumsum()))
        starts = np.flatnonzero(
            cumulative_free[length:] - cumulative_free[:-length] == length
        )
        return (
            starts,
            (self.sums[starts + length] - self.sums[starts]) * self.unshift[starts],
        )

    def shared_with(
        self, other: _MarkedTokens, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `windows` whose hash matches an unmarked window in `other`."""
        (starts, hashes), other_hashes = self.windows(length), np.sort(
            other.windows(length)[1]
        )
        is_shared = other_hashes.searchsorted(hashes) < other_hashes.searchsorted(
            hashes, "right"
        )
        return starts[is_shared], hashes[is_shared]

    def is_free(self, start: int, length: int) -> bool:
        return bool(self.free[start : start + length].all())

    def has(self, start: int, window: np.ndarray) -> bool:
        return np.array_equal(self.tokens[start : start + len(window)], window)
