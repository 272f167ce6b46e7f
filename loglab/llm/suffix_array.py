"""Suffix array construction by Lyndon grouping, based on Baier, "Linear-time Suffix Sorting" (2016).

Each suffix has a context, initially its first symbol, and suffixes with the same context form a
group. Groups are processed in descending order. Processing a suffix appends its context to that of
its previous smaller suffix, which moves to a new group directly above its old one. After this
phase, each context is the longest Lyndon prefix of its suffix. The groups are then emitted in
ascending order, each sorted by the suffixes that follow its members' contexts. The algorithm needs
neither symbol renaming nor recursion.

Consecutive groups that are not adjacent in the text are independent, so each step processes as
many of them as possible in one vectorized batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from loglab.llm.arrays import changes

MIN_LOOKAHEAD = 128


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of an integer array's suffixes in lexicographic order; prefixes sort first."""
    # Positions are 1-based, with a sentinel at each end that is smaller than every symbol.
    rank = np.zeros(len(symbols) + 2, np.int32)
    order = np.empty(len(symbols) + 1, np.int32)
    for low, members, sort_keys, successors in reversed(
        list(_SuffixGroups(symbols).descend())
    ):
        high = low + len(members)
        order[low:high] = members = members[
            (sort_keys.astype(np.int64) << 32 | rank.take(successors)).argsort()
        ]
        rank.put(members, np.arange(low, high))
    return order[1:] - 1


class _SuffixGroups:
    """Suffix groups of a text, each stored as a range of slots and identified by its first slot.

    The contexts of unprocessed suffixes partition the text and form a doubly linked list through
    `left` and `right`.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        sort_order = np.argsort(symbols)
        group_offsets = np.concatenate(
            (
                (0,),
                np.flatnonzero(changes(symbols[sort_order])) + 1,
                (len(symbols) + 1,),
            )
        )
        positions = np.arange(len(symbols) + 2, dtype=np.int32)
        self.left = positions - 1
        self.right = positions + 1
        self.member = np.pad(sort_order.astype(np.int32) + 1, (1, 0))
        self.group, self.slot, self.end = (np.zeros_like(positions) for _ in range(3))
        self.group[self.member] = group_offsets[:-1].repeat(np.diff(group_offsets))
        self.slot[self.member] = positions[:-1]
        self.end[group_offsets[:-1]] = group_offsets[1:]

    def descend(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Process groups in descending order, yielding (first slot, members, sort keys, successors) per batch.

        A member's context may repeat consecutively. Its successor is the suffix after the last repeat,
        which belongs to a lower batch. Its sort key orders it by group and repeat count.
        """
        high, lookahead = len(self.member), MIN_LOOKAHEAD
        while high > 1:
            low = self._independent_from(high, lookahead)
            members = np.sort(self.member[low:high])
            groups = self.group.take(members)
            predecessors = self.left.take(members)

            # In a run of repeats, the first member's left neighbour is the run's previous smaller suffix.
            run_starts = (self.group.take(predecessors) < low).nonzero()[0]
            run_stops = np.concatenate((run_starts[1:], (len(members),)))
            parents = predecessors[run_starts]
            run_lengths = run_stops - run_starts
            successors = self.right.take(members[run_stops - 1])
            sort_keys = groups + (
                run_stops.repeat(run_lengths) - np.arange(1, len(members) + 1)
            ).astype(np.int32)
            yield low, members, sort_keys, successors.repeat(run_lengths)

            self.right.put(parents, successors)
            self.left.put(successors, parents)
            skip = int(parents[0] == 0)
            if len(parents) > skip:
                self._extend(parents[skip:], sort_keys[run_starts[skip:]])
            high, lookahead = low, max(2 * (high - low), MIN_LOOKAHEAD)

    def _independent_from(self, high: int, lookahead: int) -> int:
        """Return the lowest slot in the lookahead window from which no two groups up to `high` are adjacent in the text."""
        window_start = max(min(high - lookahead, self.group[self.member[high - 1]]), 1)
        members = self.member[window_start:high]
        groups = self.group.take(members)
        left_groups = self.group.take(self.left.take(members))
        max_deferred_group = np.minimum(groups, left_groups).max(
            where=groups != left_groups,
            initial=self.group[self.member[window_start - 1]],
        )
        return int(self.end[max_deferred_group])

    def _extend(self, parents: np.ndarray, sort_keys: np.ndarray) -> None:
        """Move the parents to the end of their groups and split them into new groups by sort key."""
        composite_keys = self.group.take(parents).astype(np.int64) << 32 | sort_keys
        sort_order = composite_keys.argsort()
        parents = parents[sort_order]
        composite_keys = composite_keys[sort_order]
        old_groups = composite_keys >> 32

        group_starts = changes(old_groups).nonzero()[0]
        n_moved = np.concatenate((group_starts[1:], (len(old_groups),))) - group_starts
        new_ends = self.end[old_groups[group_starts]] - n_moved
        self.end[old_groups[group_starts]] = new_ends
        target_slots = (new_ends - group_starts).repeat(n_moved) + np.arange(
            len(old_groups)
        )

        source_slots = self.slot.take(parents)
        self.member.put(source_slots, 0)
        displaced = self.member[target_slots]
        free_slots = source_slots[source_slots < new_ends.repeat(n_moved)]
        displaced = displaced[displaced > 0]
        self.member.put(free_slots, displaced)
        self.slot.put(displaced, free_slots)
        self.member[target_slots] = parents
        self.slot.put(parents, target_slots)

        group_starts = changes(composite_keys).nonzero()[0]
        sizes = (
            np.concatenate((group_starts[1:], (len(composite_keys),))) - group_starts
        )
        new_groups = target_slots[group_starts]
        self.end[new_groups] = new_groups + sizes
        self.group.put(parents, new_groups.repeat(sizes))
