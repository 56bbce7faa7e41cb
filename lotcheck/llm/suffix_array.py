"""Suffix array construction by grouping suffixes on their longest Lyndon prefix.

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction"
(2016), which needs no recursion or renaming. Its steps are sequential, so the work is vectorized
across many short texts (segments): each step processes one group from every segment.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lotcheck.llm.arrays import parent_indices, concat_ranges, runs

# Three positions fit into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1


class _LyndonStep(NamedTuple):
    """One finalized group per segment. Its members form chains that repeat the group's prefix."""

    slots: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    chain_lengths: np.ndarray
    after_chains: np.ndarray


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is its first slot in the suffix array.

    Member lists are written once, at group creation; stale entries are filtered out on read.
    """

    def __init__(self, text: np.ndarray, segment_offsets: np.ndarray) -> None:
        self.of, self.size, self.ending_at, self._list_start, self._list_length = (
            np.empty((5, len(text)), np.int64)
        )
        self._lists = np.empty(2 * len(text), np.int64)
        self._listed = 0
        segment_orders = [
            start + text[start:end].argsort(kind="stable")
            for start, end in pairwise(segment_offsets)
        ]
        order = np.concatenate(segment_orders)
        self._make(
            (parent_indices(segment_offsets) << 8 | text[order]) << _POSITION_BITS
            | order,
            np.arange(len(text)),
        )

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated suffixes of the given groups, each group in text order."""
        lengths = self._list_length[group_ids]
        candidates = self._lists[concat_ranges(self._list_start[group_ids], lengths)]
        return candidates[self.of[candidates] == group_ids.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups just above their old ones, by ascending repeat count."""
        keys = (
            self.of[suffixes] << _POSITION_BITS | repeat_counts
        ) << _POSITION_BITS | suffixes
        # The keys are already ordered by segment, which the stable sort takes advantage of.
        keys.sort(kind="stable")
        starts, num_moved = runs(keys >> 2 * _POSITION_BITS)
        old_groups = keys[starts] >> 2 * _POSITION_BITS
        self.size[old_groups] = num_remaining = self.size[old_groups] - num_moved
        self.ending_at[old_groups + np.maximum(num_remaining, 1) - 1] = old_groups
        self._make(keys, concat_ranges(old_groups + num_remaining, num_moved))

    def _make(self, keys: np.ndarray, slots: np.ndarray) -> None:
        starts, sizes = runs(keys >> _POSITION_BITS)
        group_ids = slots[starts]
        suffixes = keys & MAX_BYTES
        self.of[suffixes] = group_ids.repeat(sizes)
        self.size[group_ids] = self._list_length[group_ids] = sizes
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._list_start[group_ids] = self._listed + starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def build_suffix_arrays(text: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
    """Return the positions of ``text``, sorted by suffix within each segment.

    Segment ``i`` is ``text[segment_offsets[i]:segment_offsets[i + 1]]``.
    """
    if len(text) > MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes can be sorted at once")
    # Ranks start at 1; 0 is reserved for the empty suffix at the end of each segment.
    rank = np.zeros(len(text) + 1, np.int64)
    for step in reversed(_build_lyndon_groups(text, segment_offsets)):
        # Each member consists of repeats of its group's prefix, then an already ranked suffix.
        repeat_counts = -concat_ranges(-step.chain_lengths, step.chain_lengths)
        tail_rank = rank[step.after_chains].repeat(step.chain_lengths)
        keys = (
            step.slots.repeat(step.sizes) << _POSITION_BITS | repeat_counts
        ) << _POSITION_BITS | tail_rank
        rank[step.members[keys.argsort(kind="stable")]] = concat_ranges(
            step.slots + 1, step.sizes
        )
    order = np.empty(len(text) + 1, np.int64)
    order[rank] = np.arange(len(text) + 1)
    return order[1:]


def _build_lyndon_groups(
    text: np.ndarray, segment_offsets: np.ndarray
) -> list[_LyndonStep]:
    """Finalize the groups in descending order, each refining the groups of its predecessors.

    Unprocessed suffixes form a linked list in text order. All larger suffixes have already been
    removed, so the node before a chain of the current group is its members' previous smaller suffix.
    """
    groups = _SuffixGroups(text, segment_offsets)
    steps = []
    lower = segment_offsets[:-1]
    upper = segment_offsets[1:]
    prev_node = np.arange(-1, len(text))
    next_node = np.arange(1, len(text) + 2)
    prev_node[lower], next_node[upper - 1] = -1, len(text)
    while (is_active := upper > lower).any():
        lower = lower[is_active]
        upper = groups.ending_at[upper[is_active] - 1]
        members = groups.members(upper)
        predecessors = prev_node[members]
        is_chain_start = np.ones(len(members) + 1, bool)
        is_chain_start[1:-1] = predecessors[1:] != members[:-1]
        (chain_offsets,) = is_chain_start.nonzero()
        chain_lengths = chain_offsets[1:] - chain_offsets[:-1]
        prev_smaller = predecessors[chain_offsets[:-1]]
        successors = next_node[members[chain_offsets[1:] - 1]]
        next_node[prev_smaller], prev_node[successors] = successors, prev_smaller
        steps.append(
            _LyndonStep(upper, groups.size[upper], members, chain_lengths, successors)
        )
        has_prev_smaller = prev_smaller >= 0
        groups.promote(prev_smaller[has_prev_smaller], chain_lengths[has_prev_smaller])
    return steps
