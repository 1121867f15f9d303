"""Non-recursive suffix array construction by grouping on Lyndon prefixes (GSACA; Baier, 2016).

Phase one processes suffix groups in descending order. Each suffix in a group appends its prefix to
that of its previous smaller suffix, which moves to a higher group. Afterwards, each group contains
the suffixes that share the same longest Lyndon prefix. Phase two scans the array in ascending
order and sorts each group by the suffixes that follow that prefix.

Both phases are sequential within a text, so the work is vectorized across many short texts: each
NumPy call advances all of them by one step.
"""

from __future__ import annotations

import numpy as np

from boletim.llm.arrays import lengths_to_offsets, ranges, find_runs


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts at `offsets`, as positions in `data`."""
    text_ids = np.arange(len(offsets) - 1)
    # Terminate each text with a sentinel that sorts before every byte.
    bounds = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    symbol_text_ids = text_ids.repeat(np.diff(bounds))
    groups = _SuffixGroups(symbol_text_ids * 257 + symbols)
    next_smaller = _group_by_lyndon_prefix(groups, bounds)
    suffix_array = _fill_groups(groups.of, next_smaller, bounds)
    return np.delete(suffix_array - symbol_text_ids, bounds[:-1])


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is its first slot in the suffix array.

    Member lists are written once, when a group is created; stale entries are skipped on read.
    """

    def __init__(self, keys: np.ndarray):
        count = len(keys)
        self.of, self.size, self._list_start, self._list_size = np.empty(
            (4, count), np.int64
        )
        self.ending_at = np.empty(count + 1, np.int64)
        self._lists = np.empty(2 * count, np.int64)
        self._listed = 0
        order = keys.argsort(kind="stable")
        starts, sizes = find_runs(keys[order])
        self._make(order, starts, sizes, starts)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in each group, in text order."""
        sizes = self._list_size[group_ids]
        candidates = self._lists[ranges(self._list_start[group_ids], sizes)]
        return candidates[self.of[candidates] == group_ids.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes to new groups directly above their current ones, ordered by `ranks`."""
        is_splittable = self.size[self.of[suffixes]] > 1
        suffixes = suffixes[is_splittable]
        if not len(suffixes):
            return
        keys = self.of[suffixes] << 32 | ranks[is_splittable]
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, num_moved = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self.size[old_groups] = num_remaining = self.size[old_groups] - num_moved
        self.ending_at[(old_groups + num_remaining)[num_remaining > 0]] = old_groups[
            num_remaining > 0
        ]
        starts, sizes = find_runs(keys)
        slots = (old_groups + num_remaining - run_starts).repeat(num_moved)[
            starts
        ] + starts
        self._make(suffixes[order], starts, sizes, slots)

    def _make(
        self,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        self.of[suffixes] = slots.repeat(sizes)
        self.size[slots] = self._list_size[slots] = sizes
        self.ending_at[slots + sizes] = slots
        self._list_start[slots] = self._listed + starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _group_by_lyndon_prefix(groups: _SuffixGroups, bounds: np.ndarray) -> np.ndarray:
    """Refine the groups in descending order, and return where each suffix's Lyndon prefix ends.

    `prev_suffix` and `next_suffix` form a doubly linked list of unprocessed suffixes, so they
    point to the nearest smaller suffixes by the time a suffix is processed.
    """
    prev_suffix = np.arange(bounds[-1]) - 1
    next_suffix = np.arange(bounds[-1]) + 1
    upper, lower = bounds[1:], bounds[:-1] + 1
    while (is_active := upper > lower).any():
        upper = groups.ending_at[upper[is_active]]
        lower = lower[is_active]
        members = groups.members(upper)
        predecessors = prev_suffix[members]
        # Members that are consecutive in the text share the same previous smaller suffix.
        heads = (groups.of[predecessors] != groups.of[members]).nonzero()[0]
        tails = np.append(heads[1:], len(members)) - 1
        parents = predecessors[heads]
        successors = next_suffix[members[tails]]
        next_suffix[parents], prev_suffix[successors] = successors, parents
        groups.promote(parents, tails - heads)
    return next_suffix


def _fill_groups(
    group_ids: np.ndarray, next_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Fill the suffix array in ascending order by induced sorting.

    For each suffix visited, place the suffixes whose Lyndon prefix ends just before it in the
    first free slots of their groups.
    """
    count, sentinels = bounds[-1], bounds[1:] - 1
    next_smaller[sentinels] = count
    dependents = next_smaller.argsort(kind="stable")
    dependent_counts = np.bincount(next_smaller)
    dependent_offsets = lengths_to_offsets(dependent_counts)
    suffix_array = np.empty(count, np.int64)
    group_heads = np.arange(count)
    slots = bounds[:-1]
    suffix_array[slots] = sentinels
    while (is_active := slots < sentinels).any():
        slots = slots[is_active]
        sentinels = sentinels[is_active]
        current = suffix_array[slots]
        induced = dependents[
            ranges(dependent_offsets[current], dependent_counts[current])
        ]
        groups = group_ids[induced]
        free_slots = group_heads[groups]
        suffix_array[free_slots], group_heads[groups] = induced, free_slots + 1
        slots += 1
    return suffix_array
