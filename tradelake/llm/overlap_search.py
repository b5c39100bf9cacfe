"""T-occurrence search: the sets that share at least T elements with a query.

The inverted lists of the query's elements are divided: very long ones, at most
T - 1 of them, are skipped at first.  The sets in the others are counted all at
once; a set must occur there often enough to still reach T.  Those few sets are then
looked up in the skipped lists by binary search.
"""

from __future__ import annotations

import numpy as np

# Looking sets up in a list costs about as much as counting this many owners.
LONG_LIST = 2_000


class InvertedLists:
    """Inverted lists over sets given as sorted arrays of distinct hashes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(elements, kind="stable")  # owners stay ascending within an element
        self.owners = owners[order]
        self.elements, starts = np.unique(elements[order], return_index=True)
        self.bounds = np.append(starts, len(elements))

    def _owners_of(self, at: np.ndarray) -> np.ndarray:
        """The lists at these places as one array."""
        lengths = self.bounds[at + 1] - self.bounds[at]
        ends = np.cumsum(lengths)
        return self.owners[np.arange(ends[-1]) + np.repeat(self.bounds[at] - ends + lengths, lengths)]

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets whose Jaccard similarity with ``query`` is at least ``percent`` / 100."""
        if not len(query) or not len(self.elements):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.elements, query), len(self.elements) - 1)
        at = at[self.elements[at] == query]
        needed = -(-percent * len(query) // 100)  # no partner gets by with fewer
        if len(at) < needed:
            return np.empty(0, np.int64)
        lengths = self.bounds[at + 1] - self.bounds[at]
        at = at[np.argsort(lengths, kind="stable")]
        skipped = min(needed - 1, np.count_nonzero(lengths > LONG_LIST))
        short, long = at[: len(at) - skipped], [self.owners[self.bounds[i] : self.bounds[i + 1]] for i in at[len(at) - skipped :]]
        counts = np.bincount(self._owners_of(short), minlength=len(self.sizes))
        sets = np.flatnonzero(counts >= needed - skipped)
        shared = counts[sets]
        for left, one in zip(range(len(long) - 1, -1, -1), long):
            place = np.minimum(np.searchsorted(one, sets), len(one) - 1)
            shared = shared + (one[place] == sets)
            keep = shared + left >= needed
            sets, shared = sets[keep], shared[keep]
        union = len(query) + self.sizes[sets] - shared
        return sets[100 * shared >= percent * union]


def linked_groups(index: list[np.ndarray], queries: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """A root number for every set of ``index`` and then of ``queries``, equal for sets that links connect.

    Without ``queries`` the index is searched against itself.  Two sets in different groups cannot both lie in the
    largest one, so it is enough to search from the sets outside it.
    """
    lists = InvertedLists(index)
    every = index + (queries or [])
    root, searched = np.arange(len(every)), np.zeros(len(every), bool)
    waiting = np.arange(0 if queries is None else len(index), len(every))
    while len(waiting):
        at, waiting = waiting[0], waiting[1:]
        joined = np.unique(root[np.append(lists.similar(every[at], percent), at)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
        if queries is None:
            searched[at] = True
            if len(joined) > 1 or not len(waiting):
                waiting = np.flatnonzero(~searched & (root != np.bincount(root).argmax()))
    return root
