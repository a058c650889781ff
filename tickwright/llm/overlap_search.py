"""Search for sets that share many elements with a query set: T-occurrence search over inverted lists.

A set can only be similar to the query if it stands in at least T of the query's lists.  Of these lists the
longest are set aside (DivideSkip): the short ones are merged, which leaves few candidates, and each candidate
is looked up in the long ones by binary search.
"""

from __future__ import annotations

import heapq
from itertools import groupby

import numpy as np

#: Up to so many entries of short lists are merged by a heap, more by numpy's merge sort.
HEAP_ENTRIES = 4096
#: Weight of a merged entry against a binary search when lists are divided.
MERGE_WEIGHT = 0.01


def least_overlap(size: int, percent: int) -> int:
    """Fewest elements that a set of ``size`` shares with any set of at least ``percent`` % Jaccard similarity."""
    return -(-percent * size // 100)


class InvertedLists:
    """For each element, the ascending numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        self.elements = elements[order]
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        begins = np.flatnonzero(np.concatenate([[True], self.elements[1:] != self.elements[:-1]]))
        begin = np.repeat(begins, np.diff([*begins, len(elements)]))
        self.places = begin * len(sets) + self.owners   # ascending, so one binary search tells list and owner

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets whose Jaccard similarity with ``query`` is at least ``percent`` %, in ascending order."""
        begins, ends = np.searchsorted(self.elements, query), np.searchsorted(self.elements, query, side="right")
        lengths = ends - begins
        needed = least_overlap(len(query), percent)
        if np.count_nonzero(lengths) < needed:
            return np.zeros(0, np.int64)
        order = np.argsort(lengths, kind="stable")
        n_long = min(needed - 1, int(needed / (MERGE_WEIGHT * np.log2(max(2, int(lengths.max()))) + 1)))
        short, long = order[: len(order) - n_long], order[len(order) - n_long :]
        found, count = self._merged(begins[short], ends[short])
        found, count = found[count >= needed - n_long], count[count >= needed - n_long]
        probes = begins[long][:, None] * len(self.sizes) + found[None, :]
        at = np.minimum(np.searchsorted(self.places, probes), len(self.places) - 1)
        shared = count + ((self.places[at] == probes) & (lengths[long] > 0)[:, None]).sum(axis=0)
        return found[100 * shared >= percent * (len(query) + self.sizes[found] - shared)]

    def _merged(self, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct numbers in some lists, and in how many of the lists each stands."""
        lists = [self.owners[a:b] for a, b in zip(begins.tolist(), ends.tolist()) if a < b]
        if not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        if sum(map(len, lists)) > HEAP_ENTRIES:
            return np.unique(np.sort(np.concatenate(lists), kind="stable"), return_counts=True)
        runs = [(owner, sum(1 for _ in run)) for owner, run in groupby(heapq.merge(*(x.tolist() for x in lists)))]
        return tuple(np.array(runs, np.int64).T)
