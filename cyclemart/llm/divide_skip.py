"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008) over a bounded number of sets within one task.

A set that meets the similarity threshold must appear in at least T of the query's posting lists.
All but the L longest lists are merged with a heap, skipping sets that cannot appear in T - L of
them. The remaining candidates are then looked up in the L long lists by binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np

from cyclemart.llm.arrays import offsets_to_row_indices, find_run_starts

# The paper's coefficient for the number of long lists: L = T / (mu * log2(longest list) + 1).
_MU = 0.0085


def merge_skip(
    postings: memoryview, starts: list[int], ends: list[int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values in at least ``min_count`` sorted, non-empty lists ``postings[start:end]``."""
    heap = [(postings[start], start, end) for start, end in zip(starts, ends)]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # Skip values below the min_count-th smallest list head, as they appear in too few lists.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, position, end in popped:
            if (position := bisect_left(postings, target, position, end)) < end:
                heapq.heappush(heap, (postings[position], position, end))


class InvertedIndex:
    """Inverted index over a ragged array of sets, for finding pairs with Jaccard similarity >= ``threshold``."""

    def __init__(
        self, elements: np.ndarray, offsets: np.ndarray, threshold: Fraction
    ) -> None:
        order = np.argsort(elements, kind="stable")
        self._list_bounds = np.append(find_run_starts(elements[order]), len(order))
        list_ids = offsets_to_row_indices(self._list_bounds)
        self._postings = offsets_to_row_indices(offsets)[order]
        # Entries are sorted by (list id, set id), so a membership check takes a single binary search.
        self._entries = list_ids << 32 | self._postings
        self._list_of_element = np.empty_like(list_ids)
        self._list_of_element[order] = list_ids
        self._bounds = offsets
        self._sizes = np.diff(offsets).tolist()
        self._threshold = threshold

    def _required_overlap(self, size: int, other_size: int) -> int:
        numerator, denominator = self._threshold.as_integer_ratio()
        return -(-numerator * (size + other_size) // (numerator + denominator))

    def search(
        self, query_id: int, min_set_id: int, predicate: Callable[[int], bool]
    ) -> Iterator[tuple[int, int]]:
        """Yield the id and exact overlap of sets similar to ``query_id``, filtered by ``min_set_id`` and ``predicate``."""
        size = self._sizes[query_id]
        min_size = max(
            min(self._sizes[min_set_id:], default=size),
            math.ceil(self._threshold * size),
        )
        min_count = self._required_overlap(size, min_size)

        list_ids = self._list_of_element[
            self._bounds[query_id] : self._bounds[query_id + 1]
        ]
        starts = np.searchsorted(self._entries, list_ids << 32 | min_set_id)
        ends = self._list_bounds[list_ids + 1]
        lengths = ends - starts
        if (num_nonempty := np.count_nonzero(lengths)) < min_count:
            return
        longest_first = np.argsort(-lengths, kind="stable")[:num_nonempty]
        num_long = min(
            int(min_count / (_MU * math.log2(lengths.max()) + 1)), min_count - 1
        )
        long_list_keys = np.sort(list_ids[longest_first[:num_long]]) << 32
        short_indices = longest_first[num_long:]

        candidates = merge_skip(
            self._postings.data,
            starts[short_indices].tolist(),
            ends[short_indices].tolist(),
            min_count - num_long,
        )
        for candidate_id, count in candidates:
            min_overlap = self._required_overlap(size, self._sizes[candidate_id])
            if min(
                count + num_long, self._sizes[candidate_id]
            ) >= min_overlap and predicate(candidate_id):
                probes = long_list_keys | candidate_id
                found = (
                    self._entries.take(self._entries.searchsorted(probes), mode="clip")
                    == probes
                )
                if (overlap := count + np.count_nonzero(found)) >= min_overlap:
                    yield candidate_id, overlap
