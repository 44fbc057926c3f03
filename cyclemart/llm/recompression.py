"""Locally consistent parsing by recompression (Jeż, 2015).

Identical passages are parsed into identical symbols, except near their boundaries. Each round
replaces runs of a repeated symbol with a new symbol (block compression), partitions the symbols into
left and right sets, and merges adjacent left-right pairs (pair compression). A new symbol's id is a
hash of what it replaces, and one bit of the id selects its set. Ids are therefore consistent across
tasks, and no round needs to shuffle a dictionary.

Each symbol also tracks its context: the range of words inspected to produce it. The same words
produce the same symbol wherever they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cyclemart.llm.arrays import hash_pairs, find_run_starts

# Maximum anchor context as a fraction of the window. Higher gives more selective anchors, lower gives fewer anchors.
_CONTEXT_FRACTION = 0.6

# Upper bound on rounds. Contexts grow by about a third per level, so parsing stops well before this.
_LEVELS = 32


@dataclass(frozen=True)
class Symbols:
    """A sequence of symbol ids (``names``) with context word ranges ``low:high``. Both bounds are non-decreasing."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def replaced(
        self, ids: np.ndarray, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> Symbols:
        """Return new symbols whose contexts span the current symbols from ``first_indices`` to ``last_indices``.

        An index past either end gives an out-of-bounds context that no window contains.
        """
        low = np.append(self.low, -1)
        high = np.append(self.high, self.high[-1] + 1)
        return Symbols(ids, low[first_indices], high[last_indices])

    def with_runs_named(self) -> Symbols:
        """Apply block compression: replace each maximal run with a single symbol."""
        starts = find_run_starts(self.names)
        ends = np.append(starts[1:], len(self.names))
        ids = self.names[starts]
        runs = np.flatnonzero(ends - starts > 1)
        ids[runs] = hash_pairs(ids[runs], ends[runs] - starts[runs])
        return self.replaced(ids, starts - 1, ends)

    def with_pairs_named(self, level: int) -> Symbols:
        """Apply pair compression: replace each adjacent left-right pair with a single symbol."""
        is_right = self.names & np.uint64(1 << level % 64) != 0
        is_pair_start = np.append(~is_right[:-1] & is_right[1:], False)
        starts = np.flatnonzero(~np.roll(is_pair_start, 1))
        ids = self.names[starts]
        pairs = np.flatnonzero(is_pair_start[starts])
        ids[pairs] = hash_pairs(ids[pairs], self.names[starts[pairs] + 1])
        # A left symbol's context extends to the next symbol, and a right symbol's to the previous one.
        first_indices = starts - is_right[starts]
        return self.replaced(ids, first_indices, first_indices + 1)


def _sliding_maximum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.maximum(values[:-step], values[step:])
        width = width + step
    return values


def find_window_anchors(
    hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and its context's start position for each sliding window of ``window`` words.

    The anchor is the top-ranked symbol, by level and then id, with a short context well inside the
    window. It depends only on the window's words, so identical windows get the same anchor regardless
    of position. The anchor hash also covers the surrounding words, which makes it more selective.
    """
    num_windows = max(len(hashes) - window + 1, 0)
    max_context = max(int(window * _CONTEXT_FRACTION), 1)
    symbols = Symbols(hashes, np.arange(len(hashes)), np.arange(1, len(hashes) + 1))
    # For each word, the top-ranked symbol whose context starts there, bit-packed as (level, id, position).
    best_symbols = np.zeros(len(hashes), np.int64)
    for level in range(_LEVELS):
        is_eligible = (symbols.high - symbols.low <= max_context) & (symbols.low >= 0)
        if not is_eligible.any():
            break
        starts = symbols.low[is_eligible]
        short_ids = (symbols.names[is_eligible] >> np.uint64(38)).view(np.int64)
        np.maximum.at(best_symbols, starts, level << 58 | short_ids << 32 | starts)
        symbols = symbols.with_runs_named().with_pairs_named(level)

    anchors = _sliding_maximum(best_symbols, window - max_context + 1)[:num_windows]
    positions = anchors & 0xFFFFFFFF
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return (
        hash_pairs(
            prefix_sums[positions + max_context] - prefix_sums[positions], anchors >> 32
        ),
        positions,
    )
