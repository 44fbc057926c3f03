"""The few sparse matrix products that tasks need."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cyclemart.llm.arrays import concat_ranges, find_run_starts


def lookup_indices(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct values ``known``, or -1."""
    return (
        pc.index_in(pa.array(keys), pa.array(known))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def normalize_rows(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The positive entries of a sparse matrix, scaled so that each row has length 1."""
    return weights / np.sqrt(np.bincount(rows, weights * weights))[rows]


def sum_selected_rows(
    table: np.ndarray, picks: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """A sparse matrix of ones times ``table``: for each ragged row of ``picks``, the sum of those rows of ``table``."""
    sizes = np.diff(bounds)
    sums = np.zeros((len(sizes), table.shape[1]), table.dtype)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        sums[rows] = table.take(
            picks[bounds[rows] + np.arange(size)[:, None]], axis=0
        ).sum(axis=0)
    return sums


class SparseRows:
    """A bounded number of sparse vectors, held as inverted lists, that many other vectors are compared with."""

    def __init__(
        self, rows: np.ndarray, keys: np.ndarray, weights: np.ndarray, count: int
    ) -> None:
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        self._keys = keys[order][starts]
        self._bounds = np.append(starts, len(order))
        self._rows = rows[order]
        self._weights = weights[order]
        self.count = count

    def dot(
        self, rows: np.ndarray, keys: np.ndarray, weights: np.ndarray, count: int
    ) -> np.ndarray:
        """The dense matrix of the products of ``count`` other sparse vectors with each of these."""
        lists = lookup_indices(self._keys, keys)
        shared = np.flatnonzero(lists >= 0)
        starts = self._bounds[lists[shared]]
        sizes = self._bounds[lists[shared] + 1] - starts
        own = concat_ranges(starts, sizes)
        cells = np.repeat(rows[shared] * self.count, sizes) + self._rows[own]
        products = np.repeat(weights[shared], sizes) * self._weights[own]
        return np.bincount(cells, products, count * self.count).reshape(
            count, self.count
        )
