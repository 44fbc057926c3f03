"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002) and its Nyström features.

Word similarity is based on shared three-byte subsequences, with a decay penalty for each skipped
byte. Inserting a letter into a word therefore lowers the similarity without eliminating the match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cyclemart.llm.arrays import offsets_to_row_indices, find_run_starts
from cyclemart.llm.sparse import SparseRows, normalize_rows
from cyclemart.llm.words import text_bytes

# Maximum total bytes a subsequence may skip. Each skipped byte multiplies its weight by DECAY.
MAX_SKIPS = 2
DECAY = 0.7

# Cosine similarity is raised to this power to suppress chance overlaps between unrelated words.
DEGREE = 3

# Number of words per block when computing kernel values.
_BLOCK_WORDS = 512


def vectorize_subsequences(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Encode each word as a sparse unit vector of subsequences.

    Words are padded with spaces to mark their boundaries. Returns row indices, keys, weights and the row count.
    """
    data, offsets = text_bytes(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    data, row_indices = data.astype(np.int64), offsets_to_row_indices(offsets)
    prefixes = row_indices << 26 | data << 18
    remaining_bytes = offsets[1:][row_indices] - np.arange(len(data))
    subsequences = []
    for skips in range(MAX_SKIPS + 1):
        starts = np.flatnonzero(remaining_bytes > skips + 2)
        endpoint_bits = prefixes[starts] | data[starts + skips + 2] << 2 | skips
        subsequences += [
            endpoint_bits | data[starts + middle] << 10
            for middle in range(1, skips + 2)
        ]
    packed = np.sort(np.concatenate(subsequences))
    starts = find_run_starts(packed >> 2)
    weights = np.add.reduceat((DECAY ** np.arange(4))[packed & 3], starts)
    distinct = packed[starts]
    return (
        distinct >> 26,
        distinct >> 2 & 0xFFFFFF,
        normalize_rows(distinct >> 26, weights),
        len(words),
    )


class Landmarks:
    """The landmark words that form the basis of the Nyström approximation."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        self._vectors = SparseRows(*vectorize_subsequences(words))

    def _blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, max(len(words), 1), _BLOCK_WORDS):
            cosines = self._vectors.dot(
                *vectorize_subsequences(words[start : start + _BLOCK_WORDS])
            ).astype(np.float32)
            yield np.multiply.reduce(np.broadcast_to(cosines, (DEGREE, *cosines.shape)))

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        return np.concatenate(list(self._blocks(words)))

    def weighted_kernel(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ weights`` without materializing the full kernel matrix."""
        return np.concatenate(
            [block @ weights.astype(np.float32) for block in self._blocks(words)]
        )

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping kernel values to Nyström features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)
