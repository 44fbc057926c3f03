"""Latent semantic index for finding corpus passages that are similar to benchmark items.

The TF-IDF matrix has one row per corpus or benchmark passage. The vocabulary is limited to benchmark
terms, since no other term can increase the cosine similarity with an item. Benchmark rows are scaled
to the same total weight as the corpus so that corpus topics do not dominate the latent space.

The top right singular vectors are computed with a randomized range finder (Halko, Martinsson and Tropp,
2011). Each product with the corpus takes one scan in which tasks accumulate a terms-by-rank matrix,
so passages are never materialized or shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cyclemart.llm.arrays import (
    sizes_to_offsets,
    distinct_by_row,
    offsets_to_row_indices,
)
from cyclemart.llm.sparse import lookup_indices, sum_selected_rows
from cyclemart.llm.tasks import sum_arrays
from cyclemart.llm.words import split_normalized_words

# Words per passage. Two adjacent passages form a window, and benchmark items are chunked to window size.
PASSAGE_WORDS = 32

# Keep each benchmark passage's highest-weighted terms, enough to cover this fraction of its squared norm.
_TERM_COVERAGE = 0.9

_OVERSAMPLING = 16

# Number of benchmark passages compared with the windows at a time.
_QUERY_BLOCK_SIZE = 512


@dataclass(frozen=True)
class Passages:
    """Distinct in-vocabulary ``terms`` per passage, with offsets per passage (``term_bounds``) and text (``bounds``)."""

    terms: np.ndarray
    term_bounds: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def cut(
        term_ids: np.ndarray, word_offsets: np.ndarray, sizes: np.ndarray | int
    ) -> Passages:
        """Split texts, given as ragged term ids (-1 if out of vocabulary), into passages of ``sizes`` words."""
        sizes = np.broadcast_to(sizes, len(word_offsets) - 1)
        passage_offsets = sizes_to_offsets(-(-np.diff(word_offsets) // sizes))
        known_positions = np.flatnonzero(term_ids >= 0)
        rows = offsets_to_row_indices(np.searchsorted(known_positions, word_offsets))
        passage_ids = (
            passage_offsets[rows]
            + (known_positions - word_offsets[rows]) // sizes[rows]
        )
        return Passages(
            *distinct_by_row(
                passage_ids, term_ids[known_positions], passage_offsets[-1]
            ),
            passage_offsets,
        )

    @staticmethod
    def of(texts: pa.Array, vocabulary: np.ndarray) -> Passages:
        """Tokenize corpus texts and split them into passages."""
        words = split_normalized_words(texts)
        return Passages.cut(
            lookup_indices(vocabulary, words.hashes()), words.bounds, PASSAGE_WORDS
        )

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the binary passage-term matrix by a matrix with one row per term."""
        return sum_selected_rows(term_matrix, self.terms, self.term_bounds)

    def transposed_times(
        self, passage_matrix: np.ndarray, num_terms: int
    ) -> np.ndarray:
        """Multiply the transposed passage-term matrix by a matrix with one row per passage."""
        return sum_selected_rows(
            passage_matrix,
            *distinct_by_row(
                self.terms, offsets_to_row_indices(self.term_bounds), num_terms
            ),
        )


@dataclass(frozen=True)
class LatentIndex:
    """Term hashes and their weighted latent vectors, plus the latent vector and item of each benchmark passage."""

    vocabulary: np.ndarray
    term_vectors: np.ndarray
    queries: np.ndarray
    items: np.ndarray

    def candidates(
        self, hashes: np.ndarray, word_offsets: np.ndarray, min_overlap: float
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, item index, start word and cosine of each window matching a benchmark passage.

        The threshold is the cosine a window would have if it contained a ``min_overlap`` fraction of the
        passage and otherwise unrelated words. This allows a short item to match within a longer window.
        """
        passages = Passages.cut(
            lookup_indices(self.vocabulary, hashes), word_offsets, PASSAGE_WORDS
        )
        rows = offsets_to_row_indices(passages.bounds)
        vectors = passages.times(self.term_vectors)
        windows = vectors.copy()
        np.add(
            vectors[:-1],
            vectors[1:],
            out=windows[:-1],
            where=(rows[:-1] == rows[1:])[:, None],
        )
        window_norms = np.sqrt(np.einsum("ij,ij->i", windows, windows)) + np.float32(
            1e-9
        )
        query_norms = np.linalg.norm(self.queries, axis=1) + np.float32(1e-9)

        matches = []
        for start in range(0, len(self.queries), _QUERY_BLOCK_SIZE):
            block = slice(start, start + _QUERY_BLOCK_SIZE)
            cosines = (
                windows
                @ (self.queries[block].T / query_norms[block])
                / window_norms[:, None]
            )
            is_match = cosines >= np.outer(
                min_overlap / window_norms, query_norms[block]
            )
            window, query = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            matches.append((window, query + start, cosines[window, query]))
        window, query, cosine = map(np.concatenate, zip(*matches))
        return (
            rows[window],
            self.items[query],
            (window - passages.bounds[rows[window]]) * PASSAGE_WORDS,
            cosine,
        )


def _select_top_terms(passages: Passages, weights: np.ndarray) -> np.ndarray:
    passage_ids = offsets_to_row_indices(passages.term_bounds)
    squared_weights = weights[passages.terms] ** 2
    order = np.lexsort((-squared_weights, passage_ids))
    prefix_sums = np.cumsum(squared_weights[order]) - squared_weights[order]
    is_selected = (
        prefix_sums - prefix_sums[passages.term_bounds[passage_ids]]
        < _TERM_COVERAGE * np.bincount(passage_ids, squared_weights)[passage_ids]
    )
    return np.unique(passages.terms[order][is_selected])


def fit_latent_index(
    corpus: DataFrame, item_hashes: np.ndarray, item_offsets: np.ndarray, rank: int
) -> LatentIndex:
    """Fit the index on the corpus ``text`` column and benchmark items (ragged word hashes) in three corpus scans."""
    lengths = np.maximum(np.diff(item_offsets), 1)
    passage_sizes = -(-lengths // -(-lengths // (2 * PASSAGE_WORDS)))
    all_terms = np.unique(item_hashes)

    def count_terms(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = Passages.of(batch["text"], all_terms)
        totals += np.append(
            np.bincount(passages.terms, minlength=len(all_terms)), passages.bounds[-1]
        )

    counts = sum_arrays(corpus, count_terms, (len(all_terms) + 1,))
    weights = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1
    top_terms = _select_top_terms(
        Passages.cut(
            lookup_indices(all_terms, item_hashes), item_offsets, passage_sizes
        ),
        weights,
    )
    vocabulary = all_terms[top_terms]
    idf = weights[top_terms, None]
    items = Passages.cut(
        lookup_indices(vocabulary, item_hashes), item_offsets, passage_sizes
    )
    item_weights = (
        (1 + counts[top_terms] @ idf**2) / items.bounds[-1] / items.times(idf**2)
    )

    def apply_gram_matrix(basis: np.ndarray) -> np.ndarray:
        weighted_basis = (idf * basis).astype(np.float32)

        def accumulate_product(total: np.ndarray, batch: pa.RecordBatch) -> None:
            passages = Passages.of(batch["text"], vocabulary)
            total += passages.transposed_times(
                passages.times(weighted_basis), len(vocabulary)
            )

        item_product = items.transposed_times(
            item_weights * items.times(weighted_basis), len(vocabulary)
        )
        return idf * (
            sum_arrays(corpus, accumulate_product, basis.shape) + item_product
        )

    random_matrix = np.random.default_rng(0).standard_normal(
        (len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary)))
    )
    basis, _ = np.linalg.qr(apply_gram_matrix(random_matrix))
    _, eigenvectors = np.linalg.eigh(basis.T @ apply_gram_matrix(basis))
    term_vectors = (idf * (basis @ eigenvectors[:, -rank:])).astype(np.float32)
    return LatentIndex(
        vocabulary,
        term_vectors,
        items.times(term_vectors),
        offsets_to_row_indices(items.bounds),
    )
