"""Document quality classification with NBSVM, an SVM on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of n-grams: word unigrams and bigrams, plus word-shape n-grams up
to trigrams, which capture layout and repetition in any language. Each binary feature is scaled by
its log-count ratio between good and bad texts, and a linear SVM is fitted to the scaled vectors.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cyclemart.llm.arrays import (
    distinct_by_row,
    from_list_array,
    hash_ngrams,
    offsets_to_row_indices,
    to_list_array,
)
from cyclemart.llm.corpus import sanitize_text
from cyclemart.llm.linear import fit_linear_svm, sigmoid
from cyclemart.llm.tasks import (
    Slices,
    map_slices,
    score_column,
    sum_arrays,
    working_tables,
)
from cyclemart.llm.training import bounded_sample, labelled_keys, labelled_texts
from cyclemart.llm.words import split_words

# Number of hash buckets for n-gram features, which bounds the model size.
NUM_FEATURES = 1 << 20

# Additive smoothing for feature counts. Features below the minimum document frequency get zero weight.
_SMOOTHING = 1.0
_MIN_DOC_FREQUENCY = 3

# Word shapes map lowercase and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0".
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_SHAPES[[*string.ascii_uppercase.encode()]] = ord("A")
_BYTE_SHAPES[[*string.digits.encode()]] = ord("0")


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array with row offsets."""
    words = split_words(column)
    hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.bounds)
    shapes = _BYTE_SHAPES[words.data[words.starts]] << np.uint64(9) | _BYTE_SHAPES[
        words.data[words.ends - 1]
    ] << np.uint64(1)
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])

    feature_rows, features = [], []
    for symbols, n in ((hashes, 1), (hashes, 2), (shapes, 1), (shapes, 2), (shapes, 3)):
        ngrams = hash_ngrams(symbols, n)
        within_text = row_indices[: len(ngrams)] == row_indices[n - 1 :]
        feature_rows.append(row_indices[: len(ngrams)][within_text])
        features.append(ngrams[within_text].view(np.int64) & NUM_FEATURES - 1)
    return distinct_by_row(
        np.concatenate(feature_rows), np.concatenate(features), len(column)
    )


def _normalize_features(
    ratios: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalized per text so long texts do not outweigh short ones."""
    values = ratios[features]
    row_indices = offsets_to_row_indices(offsets)
    return (
        values / np.sqrt(np.bincount(row_indices, values * values) + 1e-12)[row_indices]
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model: the log-count ``ratios`` and the linear SVM's weights and bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def _scores(self, column: pa.Array) -> np.ndarray:
        features, offsets = _extract_features(column)
        terms = self.weights[features] * _normalize_features(
            self.ratios, features, offsets
        )
        margins = (
            np.bincount(offsets_to_row_indices(offsets), terms, len(column)) + self.bias
        )
        return np.where(np.diff(offsets) > 0, sigmoid(2 * margins), 0.0)

    def score(self, text_col: str = "text") -> Column:
        """Return a quality score from 0 to 1, where 0.5 or more means good. Null texts and texts without words score 0.

        The score uses the full text without truncation and depends on no other column.
        """
        return score_column(self._scores, sanitize_text(text_col))


def _count_features(counts: np.ndarray, part: pa.RecordBatch) -> None:
    features, offsets = _extract_features(part["text"])
    np.add.at(
        counts.ravel(),
        np.repeat(part["label"].to_numpy() * NUM_FEATURES, np.diff(offsets)) + features,
        1.0,
    )


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    neg_counts, pos_counts = counts.astype(np.float32) + _SMOOTHING
    return np.log(pos_counts / neg_counts * (neg_counts.sum() / pos_counts.sum())) * (
        neg_counts + pos_counts >= _MIN_DOC_FREQUENCY + 2 * _SMOOTHING
    )


def _fit_classifier(ratios: np.ndarray, cost: float, batches: Slices) -> Slices:
    """Fit a linear SVM on the whole sample's ``features`` and ``label``, and yield its weights and bias."""
    examples, labels = [], []
    for batch in batches:
        features, offsets = from_list_array(batch["features"])
        values = _normalize_features(ratios, features, offsets)
        examples += [
            (features[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]
        labels += batch["label"].to_pylist()
    weights, bias = fit_linear_svm(examples, np.array(labels), NUM_FEATURES, cost)
    yield pa.record_batch(
        {"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]}
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 24 << 20,
    cost: float = 3.0,
) -> QualityModel:
    """Train a quality model from ``labels``, which has the columns ``doc_id`` and ``label`` (1 = good, 0 = bad).

    Log-count ratios are computed over all labelled texts. The SVM is fitted to a random sample capped
    at ``max_documents`` documents and ``max_bytes`` of text. Null, invalid and conflicting labels are
    ignored, and duplicate rows count once. With no labels, every text containing words scores 0.5.
    """
    with working_tables(docs.sparkSession) as store:
        labelled_df = store(labelled_texts(docs, labelled_keys(docs, labels, store)))
        ratios = _log_count_ratios(
            sum_arrays(
                labelled_df.select("text", "label"), _count_features, (2, NUM_FEATURES)
            )
        )
        sample_df = bounded_sample(labelled_df, max_documents, max_bytes)
        features_df = map_slices(
            sample_df,
            lambda part: [to_list_array(*_extract_features(part["text"]))],
            "features array<int>",
            ["label", "place"],
        )
        # Coordinate descent is sequential, so fit the bounded sample in a single partition.
        sorted_df = features_df.repartition(1).sortWithinPartitions("place")
        model_row = sorted_df.mapInArrow(
            partial(_fit_classifier, ratios, cost), "weights binary, bias double"
        ).first()
    weights, bias = model_row or (bytes(4 * NUM_FEATURES), 0.0)
    return QualityModel(ratios, np.frombuffer(weights, np.float32), bias)


def keep_good(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows scoring at least ``min_score``. Preserves all columns and requires no shuffle."""
    return docs.filter(model.score() >= min_score)
