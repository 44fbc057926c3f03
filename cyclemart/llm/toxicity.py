"""A toxicity classifier: a sentence-level support vector machine (SVM) with a subsequence string kernel.

The kernel between two sentences is the sum of their word kernels, approximated with Nyström
landmarks. Punctuation and spaces inside a word are stripped first, and the kernel tolerates inserted letters.

Training uses multiple-instance learning on document labels (Andrews et al., 2002). Every sentence of
a clean document is clean. A toxic document is represented by its highest-scoring sentence, which is
reselected after each fit. A single-sentence document is simply a labelled sentence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, exp, length, sqrt, xxhash64

from cyclemart.functions.columns import alias_columns
from cyclemart.llm.arrays import (
    sizes_to_offsets,
    distinct_by_row,
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    to_list_array,
)
from cyclemart.llm.corpus import sanitize_text
from cyclemart.llm.linear import fit_linear_svm, fit_logistic, sigmoid
from cyclemart.llm.sparse import sum_selected_rows
from cyclemart.llm.string_kernel import Landmarks
from cyclemart.llm.tasks import map_slices, score_column, working_tables
from cyclemart.llm.training import bounded_sample, labelled_keys, labelled_texts
from cyclemart.llm.words import Words, split_words

# Maximum words per sentence. Longer sentences are split.
SENTENCE_WORDS = 32

# Minimum number of consecutive single characters to treat as one spaced-out word.
_MIN_SPACED_CHARS = 4

# Each distinct word is scored once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 4 << 20

_NUM_FITS = 4
_CLEAN_MARGIN, _DOUBTFUL_MARGIN = -1.0, -0.75
_EVIDENCE_SIZE = 5
_MAX_LANDMARK_LENGTH = 64


def _merge_spaced_characters(words: Words) -> Words:
    """Merge each run of single characters, such as "s p a c e d", into one word."""
    is_single_char = words.ends - words.starts == 1
    continues_run = np.append(is_single_char & np.roll(is_single_char, 1), False)
    continues_run[words.bounds] = False
    run_sizes = np.diff(np.flatnonzero(~continues_run))
    first_indices = np.flatnonzero(
        ~continues_run[:-1] | np.repeat(run_sizes < _MIN_SPACED_CHARS, run_sizes)
    )
    last_indices = np.append(first_indices, len(is_single_char))[1:] - 1
    return Words(
        words.data,
        words.starts[first_indices],
        words.ends[last_indices],
        np.searchsorted(first_indices, words.bounds),
    )


@dataclass(frozen=True)
class _Sentences:
    """Dictionary-encoded sentences for a batch of texts.

    ``words`` holds each sentence's distinct words as indices into ``lexicon``. ``word_bounds`` holds
    the word offsets of each sentence, and ``bounds`` holds the sentence offsets of each text.
    """

    lexicon: pa.Array
    words: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> _Sentences:
        words = _merge_spaced_characters(
            split_words(pc.replace_substring(texts, "\n", ". "))
        )
        num_words = len(words.starts)
        encoded_hashes = pc.dictionary_encode(pa.array(words.hashes()))
        unique_indices = np.empty(len(encoded_hashes.dictionary), np.int64)
        unique_indices[encoded_hashes.indices.to_numpy()] = np.arange(num_words)
        unique_words = words.joined(unique_indices, np.arange(len(unique_indices) + 1))
        normalized = pc.dictionary_encode(
            pc.replace_substring_regex(
                pc.utf8_lower(unique_words), r"[^\p{L}\p{N}]+", ""
            )
        )

        is_sentence_start = np.append(
            True, np.isin(words.data[words.ends - 1], list(b".!?"))
        )
        is_sentence_start[words.bounds] = True
        offsets = np.flatnonzero(is_sentence_start)
        is_sentence_start[:-1] = (
            np.arange(num_words) - np.repeat(offsets[:-1], np.diff(offsets))
        ) % SENTENCE_WORDS == 0
        sentence_ids = np.cumsum(is_sentence_start) - 1
        word_ids = normalized.indices.to_numpy()[encoded_hashes.indices.to_numpy()]
        distinct = distinct_by_row(sentence_ids[:-1], word_ids, sentence_ids[-1])
        return _Sentences(normalized.dictionary, *distinct, sentence_ids[words.bounds])


@dataclass(frozen=True)
class _KernelSVM:
    """A sentence classifier whose margin is the weighted sum of landmark kernel values plus ``bias``."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def margins(self, sentences: _Sentences) -> np.ndarray:
        word_scores = self.landmarks.weighted_kernel(sentences.lexicon, self.weights)
        return (
            np.bincount(
                offsets_to_row_indices(sentences.word_bounds),
                word_scores[sentences.words],
            )
            + self.bias
        )

    def worst_sentences(self, part: pa.RecordBatch) -> list[pa.Array]:
        """Return the kernel values of each text's highest-margin sentence, or zeros if it has no sentences."""
        sentences = _Sentences.of(part["text"])
        has_words = np.diff(sentences.bounds) > 0
        top_indices = np.lexsort(
            (-self.margins(sentences), offsets_to_row_indices(sentences.bounds))
        )[sentences.bounds[:-1][has_words]]
        sizes = np.zeros(len(part), np.int64)
        sizes[has_words] = np.diff(sentences.word_bounds)[top_indices]
        word_ids = sentences.words[
            concat_ranges(sentences.word_bounds[top_indices], sizes[has_words])
        ]
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        values = sum_selected_rows(
            self.landmarks.kernel(sentences.lexicon.take(unique_ids)),
            inverse,
            sizes_to_offsets(sizes),
        )
        return [
            to_list_array(values.ravel(), np.arange(len(part) + 1) * values.shape[1])
        ]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the calibration features of each text.

        These are an intercept, the maximum margin, and the ``log1p`` of three totals: the margin in
        excess of 0, the margin in excess of ``_DOUBTFUL_MARGIN``, and the sentence count.
        """
        sentences = _Sentences.of(texts)
        margins = self.margins(sentences)
        row_indices = offsets_to_row_indices(sentences.bounds)
        max_margins = np.full(len(texts), _CLEAN_MARGIN)
        np.maximum.at(max_margins, row_indices, margins)
        sums = [
            np.bincount(row_indices, np.maximum(margins - threshold, 0), len(texts))
            for threshold in (0, _DOUBTFUL_MARGIN)
        ]
        return np.column_stack(
            [
                np.ones(len(texts)),
                max_margins,
                *np.log1p([*sums, np.diff(sentences.bounds)]),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM (``machine``) with a logistic ``calibration`` from margins to document probabilities."""

    machine: _KernelSVM
    calibration: np.ndarray

    def _scores(self, texts: pa.Array) -> np.ndarray:
        has_words = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0
        return np.where(
            has_words, sigmoid(self.machine.evidence(texts) @ self.calibration), 0.0
        )

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that each text is toxic. Null or blank texts score 0.

        The score uses every sentence of the text, regardless of length, and depends on no other column.
        """
        return score_column(self._scores, sanitize_text(text_column), _SLICE_BYTES)


def _word_document_counts(part: pa.RecordBatch) -> list:
    sentences = _Sentences.of(part["text"])
    word_ids, offsets = distinct_by_row(
        offsets_to_row_indices(sentences.word_bounds[sentences.bounds]),
        sentences.words,
        len(part),
    )
    toxic_counts = np.bincount(
        word_ids, np.repeat(part["label"].to_numpy(), np.diff(offsets))
    )
    return [sentences.lexicon, toxic_counts, np.bincount(word_ids) - toxic_counts]


def _initial_classifier(sample: DataFrame, landmark_count: int) -> _KernelSVM:
    """Build the initial SVM, selecting and weighting landmarks by a lower confidence bound on their toxicity odds."""
    counts = map_slices(
        sample,
        _word_document_counts,
        "word string, toxic double, clean double",
        slice_bytes=_SLICE_BYTES,
    )
    toxic_count = F.sum("toxic") + 1
    clean_count = F.sum("clean") + 1
    odds = (
        toxic_count / clean_count * exp(-1.5 * sqrt(1 / toxic_count + 1 / clean_count))
    )
    by_word = counts.filter(length("word").between(1, _MAX_LANDMARK_LENGTH)).groupBy(
        "word"
    )
    top_words = (
        by_word.agg(*alias_columns(odds=odds))
        .orderBy(desc("odds"), xxhash64("word"))
        .limit(landmark_count)
        .toArrow()
    )
    return _KernelSVM(
        Landmarks(top_words["word"].combine_chunks()),
        np.log1p(top_words["odds"].to_numpy() ** 2),
        0.0,
    )


def _collect_feature_matrix(
    df: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's feature matrix and labels to the driver, ordered by ``place``."""
    table = df.toArrow().sort_by("place")
    values, _ = from_list_array(table["values"].combine_chunks())
    return values.reshape(len(table), num_features), table["label"].to_numpy()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    landmarks: int = 512,
    max_documents: int = 12_000,
    max_bytes: int = 48 << 20,
    cost: float = 1.0,
) -> ToxicityModel:
    """Train a model from ``labels``, which has ``doc_id`` and ``label`` columns (1 for toxic, 0 for clean).

    The model is fitted to a random sample of at most ``max_documents`` labelled texts and
    ``max_bytes`` of text. Null, invalid and conflicting labels are ignored, and duplicate rows count
    once. If there are no labels, every non-blank text scores 0.5.
    """
    with working_tables(docs.sparkSession) as materializer:
        keys = bounded_sample(
            labelled_keys(docs, labels, materializer), max_documents, max_bytes
        )
        sample = materializer(
            labelled_texts(docs, materializer(keys)).repartition(
                max_bytes // _SLICE_BYTES + 1
            )
        )
        svm = _initial_classifier(sample, landmarks)
        whitening = svm.landmarks.whitening()
        hard_negatives = np.zeros((0, whitening.shape[1]), np.float32)
        for _ in range(_NUM_FITS):
            top_sentences = map_slices(
                sample, svm.worst_sentences, "values array<float>", ["label", "place"]
            )
            values, is_toxic = _collect_feature_matrix(top_sentences, len(whitening))
            features = np.concatenate([values @ whitening, hard_negatives])
            is_toxic = np.pad(is_toxic, (0, len(hard_negatives)))
            weights, bias = fit_linear_svm(
                [(slice(None), row) for row in features],
                is_toxic,
                features.shape[1],
                cost,
            )
            svm = _KernelSVM(svm.landmarks, whitening @ weights, bias)
            # Hard negative mining: retain the highest-scoring clean sentences so the next fit does not regress on them.
            negative_indices = np.flatnonzero(is_toxic == 0)
            margins = (features @ weights.astype(np.float32))[negative_indices]
            hard_negatives = features[
                negative_indices[np.argsort(-margins)[: len(values) // 4]]
            ]

        def compute_calibration_features(part: pa.RecordBatch) -> list[pa.Array]:
            return [
                to_list_array(
                    svm.evidence(part["text"]).ravel(),
                    np.arange(len(part) + 1) * _EVIDENCE_SIZE,
                )
            ]

        calibration_features = map_slices(
            sample,
            compute_calibration_features,
            "values array<double>",
            ["label", "place"],
        )
        values, is_toxic = _collect_feature_matrix(calibration_features, _EVIDENCE_SIZE)
    return ToxicityModel(svm, fit_logistic(values, is_toxic, np.ones(len(values))))
