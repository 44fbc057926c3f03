"""Substring deduplication: remove every passage that occurs more than once in the corpus.

1. Use recompression to assign each word window an anchor, a high-level symbol shared by identical windows.
   Runs of adjacent windows have the same anchor, so there are far fewer anchors than words.
2. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate.
3. Verify the remaining candidate windows by counting their 96-bit fingerprints across the corpus.
4. Remove the words covered by duplicate windows.

Both counts are partially aggregated before the shuffle and occurrences are never compared pairwise,
so a passage may occur in any number of documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    inline,
    monotonically_increasing_id,
    struct,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.llm.arrays import (
    from_list_array,
    hash_ngrams,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
    to_list_array,
)
from cyclemart.llm.corpus import keyed_texts, split_by_findings, join_texts
from cyclemart.llm.recompression import find_window_anchors
from cyclemart.llm.tasks import Materializer, map_slices, working_tables
from cyclemart.llm.words import Words, split_words
from cyclemart.operators.joins import lookup_join
from cyclemart.storage.scratch import materialize

_ANCHOR_RUNS_SCHEMA = (
    "stretches array<struct<anchor: long, occurrences: int, start: int, size: int>>"
)
_FINGERPRINT_SCHEMA = "fingerprint long, check int, serial long, start int"
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string"


def _find_anchor_runs(part: pa.RecordBatch, window: int) -> list[pa.Array]:
    """Return each text's runs of windows sharing an anchor, with the anchor's count in the run capped at 2."""
    words = split_words(part["text"])
    anchors, positions = find_window_anchors(words.hashes(), window)
    counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], counts)
    row_indices = np.repeat(np.arange(len(part)), counts)
    anchors = anchors[window_starts]
    positions = positions[window_starts]

    run_starts = find_run_starts(row_indices, anchors)
    run_sizes = np.diff(run_starts, append=len(window_starts))
    fields = {
        "anchor": anchors[run_starts].view(np.int64),
        "occurrences": 1
        + (positions[run_starts] != positions[run_starts + run_sizes - 1]),
        "start": window_starts[run_starts] - words.bounds[row_indices[run_starts]],
        "size": run_sizes,
    }
    return [
        to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(window_starts[run_starts], words.bounds),
        )
    ]


def _expand_candidate_windows(
    part: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the runs in ``suspects`` into the row index and first word index of each window."""
    runs = part["suspects"].flatten()
    row_indices = np.repeat(
        np.arange(len(part)), part["suspects"].value_lengths().fill_null(0).to_numpy()
    )
    sizes = runs.field("size").to_numpy()
    return np.repeat(row_indices, sizes), concat_ranges(
        words.bounds[row_indices] + runs.field("start").to_numpy(), sizes
    )


def _compute_fingerprints(part: pa.RecordBatch, window: int) -> list[np.ndarray]:
    words = split_words(part["text"])
    row_indices, window_starts = _expand_candidate_windows(part, words)
    hashes = words.hashes()
    fingerprints, checksums = (
        hash_ngrams(variant, window)[window_starts].view(np.int64)
        for variant in (hashes, ~hashes)
    )
    return [
        fingerprints,
        checksums >> 32,
        part["serial"].to_numpy()[row_indices],
        window_starts - words.bounds[row_indices],
    ]


def _cut(part: pa.RecordBatch, window: int) -> list:
    words = split_words(part["text"])
    is_duplicate = np.zeros(len(words.starts), np.int32)
    is_duplicate[_expand_candidate_windows(part, words)[1]] = 1
    unique_starts, offsets = from_list_array(part["cleared"])
    is_duplicate[words.bounds[offsets_to_row_indices(offsets)] + unique_starts] = 0
    coverage = np.cumsum(is_duplicate)
    coverage[window:] -= coverage[:-window].copy()

    retained_indices = np.flatnonzero(coverage == 0)
    removed_indices = np.flatnonzero(coverage)
    row_indices = offsets_to_row_indices(words.bounds)[removed_indices]
    run_starts = find_run_starts(
        row_indices, removed_indices - np.arange(len(removed_indices))
    )
    starts = removed_indices[run_starts] - words.bounds[row_indices[run_starts]]
    spans = pa.record_batch(
        {
            "start": starts,
            "end": starts + np.diff(run_starts, append=len(removed_indices)),
        }
    ).to_struct_array()
    return [
        np.diff(words.bounds),
        np.diff(np.searchsorted(removed_indices, words.bounds)),
        to_list_array(
            spans, np.searchsorted(removed_indices[run_starts], words.bounds)
        ),
        words.joined(retained_indices, np.searchsorted(retained_indices, words.bounds)),
    ]


def _find_candidates(
    docs: DataFrame, window: int, materializer: Materializer
) -> DataFrame:
    """Return the ``row_key``, ``serial`` id and candidate runs (``suspects``) of each text with a repeated anchor."""
    with working_tables(docs.sparkSession) as local_materializer:
        parsed = map_slices(
            keyed_texts(docs),
            partial(_find_anchor_runs, window=window),
            _ANCHOR_RUNS_SCHEMA,
            keep=["row_key"],
        )
        parsed = local_materializer(
            parsed.withColumn("serial", monotonically_increasing_id())
        )
        runs = parsed.select("serial", inline("stretches"))
        anchor_counts = runs.groupBy("anchor").agg(
            F.sum("occurrences").alias("occurrences")
        )
        repeated_anchors = local_materializer(
            anchor_counts.filter("occurrences > 1").select("anchor")
        )
        by_row = lookup_join(
            runs.drop("occurrences"), repeated_anchors, "anchor", how="left_semi"
        ).groupBy("serial")
        candidates = by_row.agg(collect_list(struct("start", "size")).alias("suspects"))
        return materializer(
            candidates.join(
                parsed.select("serial", "row_key"), "serial"
            ).dropDuplicates(["row_key"])
        )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that is repeated within or across documents.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on
    the original input, and all occurrences are removed. For each row, returns ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` spans as word indices (end exclusive) and ``kept_text``, the remaining
    words joined by single spaces.

    Null or empty texts have no words, and nothing is removed from texts shorter than the window. Rows
    with null or duplicate ids are treated as separate documents, so every window of a duplicated row is
    a duplicate. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    with working_tables(docs.sparkSession) as materializer:
        candidates = _find_candidates(docs, window, materializer)
        fingerprints = map_slices(
            join_texts(docs, candidates),
            partial(_compute_fingerprints, window=window),
            _FINGERPRINT_SCHEMA,
        )
        aggregates = alias_columns(
            times=count("*"), serial=F.min("serial"), start=F.min("start")
        )
        unique_windows = (
            fingerprints.groupBy("fingerprint", "check")
            .agg(*aggregates)
            .filter("times = 1")
        )
        false_positives = unique_windows.groupBy("serial").agg(
            collect_list("start").alias("cleared")
        )
        findings = materialize(
            candidates.join(false_positives, "serial", "left").drop("serial")
        )

    candidate_docs, other_docs = map(keyed_texts, split_by_findings(docs, findings))
    annotated_docs = candidate_docs.join(findings, "row_key", "left").unionByName(
        other_docs, allowMissingColumns=True
    )
    annotated_docs = annotated_docs.select(
        "row_key.doc_id", "text", "suspects", "cleared"
    )
    return map_slices(
        annotated_docs, partial(_cut, window=window), _RESULT_SCHEMA, keep=["doc_id"]
    )
