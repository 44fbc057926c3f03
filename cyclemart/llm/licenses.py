"""Detect each file's license from its text, falling back to the nearest license file up the directory tree.

Spans of text with closely spaced template bigrams are scored against all templates by the cosine
similarity of sparse unigram and bigram TF-IDF vectors. This detects headers, full license files and
trailing notices, regardless of the surrounding comment syntax.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    max_by,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.llm.arrays import (
    distinct_by_row,
    hash_ngrams,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from cyclemart.llm.corpus import sanitize_text
from cyclemart.llm.license_templates import TEMPLATES
from cyclemart.llm.sparse import SparseRows, lookup_indices, normalize_rows
from cyclemart.llm.tasks import map_slices, sum_arrays
from cyclemart.llm.words import split_normalized_words
from cyclemart.operators.joins import lookup_join
from cyclemart.storage.scratch import materialize

# SPDX value for a license that could not be determined.
UNKNOWN_LICENSE = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)^(?:licen[cs]e|copying|unlicense)(?:[._-].*)?$"

# A span ends after this many words without a template bigram.
_MAX_GAP = 8

# Also score single lines and adjacent line pairs to detect titles and notices inside long spans.
_LINE_GROUPS = ((1, 0), (2, 0), (2, 1))


class _TemplateMatcher:
    """TF-IDF matcher for license templates. Call ``weigh`` to build the template vectors before matching."""

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        words = split_normalized_words(
            pa.array([text for _, text in templates], pa.string())
        )
        self._licenses = pa.array([name for name, _ in templates], pa.string())
        self._rows, hashes = self._grams(
            words.hashes(), words.bounds[:-1], np.diff(words.bounds)
        )
        self.terms, self._numbers = np.unique(hashes, return_inverse=True)

    @staticmethod
    def _grams(
        hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span index and hash of every unigram and bigram in the given spans."""
        rows = np.arange(len(sizes))
        bigram_counts = np.maximum(sizes - 1, 0)
        ngrams = [
            hashes[concat_ranges(starts, sizes)],
            hash_ngrams(hashes, 2)[concat_ranges(starts, bigram_counts)],
        ]
        return np.concatenate(
            [np.repeat(rows, sizes), np.repeat(rows, bigram_counts)]
        ), np.concatenate(ngrams)

    def count(self, totals: np.ndarray, batch: pa.RecordBatch) -> None:
        """Add the batch's per-term document frequencies and document count to ``totals``."""
        words = split_normalized_words(batch["text"])
        rows, hashes = self._grams(
            words.hashes(), words.bounds[:-1], np.diff(words.bounds)
        )
        term_ids = lookup_indices(self.terms, hashes)
        distinct_terms, _ = distinct_by_row(
            rows[term_ids >= 0], term_ids[term_ids >= 0], len(batch)
        )
        totals += np.append(
            np.bincount(distinct_terms, minlength=len(self.terms)), len(batch)
        )

    def weigh(self, totals: np.ndarray) -> None:
        """Build the template vectors, combining IDF over files and licenses so license names distinguish notices."""
        license_ids = (
            pc.dictionary_encode(self._licenses).indices.to_numpy().astype(np.int64)
        )
        license_terms, _ = distinct_by_row(
            license_ids[self._rows], self._numbers, len(license_ids)
        )
        license_idf = np.log((license_ids.max() + 1) / np.bincount(license_terms)) + 1
        self._idf = np.sqrt(
            (np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1) * license_idf
        )
        self._vectors = SparseRows(
            *self._unit_vectors(self._rows, self._numbers), len(self._licenses)
        )

    def _unit_vectors(
        self, rows: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build normalized TF-IDF vectors. Out-of-vocabulary terms (-1) get the mean IDF of the span's known terms."""
        keys, counts = np.unique(rows << 32 | term_ids + 1, return_counts=True)
        rows = keys >> 32
        term_ids = (keys & 0xFFFFFFFF) - 1
        idf = np.where(term_ids >= 0, self._idf[term_ids], 0)
        mean_idf = np.bincount(rows, idf) / np.maximum(
            np.bincount(rows, term_ids >= 0), 1
        )
        weights = np.where(
            term_ids >= 0, idf * (1 + np.log(counts)), mean_idf[rows] * np.sqrt(counts)
        )
        return rows, term_ids, normalize_rows(rows, weights)

    def match(self, batch: pa.RecordBatch, min_similarity: float) -> list[pa.Array]:
        """Return the license and cosine of each text's best match by span length and similarity, or nulls if none."""
        lines = pc.split_pattern(batch["text"], "\n")
        words = split_normalized_words(lines.flatten())
        hashes = words.hashes()
        seeds = np.flatnonzero(lookup_indices(self.terms, hash_ngrams(hashes, 2)) >= 0)
        line, next_line = (
            np.searchsorted(words.bounds, seeds + step, side="right") - 1
            for step in (0, 1)
        )
        line_offsets = lines.offsets.to_numpy()
        row, next_row = offsets_to_row_indices(line_offsets)[[line, next_line]]

        spans = []
        for size, shift in ((len(words.bounds), 0), *_LINE_GROUPS):
            group, next_group = (
                (line_index - line_offsets[row] + shift) // size
                for line_index in (line, next_line)
            )
            in_group = np.flatnonzero((row == next_row) & (group == next_group))
            positions = seeds[in_group]
            run_starts = find_run_starts(
                row[in_group],
                group[in_group],
                np.cumsum(np.diff(positions, prepend=0) > _MAX_GAP),
            )
            run_ends = np.append(run_starts, len(positions))[1:] - 1
            spans.append(
                np.column_stack(
                    [
                        row[in_group][run_starts],
                        positions[run_starts],
                        positions[run_ends] + 2,
                    ]
                )[run_ends > run_starts]
            )
        rows, starts, ends = np.unique(np.concatenate(spans), axis=0).T

        span_ids, ngrams = self._grams(hashes, starts, ends - starts)
        cosines = self._vectors.dot(
            *self._unit_vectors(span_ids, lookup_indices(self.terms, ngrams)), len(rows)
        )
        best_templates = cosines.argmax(axis=1)
        similarity = np.minimum(cosines.max(axis=1), 1)
        order = np.lexsort((starts, (starts - ends) * similarity**4, rows))
        order = order[similarity[order] >= min_similarity]
        best_spans = np.full(len(batch), -1)
        best_spans[np.unique(rows[order])] = order[find_run_starts(rows[order])]
        indices = pa.array(best_spans, mask=best_spans < 0)
        return [
            self._licenses.take(best_templates).take(indices),
            pa.array(similarity).take(indices),
        ]


def _ancestor_paths(segments: Column) -> Column:
    """Return every prefix of an array of path segments, including the empty prefix."""
    return transform(
        sequence(lit(0), F.size(segments)), lambda depth: F.slice(segments, 1, depth)
    )


def _find_nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Return the ``nearest`` license file in or above each ``directory``, omitting directories with none."""
    # If a directory has several license files, use the highest similarity and break ties by path.
    ranked_file = struct(
        -coalesce("similarity", lit(0.0)),
        "path",
        col("own").alias("license"),
        "similarity",
    )
    license_files = scanned.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    license_files = materialize(license_files.agg(F.min(ranked_file).alias("file")))

    directories = scanned.select("directory").dropna().distinct()
    segments = array_remove(split("directory", "/"), "")
    paths = transform(
        _ancestor_paths(segments), lambda ancestor: array_join(ancestor, "/")
    )
    ancestors = directories.withColumn("ancestor", explode(paths))
    candidates = lookup_join(ancestors, license_files, "ancestor", how="inner")
    return materialize(
        candidates.groupBy("directory").agg(
            max_by("file", length("ancestor")).alias("nearest")
        )
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return each file's ``doc_id``, ``path``, ``license``, ``origin``, ``similarity`` and ``license_path``.

    ``files`` must have ``doc_id``, a slash-separated ``path`` and ``text``. ``templates`` holds
    (license, text) pairs. ``origin`` is "own" if the file's text matches a template; multiple matching
    spans are ranked by length and similarity, with ties going to the earliest. Otherwise the license is
    "inherited" from the nearest license file (LICENSE, COPYING, etc.) up the directory tree, given in
    ``license_path``. A license file that matches no template gets ``UNKNOWN_LICENSE`` and still overrides
    those in parent directories. If there is no match and no license file, the last four columns are null.

    Null or empty texts never match, and files with a null path do not inherit a license. Each row is
    scanned in full and independently, even with duplicate ids or paths. Other columns are ignored,
    and empty input returns no rows.
    """
    rows = files.select(
        "doc_id", col("path").cast("string"), sanitize_text().alias("text")
    )
    matcher = _TemplateMatcher(templates)
    matcher.weigh(
        sum_arrays(rows.select("text"), matcher.count, (len(matcher.terms) + 1,))
    )
    matched = map_slices(
        rows,
        lambda batch: matcher.match(batch, min_similarity),
        "own string, similarity double",
        ["doc_id", "path"],
    )

    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = coalesce(
        try_element_at(segments, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    derived_columns = {
        "directory": array_join(
            F.slice(segments, 1, greatest(F.size(segments) - 1, lit(0))), "/"
        ),
        "is_license_file": is_license_file,
        "own": coalesce("own", when(is_license_file, UNKNOWN_LICENSE)),
    }
    scanned = materialize(matched.withColumns(derived_columns))

    has_own_license = isnotnull("own")
    return lookup_join(
        scanned, _find_nearest_license_files(scanned), "directory"
    ).select(
        "doc_id",
        "path",
        *alias_columns(
            license=coalesce("own", "nearest.license"),
            origin=when(has_own_license, "own").when(isnotnull("nearest"), "inherited"),
            similarity=when(has_own_license, col("similarity")).otherwise(
                col("nearest.similarity")
            ),
            license_path=when(has_own_license, col("path")).otherwise(
                col("nearest.path")
            ),
        ),
    )
