"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

A cosine similarity search in a latent semantic space generates candidate spans. Each is then verified at
the word level, using its longest common subsequence (LCS) with the item and the presence of the item's answer.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.llm.corpus import (
    ROW_KEY_TYPE,
    keyed_texts,
    sanitize_text,
    exclude_findings,
)
from cyclemart.llm.latent_index import PASSAGE_WORDS, LatentIndex, fit_latent_index
from cyclemart.llm.tasks import map_slices, shuffles_released
from cyclemart.llm.words import split_normalized_words
from cyclemart.operators.joins import union_all
from cyclemart.storage.scratch import materialize

_MATCH_SCHEMA = f"row_key {ROW_KEY_TYPE}, item_id long, lcs_share double, has_answer boolean, cosine double"

# (item id, word hashes, answer word hashes) for an item or one section of a long item.
_BenchmarkItem = tuple[int | None, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and index size limits for contamination detection.

    A document matches an item if ``copy_share`` of the item's words occur in order within a window
    twice the item's length, or if ``paraphrase_share`` do and the answer appears verbatim nearby.
    Items shorter than ``least_words`` words are skipped because they match by chance. Items longer
    than ``section_words`` are split into even sections, and a match on any section counts.

    A span is verified if it has an estimated ``candidate_share`` of an item passage in a latent space of
    ``rank`` dimensions. To limit broadcast size, each index covers about ``index_bytes`` of the benchmark
    and at most ``index_terms`` distinct words. Larger benchmarks use multiple indexes.
    """

    copy_share: float = 0.7
    paraphrase_share: float = 0.4
    least_words: int = 4
    section_words: int = 256
    candidate_share: float = 0.35
    rank: int = 256
    index_bytes: int = 1 << 20
    index_terms: int = 1 << 15


def lcs_length(item_words: list[int], doc_words: list[int]) -> int:
    """Compute the LCS length with a bit-parallel algorithm that packs a DP row into one integer (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item_words):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(item_words)) - 1
    for mask in filter(None, map(position_masks.get, doc_words)):
        matched = row & mask
        row = (row + matched | row - matched) & full_mask
    return len(item_words) - row.bit_count()


def _extract_last_sentences(text: str, min_words: int) -> str:
    """Return the fewest trailing sentences with at least ``min_words`` words, for use as a fallback answer."""
    sentences = re.split(r"(?<=[.!?:])\s+|\n", text)
    count = 1
    while (
        count < len(sentences) and len(" ".join(sentences[-count:]).split()) < min_words
    ):
        count += 1
    return " ".join(sentences[-count:])


def _hash_words(texts: list[str]) -> list[np.ndarray]:
    words = split_normalized_words(pa.array(texts, pa.string()))
    return np.split(words.hashes(), words.bounds[1:-1])


def _batch_benchmark_items(
    rows: list[Row], config: ContaminationConfig
) -> Iterator[list[_BenchmarkItem]]:
    answers = [
        (
            _extract_last_sentences(text, config.least_words)
            if provided is None
            else provided
        )
        for _, text, provided in rows
    ]
    items, terms = [], set()
    for row, words, answer in zip(
        rows, _hash_words([row.text for row in rows]), _hash_words(answers)
    ):
        if len(words) < max(config.least_words, 1):
            continue
        for section in np.array_split(
            words, math.ceil(len(words) / config.section_words)
        ):
            if items and len(terms) + len(section) > config.index_terms:
                yield items
                items, terms = [], set()
            items.append((row.item_id, section, answer))
            terms.update(section.tolist())
    if items:
        yield items


@dataclass(frozen=True)
class _BenchmarkMatcher:
    """Matches the ``items`` of one index against a batch of documents."""

    items: list[_BenchmarkItem]
    index: LatentIndex
    rules: ContaminationConfig

    def _check(
        self, item_idx: int, words: np.ndarray, first_start: int, last_start: int
    ) -> tuple[float, bool]:
        """Return ``(lcs_share, has_answer)`` for the text around the windows from ``first_start`` to ``last_start``."""
        _, section, answer = self.items[item_idx]
        context = words[
            max(first_start - len(section), 0) : last_start
            + 2 * PASSAGE_WORDS
            + len(section)
            + len(answer)
        ]
        item_words = section.tolist()
        context_words = context.tolist()
        if sum(
            map(set(context_words).__contains__, item_words)
        ) < self.rules.paraphrase_share * len(section):
            return 0.0, False
        windows = (
            context_words[start : start + 2 * len(section)]
            for start in range(0, len(context_words), len(section) // 2 + 1)
        )
        max_lcs = max(lcs_length(item_words, window) for window in windows)
        return (
            max_lcs / len(section),
            len(answer) > 0 and answer.tobytes() in context.tobytes(),
        )

    def __call__(self, batch: pa.RecordBatch) -> list:
        words = split_normalized_words(batch["text"])
        hashes = words.hashes()
        rows, items, starts, cosines = self.index.candidates(
            hashes, words.bounds, self.rules.candidate_share
        )
        order = np.lexsort((starts, items, rows))
        run_breaks = (
            (np.diff(rows[order]) != 0)
            | (np.diff(items[order]) != 0)
            | (np.diff(starts[order]) > PASSAGE_WORDS)
        )

        matches = []
        for run in filter(len, np.split(order, np.flatnonzero(run_breaks) + 1)):
            row_idx, item_idx = rows[run[0]], items[run[0]]
            doc_words = hashes[words.bounds[row_idx] : words.bounds[row_idx + 1]]
            lcs_share, has_answer = self._check(
                item_idx, doc_words, starts[run[0]], starts[run[-1]]
            )
            if lcs_share >= (
                self.rules.paraphrase_share if has_answer else self.rules.copy_share
            ):
                matches.append(
                    (
                        row_idx,
                        self.items[item_idx][0],
                        lcs_share,
                        has_answer,
                        min(float(cosines[run].max()), 1.0),
                    )
                )
        matched_rows, *columns = zip(*matches) if matches else [()] * 5
        return [
            batch["row_key"].take(pa.array(matched_rows, pa.int64())),
            *map(pa.array, columns),
        ]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return a materialized DataFrame with one row per match between a document span and a benchmark item."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"),
        *alias_columns(text=sanitize_text(), answer=answer.cast("string")),
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws("", "text", "answer")))).first()[0] or 0
    )
    num_buckets = math.ceil(total_bytes / config.index_bytes)
    corpus = keyed_texts(docs)

    match_dfs = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).filter("false")]
    for bucket in range(num_buckets):
        rows = items.filter(
            pmod(xxhash64(*items.columns), lit(num_buckets)) == bucket
        ).collect()
        for item_batch in _batch_benchmark_items(rows, config):
            words = [section for _, section, _ in item_batch]
            with shuffles_released(docs.sparkSession):
                offsets = np.cumsum([0, *map(len, words)])
                index = fit_latent_index(
                    corpus.select("text"), np.concatenate(words), offsets, config.rank
                )
            match_dfs.append(
                materialize(
                    map_slices(
                        corpus,
                        _BenchmarkMatcher(item_batch, index, config),
                        _MATCH_SCHEMA,
                    )
                )
            )
    return union_all(match_dfs)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated``, ``n_items`` and its best match by LCS share.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's last
    sentence. Matching ignores case and punctuation. The match columns are ``item_id`` (the lowest on
    ties), ``lcs_share``, ``has_answer`` and ``cosine``, all null for a clean document.

    Null and empty texts are clean, as are all documents if the benchmark is empty. Null and duplicate
    items have no effect. Each row is evaluated on its own full text, regardless of id. Other columns
    are ignored, and empty input returns no rows.
    """
    best_match = F.min(
        struct(-col("lcs_share"), "item_id", "lcs_share", "has_answer", "cosine")
    )
    matches_by_key = _find_matches(docs, benchmark, config).groupBy("row_key")
    match_summary = matches_by_key.agg(
        *alias_columns(best=best_match, n_items=count_distinct(struct("item_id")))
    )
    return (
        keyed_texts(docs)
        .select("row_key")
        .join(materialize(match_summary), "row_key", "left")
        .select(
            "row_key.doc_id",
            *alias_columns(
                contaminated=isnotnull("best"), n_items=coalesce("n_items", lit(0))
            ),
            *(
                f"best.{name}"
                for name in ("item_id", "lcs_share", "has_answer", "cosine")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return exclude_findings(docs, _find_matches(docs, benchmark, config))
