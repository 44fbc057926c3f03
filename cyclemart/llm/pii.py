"""Weakly supervised PII detection using only native Spark expressions.

A single scan extracts candidate spans and applies three labeling functions to them. Candidates are
counted by their combination of votes and features, giving a table whose size is independent of the
corpus. Expectation-maximization on that table estimates each labeler's reliability and each
combination's probability of being PII. A logistic span classifier is trained on these soft labels,
with additional features that no labeler uses. Its weights are embedded in a Spark expression, so
texts and spans are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from cyclemart.functions.columns import any_of, alias_columns
from cyclemart.llm.corpus import select_texts, sanitize_text
from cyclemart.llm.label_model import fit_label_model
from cyclemart.llm.linear import fit_logistic
from cyclemart.llm.pii_labelers import ENTITY_TYPES, EntityType
from cyclemart.storage.scratch import materialize

LABELERS = ("regex", "gazetteer", "context")
_SPAN_FEATURES = ("is_long", "follows_label", "starts_line", "is_quoted")
_EVIDENCE_FIELDS = (*LABELERS, *_SPAN_FEATURES)

# Prior probability that a candidate is PII, for base entity types and for the other, less precise patterns.
_BASE_PRIOR, _OTHER_PRIOR = 0.7, 0.3

_CONTEXT_CHARACTERS = 40


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of a non-negative array by doubling, in O(n log n) rather than O(n^2)."""
    strides = transform(
        sequence(lit(0), log2(size(values) + 1).cast("int")),
        lambda step: F.pow(2, step),
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: combine(x, coalesce(get(acc, i - stride.cast("int")), lit(0))),
        )

    return aggregate(strides, values, scan_step)


def _build_candidate(
    type_id: int, entity_type: EntityType, match: Column, context: Column, end: Column
) -> Column:
    evidence = alias_columns(
        regex=entity_type.regex.vote(match),
        gazetteer=entity_type.gazetteer.vote(match),
        context=entity_type.context.vote(context),
        is_long=(length(match) >= 20).cast("int"),
        follows_label=context.rlike(r"[:=][ \"']{0,2}\z").cast("int"),
        starts_line=context.rlike(r"(?:\A|\n)\z").cast("int"),
        is_quoted=context.rlike(r"[\"'<(]\z").cast("int"),
    )
    is_base = (
        entity_type.is_valid(match)
        if entity_type.is_valid
        else lit(None).cast("boolean")
    )
    return struct(
        *alias_columns(
            start=end - length(match), kind=lit(type_id), end=end, is_base=is_base
        ),
        *evidence,
    )


def _extract_candidates_by_type(
    type_id: int, entity_type: EntityType, text: Column
) -> Column:
    """Return one entity type's candidates, or null if none. Offsets are prefix sums of match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))

        def to_candidate(end: Column, i: Column) -> Column:
            context = right(gaps[i], lit(_CONTEXT_CHARACTERS))
            return _bind_once(
                context,
                lambda context: _build_candidate(
                    type_id, entity_type, matches[i], context, end
                ),
            )

        return transform(
            _bind_once(
                lengths, lambda lengths: _prefix_scan(lengths, lambda a, b: a + b)
            ),
            to_candidate,
        )

    def locate_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            _bind_once(
                split(text, entity_type.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    matches = regexp_extract_all(text, lit(entity_type.pattern), 0)
    return when(
        any_of(text.contains(substring) for substring in entity_type.needs),
        _bind_once(matches, locate_if_matched),
    )


def _extract_candidates() -> Column:
    def extract_all_types(text: Column) -> Column:
        return array(
            *(
                _extract_candidates_by_type(type_id, entity_type, text)
                for type_id, entity_type in enumerate(ENTITY_TYPES)
            )
        )

    return flatten(
        F.filter(
            _bind_once(sanitize_text(), extract_all_types),
            lambda candidates: candidates.isNotNull(),
        )
    )


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the classifier's bias and weights, per entity type."""

    reliabilities: dict[str, dict[str, float]]
    weights: list[list[float]]

    @staticmethod
    def fit(candidates: DataFrame) -> SpanModel:
        """Fit on the ``candidates`` column. Each entity type has at most 3^3 * 2^4 vote and feature combinations."""
        pattern_counts = (
            candidates.select(inline("candidates"))
            .groupBy("kind", *_EVIDENCE_FIELDS)
            .count()
            .collect()
        )
        table = np.array(sorted(pattern_counts), float).reshape(
            -1, len(_EVIDENCE_FIELDS) + 2
        )
        reliabilities, weights = {}, []
        for type_id, entity_type in enumerate(ENTITY_TYPES):
            evidence, counts = (type_rows := table[table[:, 0] == type_id])[
                :, 1:-1
            ], type_rows[:, -1]
            prior = _BASE_PRIOR if entity_type.is_valid else _OTHER_PRIOR
            estimates, soft_labels = fit_label_model(
                evidence[:, : len(LABELERS)], counts, prior
            )
            reliabilities[entity_type.name] = dict(zip(LABELERS, estimates.tolist()))
            weights.append(
                fit_logistic(
                    np.insert(evidence, 0, 1, axis=1), soft_labels, counts, penalty=0.01
                ).tolist()
            )
        return SpanModel(reliabilities, weights)

    def spans(self, candidates: Column) -> Column:
        """Return valid base spans and other spans accepted by the classifier, sorted by start and entity type."""

        def is_accepted(candidate: Column) -> Column:
            weights = lit(self.weights)[candidate["kind"]]
            logit = sum(
                (
                    weights[i] * candidate[name]
                    for i, name in enumerate(_EVIDENCE_FIELDS, 1)
                ),
                weights[0],
            )
            return coalesce(candidate["is_base"], logit > 0)

        def to_span(candidate: Column) -> Column:
            type_name = lit([entity_type.name for entity_type in ENTITY_TYPES])[
                candidate["kind"]
            ]
            offsets = alias_columns(start=candidate["start"], end=candidate["end"])
            return struct(
                type_name.alias("kind"),
                *offsets,
                candidate["is_base"].isNotNull().alias("is_base"),
            )

        return transform(sort_array(F.filter(candidates, is_accepted)), to_span)


def _materialize_candidates(docs: DataFrame) -> DataFrame:
    return materialize(
        select_texts(docs).select("doc_id", _extract_candidates().alias("candidates"))
    )


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the same model on ``docs`` as ``find_pii`` does, for inspection or for use with ``redact``."""
    return SpanModel.fit(_materialize_candidates(docs))


def find_pii(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with the fields ``kind``, ``start``, ``end`` and ``is_base``.

    Offsets are in code points and ``end`` is exclusive. Base spans are emails, IP addresses, payment
    cards and international phone numbers that pass rule-based validation. The classifier adds spans
    of the other ``ENTITY_TYPES`` and never removes a base span. Spans of different types may overlap;
    those with the same start follow the order of ``ENTITY_TYPES``.

    Null or empty texts have no spans. Each row is scanned in full and independently, regardless of
    its id. Other columns are ignored, and empty input returns no rows.
    """
    candidates = _materialize_candidates(docs)
    return candidates.select(
        "doc_id", SpanModel.fit(candidates).spans(col("candidates")).alias("spans")
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as ``<email>``.

    Null texts become empty strings. A span fully covered by earlier spans gets no placeholder.
    """

    def replace_spans(text: Column, spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = substr(text, max_ends[i] + 1, span["start"] - max_ends[i])
            return when(
                span["end"] > max_ends[i], concat(gap, lit("<"), span["kind"], lit(">"))
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            substr(text, element_at(max_ends, -1) + 1),
        )

    def redact_text(spans: Column) -> Column:
        max_ends = _prefix_scan(array_prepend(spans["end"], 0), greatest)
        return _bind_once(
            sanitize_text(),
            lambda text: _bind_once(
                max_ends, lambda max_ends: replace_spans(text, spans, max_ends)
            ),
        )

    return docs.withColumn(
        "text", _bind_once(model.spans(_extract_candidates()), redact_text)
    )
