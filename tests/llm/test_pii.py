"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import inline

from cyclemart.llm import queries
from cyclemart.llm.label_model import fit_label_model
from cyclemart.llm.pii import find_pii, fit_span_model, redact
from tests.llm.corpora import write_corpus, make_documents_df, edge_case_rows
from tests.support import assert_rows, physical_plan, collect_rows, count_shuffles


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def apply_reference_rules(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        if re.search("[@0-9]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES)
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_base_spans_match_reference_rules_on_fuzzed_and_edge_case_texts(
    spark, tmp_path
):
    numeric_fragments = [
        "1.2.",
        "255",
        "256",
        "0000000000001",
        "4111 1111 1111 1111",
        "+1 (255) 555-8013",
    ]
    fragments = [*"a_.@-+ ()0\n😀é", "b@c.d", *numeric_fragments]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(3000)
    ]
    stress_rows = [
        (5000, "1 " * 100_000),
        (5001, "a@b" + ".c" * 50_000),
        (5002, "é x@y.z " * 20_000),
        *edge_case_rows(),
    ]
    result_df = queries.personal_data(
        spark,
        write_corpus(tmp_path, documents=make_documents_df(spark, rows + stress_rows)),
    )
    assert_rows(
        result_df.drop("spans"),
        [apply_reference_rules(*row) for row in rows + stress_rows],
    )


def test_classifier_adds_only_secret_spans_on_sample_corpus(spark, medium_dir):
    docs_df = queries.read_corpus_table(spark, medium_dir)
    result_df = queries.personal_data(spark, medium_dir)
    assert_rows(
        result_df.drop("spans"),
        [
            apply_reference_rules(*row)
            for row in collect_rows(docs_df.select("doc_id", "text"))
        ],
    )
    added_spans_df = find_pii(docs_df).select(inline("spans")).where("NOT is_base")
    assert set(collect_rows(added_spans_df.select("kind"))) == {("secret",)}


def test_label_model_estimates_labeler_accuracy_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((50_000, 3)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 3)) < 0.7)
    estimates, _ = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), prior=0.3
    )
    assert estimates == pytest.approx(accuracies, abs=0.02)


def test_redacts_labeler_supported_spans_without_udfs_or_shuffles(spark):
    cases = {
        "Dear Maria Quintero, call (212) 555-0142.": "Dear <name>, call <local_phone>.",
        "Jo lives at 12 Elm Tree Road, born on 1984-02-29": "Jo lives at <street_address>, born on <birth_date>",
        "SSN: 078-05-1120, order 000-00-1120": "SSN: <social_security_number>, order 000-00-1120",
        'password="0123456789abcdef01" 😀 jo [at] gmail [dot] com': 'password="<secret>" 😀 <spelled_email>',
        "New York, published 2020-01-01, version 1.2.3": "New York, published 2020-01-01, version 1.2.3",
        "é +1.20.30.40.555 a@b.co": "é <phone> <email>",
        None: "",
    }
    docs_df = make_documents_df(spark, enumerate(cases))
    redacted_df = redact(docs_df, fit_span_model(docs_df))
    assert redacted_df.columns == docs_df.columns and count_shuffles(redacted_df) == 0
    assert not re.search("EvalPython|InArrow|InPandas", physical_plan(redacted_df))
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_uncorroborated_labeler_is_downweighted(spark):
    hash_rows = [
        (doc_id, f"see {hashlib.md5(bytes(doc_id)).hexdigest()}")
        for doc_id in range(500)
    ]
    docs_df = make_documents_df(
        spark, [*hash_rows, (1000, "token = 0123456789abcdef0123")]
    )
    with_secrets_df = find_pii(docs_df).where(
        "exists(spans, span -> span.kind = 'secret')"
    )
    assert_rows(with_secrets_df.select("doc_id"), [(1000,)])


def test_empty_input_returns_no_rows(spark):
    assert find_pii(make_documents_df(spark, [])).count() == 0
