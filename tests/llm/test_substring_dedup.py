import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclemart.llm import queries
from cyclemart.llm.arrays import mix64
from cyclemart.llm.definitions import REPEATED_PASSAGES_SQL
from cyclemart.llm.recompression import find_window_anchors
from cyclemart.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_matches_definition,
    write_corpus,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows

_WORDS = st.lists(st.integers(1, 4), max_size=70)


@settings(max_examples=500, deadline=None)
@given(_WORDS, _WORDS.filter(len), _WORDS)
def test_anchor_depends_only_on_its_window(prefix, window, suffix):
    (anchor_hash,), (position,) = find_window_anchors(
        mix64(np.array(window, np.uint64)), len(window)
    )
    anchor_hashes, positions = find_window_anchors(
        mix64(np.array(prefix + window + suffix, np.uint64)), len(window)
    )
    assert (anchor_hashes[len(prefix)], positions[len(prefix)]) == (
        anchor_hash,
        len(prefix) + position,
    )


def test_anchors_are_sparse():
    anchor_hashes, _ = find_window_anchors(
        mix64(np.arange(1, 100_001, dtype=np.uint64)), 35
    )
    assert len(set(anchor_hashes.tolist())) < 100_000 / 6


def brute_force_dedup(rows, window):
    tokenized_docs = [text.split() for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed_positions = {
            pos
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for pos in range(start, start + window)
        }
        yield doc_id, len(removed_positions), " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 9000), (8, 3), (14, 2), (35, 50)]
)
def test_dedup_matches_brute_force_on_spliced_texts(spark, window, vocabulary):
    rng = random.Random(window)
    source_words = random_text(window, 6000, vocabulary).split()
    offsets_by_doc = [
        [rng.randrange(6000) for _ in range(rng.randrange(4))] for _ in range(120)
    ]
    texts = [
        " ".join(
            word
            for start in offsets
            for word in source_words[start : start + rng.randrange(80)]
        )
        for offsets in offsets_by_doc
    ]
    rows = list(enumerate([*texts, "run " * 35, "tick tock " * 30]))
    result_df = remove_repeated_passages(make_documents_df(spark, rows), window)
    assert_rows(
        result_df.select("doc_id", "n_removed", "kept_text"),
        brute_force_dedup(rows, window),
    )


def test_spans_report_removed_word_offsets(spark):
    rows = [(1, "a b c X\n a  b c"), (2, "a b c Y A b c"), (3, "a b")]
    expected = [
        (1, 7, 6, [{"start": 0, "end": 3}, {"start": 4, "end": 7}], "X"),
        (2, 7, 3, [{"start": 0, "end": 3}], "Y A b c"),
        (3, 2, 0, [], "a b"),
    ]
    assert_rows(
        remove_repeated_passages(make_documents_df(spark, rows).coalesce(1), 3),
        expected,
    )


def test_dedup_matches_sql_definition_on_sample_corpus(spark, medium_dir):
    assert_matches_definition(
        queries.repeated_passages(spark, medium_dir), medium_dir, REPEATED_PASSAGES_SQL
    )


def test_dedup_matches_sql_definition_with_edge_cases_and_skew(
    spark, tmp_path, as_if_large
):
    rows = [
        *edge_case_rows(),
        *(
            (i, f"{random_text(i, 20)} {random_text(-1000, 34 + i % 3)}")
            for i in range(200)
        ),
    ]
    data_dir = write_corpus(tmp_path, documents=make_documents_df(spark, rows))
    assert_matches_definition(
        queries.repeated_passages(spark, data_dir), data_dir, REPEATED_PASSAGES_SQL
    )


def test_dedup_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
