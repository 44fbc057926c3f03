import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclemart.llm import jaccard_join, queries
from cyclemart.llm.arrays import sizes_to_offsets
from cyclemart.llm.definitions import NEAR_DUPLICATES_SQL
from cyclemart.llm.divide_skip import InvertedIndex, merge_skip
from cyclemart.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from cyclemart.storage.scratch import materialize
from tests.llm.corpora import (
    assert_matches_definition,
    write_corpus,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows

_SETS = st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=12)


def flatten_sets(sets):
    return np.array(
        [value for values in sets for value in sorted(values)]
    ), sizes_to_offsets([len(values) for values in sets])


@given(_SETS, st.integers(1, 6))
def test_merge_skip_finds_values_meeting_min_count(posting_lists, min_count):
    postings, offsets = flatten_sets(posting_lists)
    counts = Counter(postings.tolist())
    matches = merge_skip(
        postings.data, offsets[:-1].tolist(), offsets[1:].tolist(), min_count
    )
    assert list(matches) == sorted(
        (value, count) for value, count in counts.items() if count >= min_count
    )


@settings(max_examples=300, deadline=None)
@given(
    _SETS,
    st.sampled_from([Fraction(1, 10), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_inverted_index_search_matches_brute_force(sets, threshold):
    index = InvertedIndex(*flatten_sets(sets), threshold)
    for query_id, query in enumerate(sets):
        candidates = list(enumerate(sets))[query_id + 1 :]
        similar = [
            (set_id, other)
            for set_id, other in candidates
            if len(query & other) >= threshold * len(query | other)
        ]
        expected = [(set_id, len(query & other)) for set_id, other in similar]
        assert list(index.search(query_id, query_id + 1, lambda _: True)) == expected


def edit_chain_texts():
    """Generate texts by randomly editing earlier ones, forming near-duplicate chains that larger edits break."""
    rng = random.Random(3)
    texts = [random_text(seed, 40, 30).split() for seed in range(4)]
    for _ in range(160):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = random_text(
                rng.randrange(1000), rng.randrange(2), 30
            ).split()
        texts.append(words)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def sets_and_similar_pairs(rows, threshold):
    shingles = {
        doc_id: set(zip(words := text.split(), words[1:])) for doc_id, text in rows
    }
    pairs = (
        (a, b, Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])))
        for a, b in combinations(shingles, 2)
    )
    return shingles, [pair for pair in pairs if pair[2] >= threshold]


@pytest.fixture
def tiny_parts(monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_NODES", 3)


def test_clusters_match_brute_force_with_small_search_partitions(spark, tiny_parts):
    rows = edit_chain_texts()
    shingle_sets, edges = sets_and_similar_pairs(rows, Fraction(9, 10))
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for src, dst, _ in edges:
        low, high = sorted((cluster_ids[src], cluster_ids[dst]))
        cluster_ids = {
            doc_id: low if label == high else label
            for doc_id, label in cluster_ids.items()
        }
    assert 10 < len(set(cluster_ids.values())) < 100
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), shingle_words=2, threshold=0.9
    )
    assert_rows(
        clusters_df,
        [
            (doc_id, len(shingles), cluster_ids[doc_id])
            for doc_id, shingles in shingle_sets.items()
        ],
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tiny_parts):
    rows = edit_chain_texts()
    sets, edges = sets_and_similar_pairs(rows, Fraction(4, 5))
    canonical_ids = {
        doc_id: min(other for other in sets if sets[other] == shingles)
        for doc_id, shingles in sets.items()
    }
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, rows), shingle_words=2
    )
    assert_rows(members_df, canonical_ids.items())
    assert_rows(
        pairs_df,
        [
            (a, b, float(jaccard))
            for a, b, jaccard in edges
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_prunes_templated_documents_below_threshold_before_search(spark):
    templated_rows = [
        (doc_id, f"{random_text(0, 88)} {random_text(doc_id, 12, 10**6)}")
        for doc_id in range(1, 300)
    ]
    assert (
        jaccard_join._SimilarityJoin(
            make_documents_df(spark, templated_rows), 4, 0.85, materialize
        )
        .neighbourhoods()
        .isEmpty()
    )


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    assert_matches_definition(
        queries.near_duplicates(spark, medium_dir), medium_dir, NEAR_DUPLICATES_SQL
    )


def test_edge_cases_threshold_boundary_and_skewed_cluster_match_reference_sql(
    spark, tmp_path, as_if_large
):
    words = random_text(7, 24).split()
    boundary_rows = [(1, " ".join(words[:20])), (2, " ".join(words[:23]).upper())]
    short_rows = [(3, "a b"), (4, "A\tB"), (5, "b a"), (None, "a b")]
    skewed_rows = [
        (doc_id, f"{random_text(8, 60)} {doc_id % 300}") for doc_id in range(100, 600)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=make_documents_df(
            spark, [*edge_case_rows(), *boundary_rows, *short_rows, *skewed_rows]
        ),
    )
    assert_matches_definition(
        queries.near_duplicates(spark, data_dir), data_dir, NEAR_DUPLICATES_SQL
    )


def test_keeps_min_id_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 50)
    other_text = random_text(2, 50)
    expected = [(1, f"{text} more"), (3, other_text), (4, None), (5, ""), (None, text)]
    docs_df = make_documents_df(
        spark, [*expected, (2, text), (3, other_text), (6, text)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0
