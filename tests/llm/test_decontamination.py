import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cyclemart.llm import queries
from cyclemart.llm.decontamination import (
    ContaminationConfig,
    lcs_length,
    drop_contaminated,
    find_contamination,
)
from cyclemart.llm.latent_index import Passages
from cyclemart.llm.words import split_normalized_words
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text
from tests.support import assert_rows


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 5)))
def test_bit_parallel_lcs_matches_dynamic_programming(item_words, doc_words):
    row = [0] * (len(doc_words) + 1)
    for item_word in item_words:
        prev_row, row = row, [0]
        for i, doc_word in enumerate(doc_words):
            row.append(
                prev_row[i] + 1
                if doc_word == item_word
                else max(prev_row[i + 1], row[i])
            )
    assert lcs_length(item_words, doc_words) == row[-1]


def test_sparse_matrix_products_match_dense():
    vocabulary = split_normalized_words(pa.array(["a b c"])).hashes()
    passages = Passages.of(pa.array(["c x A a", "", "x " * 32 + "b"]), vocabulary)
    dense = np.array([[1.0, 0, 1], [0, 0, 0], [0, 1, 0]])
    rhs = np.arange(6.0).reshape(3, 2)
    assert passages.times(rhs).tolist() == (dense @ rhs).tolist()
    assert passages.transposed_times(rhs, 3).tolist() == (dense.T @ rhs).tolist()


@pytest.mark.parametrize(
    "rules",
    [
        ContaminationConfig(),
        ContaminationConfig(rank=100),
        ContaminationConfig(index_bytes=50_000),
    ],
)
def test_detects_items_of_any_length_and_position_even_when_item_count_exceeds_rank(
    spark, rules
):
    rng = random.Random(1)
    items = [
        (
            item_id,
            random_text(10_000 + item_id, rng.choice([6, 15, 40, 64, 200]), 20_000),
        )
        for item_id in range(250)
    ]
    contexts = [
        (
            random_text(doc_id, rng.randrange(90), 20_000),
            random_text(1000 + doc_id, 50, 20_000),
        )
        for doc_id in range(500)
    ]
    injected_texts = [text.upper() for _, text in items] + [""] * 250
    rows = [
        (doc_id, f"{prefix} {injected_texts[doc_id]}, {suffix}")
        for doc_id, (prefix, suffix) in enumerate(contexts)
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), rules
    )
    expected = [
        (doc_id, True, 1, doc_id) if doc_id < 250 else (doc_id, False, 0, None)
        for doc_id in range(500)
    ]
    assert_rows(
        result_df.select("doc_id", "contaminated", "n_items", "item_id"), expected
    )


def test_detects_excerpts_of_long_item_split_across_indexes(spark):
    item_words = random_text(1, 50_000, 10**6).split()
    rows = [
        (1, " ".join(item_words[:600])),
        (2, " ".join(item_words[-600:])),
        (3, random_text(2, 600, 10**6)),
        (4, " ".join(item_words)),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(7, " ".join(item_words))]),
    )
    assert_rows(result_df.select("doc_id", "n_items"), [(1, 1), (2, 1), (3, 0), (4, 1)])


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = random_text(1, 30).split()
    answer = "forty two blue herons"
    near_copy = " ".join(
        "other" if i % 5 == 0 else word for i, word in enumerate(question)
    )
    paraphrase = " ".join(question[15:] + question[:15])
    rows = [
        (1, near_copy),
        (2, paraphrase),
        (3, f"{paraphrase} It is: forty-two blue herons."),
        (4, f"{random_text(2, 30)} {answer}"),
    ]
    benchmark_df = spark.createDataFrame(
        [(7, " ".join(question), answer)], "item_id long, text string, answer string"
    )
    result_df = find_contamination(make_documents_df(spark, rows), benchmark_df).select(
        "doc_id", "lcs_share", "has_answer"
    )
    assert_rows(
        result_df, [(1, 0.8, False), (2, None, None), (3, 0.5, True), (4, None, None)]
    )


def test_drop_contaminated_handles_edge_cases_and_preserves_columns(spark):
    item = random_text(5, 20)
    contaminated_rows = [
        (None, item),
        (1, item),
        (1, item),
        (9010, item),
        (2, f"{random_text(6, 100_000)} {item}"),
    ]
    docs_df = make_documents_df(spark, [*edge_case_rows(), *contaminated_rows])
    ignored_items = [(4, None), (5, ""), (6, "another text"), (None, "?")]
    benchmark_df = make_benchmark_df(
        spark, [(3, item), (3, item), (2, item), *ignored_items]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), edge_case_rows())
    contaminated_df = (
        find_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "n_items", "item_id")
    )
    assert_rows(contaminated_df, [(doc_id, 2, 2) for doc_id, _ in contaminated_rows])


def test_sample_corpus_contamination_matches_substring_search(spark, medium_dir):
    def read_normalized_texts(table_name):
        table = queries.read_corpus_table(spark, medium_dir, table_name).toArrow()
        words = split_normalized_words(table["text"].combine_chunks())
        return list(
            zip(
                table[0].to_pylist(),
                words.joined(np.arange(len(words.starts)), words.bounds).to_pylist(),
            )
        )

    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, any(item in text for _, item in items))
        for doc_id, text in read_normalized_texts("documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, random_text(1, 9))]),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, None)]),
            make_benchmark_df(spark, [(1, random_text(1, 9))]),
        ).count()
        == 1
    )
