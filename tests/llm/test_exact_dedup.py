import pytest
from pyspark.sql.functions import col

from cyclemart.llm import bloom, queries
from cyclemart.llm.definitions import EXACT_DUPLICATES_SQL
from cyclemart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    assert_matches_definition,
    write_corpus,
    make_documents_df,
    edge_case_rows,
)
from tests.support import assert_rows


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    assert_matches_definition(
        queries.exact_copies(spark, medium_dir), medium_dir, EXACT_DUPLICATES_SQL
    )


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_edge_cases_and_skewed_key_match_reference_sql(
    spark, tmp_path, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rows = [
        *edge_case_rows(),
        *((doc_id, "Hot" if doc_id % 3 else f"text {doc_id}") for doc_id in range(300)),
    ]
    data_dir = write_corpus(tmp_path, documents=make_documents_df(spark, rows))
    assert_matches_definition(
        queries.exact_copies(spark, data_dir), data_dir, EXACT_DUPLICATES_SQL
    )


def test_removes_exact_duplicates_and_preserves_columns(spark):
    rows = [
        (1, "Ab"),
        (2, "aB"),
        (3, "É"),
        (4, "é"),
        (5, None),
        (6, ""),
        (7, "x"),
        (7, "x"),
        (None, "x"),
        (None, "y"),
    ]
    docs_df = make_documents_df(spark, [*rows, (1, "same id, other text")])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (2, "aB"),
        (3, "É"),
        (4, "é"),
        (6, ""),
        (7, "x"),
        (None, "y"),
        (1, "same id, other text"),
    ]
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_duplicate_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).union(spark.range(0, 100_000, 100))
    candidates_df, unique_df = bloom.build_duplicate_key_filter(
        keys_df, col("id")
    ).split(keys_df, col("id"))
    assert candidates_df.filter("id % 100 = 0").count() == 2000
    assert unique_df.count() > 98_000


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).count()
        == drop_exact_duplicates(make_documents_df(spark, [])).count()
        == 0
    )
