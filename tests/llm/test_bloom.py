from cyclemart.llm import bloom
from cyclemart.llm.bloom import split_by_bloom_filter
from cyclemart.llm.corpus import keyed_texts, exclude_findings
from cyclemart.llm.jaccard_join import drop_near_duplicates
from cyclemart.llm.substring_dedup import remove_repeated_passages
from cyclemart.storage.scratch import materialize
from tests.llm.corpora import make_documents_df, random_text
from tests.support import assert_rows, physical_plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 10), "id"
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert (
        2_000 <= candidates_df.count() < 2_200
        and candidates_df.count() + unmatched_df.count() == 20_000
    )


def test_scans_documents_once_when_findings_exceed_filter_capacity(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    expected = [(100, "stays"), (100, "stays"), (101, None), (None, "no id")]
    docs_df = materialize(
        make_documents_df(
            spark, [*((doc_id, "goes") for doc_id in range(60)), *expected]
        )
    )
    result_df = exclude_findings(
        docs_df,
        materialize(keyed_texts(docs_df).filter("text = 'goes'").select("row_key")),
    )
    assert physical_plan(result_df).count(") Scan parquet") == 2
    assert_rows(result_df.select("doc_id", "text"), expected)


def test_saturated_filters_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_SATURATING_KEYS_PER_WORD", 0)
    text = random_text(1, 100)
    docs_df = make_documents_df(
        spark, [(1, text), (2, f"{text} more"), (3, random_text(3, 100)), (4, None)]
    )
    assert_rows(drop_near_duplicates(docs_df).select("doc_id"), [(1,), (3,), (4,)])
    num_shared_words = len(text.split())
    removed_counts_df = remove_repeated_passages(docs_df).select("doc_id", "n_removed")
    assert_rows(
        removed_counts_df,
        [(1, num_shared_words), (2, num_shared_words), (3, 0), (4, 0)],
    )
