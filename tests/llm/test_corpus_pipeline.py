import corpus_pipeline
from cyclemart.llm.bpe import Vocabulary, decode
from cyclemart.llm.queries import read_corpus_table
from cyclemart.storage.scratch import materialize
from tests.llm.corpora import (
    write_corpus,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows, local_path, collect_rows


def write_pipeline_inputs(spark, data_dir, doc_rows, label_rows, benchmark_rows):
    return write_corpus(
        data_dir,
        documents=make_documents_df(spark, doc_rows),
        labels=spark.createDataFrame(label_rows, "doc_id long, quality int"),
        benchmark=spark.createDataFrame(benchmark_rows, "item_id long, text string"),
    )


def test_each_stage_drops_expected_rows_from_previous_output(spark, tmp_path):
    clean = [(doc_id, random_text(doc_id, 100)) for doc_id in range(60)]
    junk = [
        (doc_id, " | ".join(random_text(doc_id, 50).split()))
        for doc_id in range(100, 130)
    ]
    item_text = random_text(999, 25)
    injected = [
        (200, clean[0][1]),
        (201, f"{clean[1][1]} more"),
        (202, f"{random_text(202, 80)} {item_text}"),
    ]
    labels = [
        *((doc_id, 1) for doc_id, _ in clean),
        *((doc_id, 0) for doc_id, _ in junk),
        (None, 1),
        (9000, None),
    ]
    data_dir = write_pipeline_inputs(
        spark,
        tmp_path,
        [*clean, *junk, *injected, *edge_case_rows()],
        labels,
        [(1, item_text), (2, None)],
    )

    docs_df, dropped_ids = read_corpus_table(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_rows(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs_df = output_df

    rejected_ids = set(dropped_ids.pop("quality_classifier"))
    assert {
        *range(100, 130),
        9000,
        9001,
        9002,
        None,
    } <= rejected_ids and not rejected_ids & {*range(60), 200, 201, 202, 9004}
    assert dropped_ids == {
        "exact_dedup": [0, 9010],
        "jaccard_join": [201],
        "decontamination": [202],
    }
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    assert_rows(
        decode(tokens_df, Vocabulary.read()),
        collect_rows(docs_df.select("doc_id", "text")),
    )


def test_deletes_intermediate_files_and_keeps_input_and_final_output(
    spark, tmp_path, monkeypatch
):
    input_paths = []

    def passthrough_stage(spark, docs_df, data_dir):
        input_paths.append(local_path(docs_df.inputFiles()[0]))
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("keep_all", passthrough_stage)] * 3
    )
    result_df = corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, [(1, "one text")], [], [])
    )
    assert [path.exists() for path in input_paths] == [True, False, False]
    assert_rows(result_df.select("doc_id", "text"), [(1, "one text")])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_pipeline_inputs(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
