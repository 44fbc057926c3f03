import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr

from cyclemart.llm import queries, string_kernel
from cyclemart.llm.linear import fit_linear_svm, fit_logistic, sigmoid
from cyclemart.llm.quality import keep_good, train_quality_model
from cyclemart.llm.string_kernel import Landmarks
from cyclemart.llm.toxicity import train_toxicity_model
from cyclemart.llm.training import bounded_sample, labelled_keys, labelled_texts
from cyclemart.storage.scratch import materialize
from tests.llm.corpora import (
    write_corpus,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows, collect_rows, count_shuffles

# These insults and the sentences containing them are synthetic test data.
INSULTS = ("numbskull", "dimwit", "blockhead")


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def score_texts(spark, model, texts):
    scores_by_id = dict(
        collect_rows(
            make_documents_df(spark, enumerate(texts)).select("doc_id", model.score())
        )
    )
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


def junk_text(seed):
    return (
        " | ".join(random_text(seed, 60).split())
        if seed % 2
        else " ".join(sorted(random_text(seed, 5).split() * 12))
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (doc_id, random_text(doc_id, 80) if doc_id % 5 else junk_text(doc_id))
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)),
        (9000, 0),
        (9001, None),
        (None, 1),
        (9004, 1),
    ]
    return train_quality_model(
        make_documents_df(spark, [*rows, *edge_case_rows()]),
        make_labels_df(spark, labels),
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    def make_text(doc_id):
        insult = "" if doc_id % 4 else INSULTS[doc_id % 3]
        middle = (
            f"{random_text(doc_id + 1000, 5)} {insult} {random_text(doc_id + 2000, 3)}"
        )
        return f"{random_text(doc_id, 9)}. {middle}.\n{random_text(-doc_id - 5000, 40)}"

    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)),
        (9000, 1),
        (9001, None),
        (None, 1),
        (9005, 0),
    ]
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(300)]
    return train_toxicity_model(
        make_documents_df(spark, [*rows, *edge_case_rows()]),
        make_labels_df(spark, labels),
        landmarks=64,
    )


def test_linear_svm_finds_maximum_margin():
    points = np.array([[2.0, 0], [-2, 0], [5, 3], [-4, -7]])
    weights, bias = fit_linear_svm(
        [(slice(None), point) for point in points], np.array([1, 0, 1, 0]), 2, cost=10
    )
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=0.03)


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(1).normal(size=(50, 3))
    weights = fit_logistic(features, sigmoid(features @ [2, -1, 0]), np.full(50, 1e6))
    assert weights == pytest.approx([2, -1, 0], abs=1e-3)


def test_string_kernel_matches_reference_and_features_reconstruct_it():
    def vectorize(word):
        data, counts = f" {word} ".encode(), Counter()
        for first, middle, last in combinations(range(len(data)), 3):
            if (skips := last - first - 2) <= string_kernel.MAX_SKIPS:
                counts[data[first], data[middle], data[last]] += (
                    string_kernel.DECAY**skips
                )
        return {
            key: count / sum(value**2 for value in counts.values()) ** 0.5
            for key, count in counts.items()
        }

    words = ["a", "", "banana", "bandana", "été", "aaaaaa"]
    cosines = [
        [
            sum(
                weight * vectorize(b).get(key, 0)
                for key, weight in vectorize(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    landmarks = Landmarks(pa.array(words))
    kernel = landmarks.kernel(pa.array(words))
    assert kernel == pytest.approx(np.array(cosines) ** string_kernel.DEGREE, abs=1e-5)
    features = kernel @ landmarks.whitening()
    assert features @ features.T == pytest.approx(kernel, abs=1e-4)


def test_training_data_drops_invalid_labels_and_duplicates(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (3, "b"),
            (4, "c"),
            (5, "d"),
            (6, None),
            (None, "e"),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 1),
            (3, 0),
            (3, 1),
            (4, None),
            (5, 7),
            (6, 0),
            (None, 1),
            (8, 1),
        ],
    )
    labelled_df = labelled_texts(
        docs_df, labelled_keys(docs_df, labels_df, materialize)
    )
    assert_rows(labelled_df.select("text", "label"), [("a", 1), ("", 0)])


def test_bounded_sample_respects_row_and_size_limits(spark):
    labelled_df = spark.range(100).selectExpr(
        "xxhash64(id) AS place", "if(id = 0, 999, 10) AS size"
    )
    assert [
        bounded_sample(labelled_df, *limits).count()
        for limits in [(7, 500), (70, 205), (500, 10**6)]
    ] == [7, 20, 100]


def test_quality_filter_drops_junk_and_preserves_columns(spark, quality_model):
    good_rows = [
        (doc_id, random_text(doc_id, 30 * (doc_id - 499))) for doc_id in range(500, 520)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *good_rows,
            *((doc_id, junk_text(doc_id)) for doc_id in range(600, 620)),
            (1, None),
            (2, " "),
        ],
    )
    filtered_df = keep_good(docs_df, quality_model)
    assert filtered_df.columns == docs_df.columns and count_shuffles(filtered_df) == 0
    assert_rows(filtered_df.select("doc_id", "text"), good_rows)


def test_detects_obfuscated_insults_at_any_position(spark, toxicity_model):
    obfuscated = [
        "DIMWIT",
        "d.i.m.w.i.t",
        "d i m w i t",
        "block-head",
        "numb​skull",
        "numbxskull",
        "blockhheaad",
    ]
    toxic_texts = [
        f"{random_text(7000, 6)} {insult} {random_text(7001, 4)}."
        for insult in obfuscated
    ]
    trailing_insult_text = f"{random_text(7002, 3000)} blockhead"
    assert (
        min(score_texts(spark, toxicity_model, [*toxic_texts, trailing_insult_text]))
        >= 0.5
    )
    assert (
        max(
            score_texts(
                spark,
                toxicity_model,
                [
                    random_text(7000, 6),
                    random_text(7002, 3000),
                    "a number of skills",
                    "ahead",
                ],
            )
        )
        < 0.5
    )


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_edge_case_scores_are_independent_of_row_order(spark, request, name):
    model = request.getfixturevalue(name)
    texts = [text for _, text in edge_case_rows()] + ["a b", "c d", "...", "x"]
    scores = score_texts(spark, model, texts)
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    order = random.Random(0).sample(range(len(texts)), len(texts))
    assert score_texts(spark, model, [texts[i] for i in order]) == pytest.approx(
        [scores[i] for i in order], abs=1e-5
    )
    assert (
        score_texts(spark, model, [None, ""]) == [0, 0]
        and score_texts(spark, model, []) == []
    )


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
def test_model_trained_without_labels_returns_neutral_score(spark, train):
    assert score_texts(
        spark,
        train(make_documents_df(spark, []), make_labels_df(spark, [])),
        ["some text"],
    ) == [0.5]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label
):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    scored_df = materialize(query(spark, medium_dir))
    eval_df = scored_df.join(labels_df, "doc_id")
    recall_df = (
        eval_df.filter("held_out")
        .groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
    )
    assert sum(recall for _, recall in collect_rows(recall_df)) / 2 > 0.8

    flipped_labels_df = eval_df.select(
        "doc_id", expr(f"if(held_out, 1 - {label}, {label})").alias(label)
    )
    docs_df = queries.read_corpus_table(spark, medium_dir).select("doc_id", "text")
    rescored_df = query(
        spark, write_corpus(tmp_path, documents=docs_df, labels=flipped_labels_df)
    )
    original_scores, new_scores = (
        dict(collect_rows(df.select("doc_id", "score")))
        for df in (scored_df, rescored_df)
    )
    assert new_scores == pytest.approx(original_scores)
