"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables, and processes the previous stage's full output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclemart.llm.bpe import Vocabulary, encode_and_decode
from cyclemart.llm.decontamination import drop_contaminated
from cyclemart.llm.exact_dedup import drop_exact_duplicates
from cyclemart.llm.jaccard_join import drop_near_duplicates
from cyclemart.llm.quality import keep_good
from cyclemart.llm.queries import quality_model, read_corpus_table, token_digests
from cyclemart.storage.scratch import MaterializationScope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, dropping those whose text is null or has no words."""
    return keep_good(docs, quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard threshold 0.8 on five-word shingles) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and the decoded text."""
    return encode_and_decode(docs, Vocabulary.read()).select(
        "doc_id", *token_digests(), "ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory.

    Each output is deleted once the next is written, so at most two exist at a time and only the last is kept.
    """
    docs = read_corpus_table(spark, sf_dir)
    input_scope = MaterializationScope(spark)
    for _, stage in STAGES:
        output_scope = MaterializationScope(spark)
        docs = output_scope.materialize(stage(spark, docs, sf_dir))
        input_scope.close()
        input_scope = output_scope
    return docs
