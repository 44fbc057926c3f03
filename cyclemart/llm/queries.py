"""Queries that run the corpus operators with production parameters, as functions of ``(spark, data_dir)``.

Where an operator returns texts or token ids, its query returns their SHA-256 instead, so that two
runs can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.llm.bpe import Vocabulary, encode_and_decode
from cyclemart.llm.corpus import select_texts
from cyclemart.llm.decontamination import find_contamination
from cyclemart.llm.exact_dedup import find_exact_duplicates
from cyclemart.llm.jaccard_join import cluster_near_duplicates
from cyclemart.llm.pii import find_pii
from cyclemart.llm.pii_labelers import ENTITY_TYPES
from cyclemart.llm.quality import QualityModel, train_quality_model
from cyclemart.llm.sharding import assign_shards, shard_for_key
from cyclemart.llm.substring_dedup import remove_repeated_passages
from cyclemart.llm.toxicity import train_toxicity_model
from cyclemart.sources.tables import table_path

NUM_SHARDS = 24

# Storage overhead per document in addition to its text: the 64-bit id.
_ID_BYTES = 8

# Maps each label to (number of folds, held-out fold). Documents are assigned to folds by the CRC-32 of their id.
_HELD_OUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(type_name: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == type_name))
            .cast("long")
            .alias(f"n_{type_name}")
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(entity_type.name)
            for entity_type in ENTITY_TYPES
            if entity_type.is_valid
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(base_spans), 256),
            spans=format_spans(col("spans")),
        ),
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and digests of the ids and decoded text from ``encode_and_decode``."""
    return alias_columns(
        n_tokens=size("ids").cast("long"),
        ids_sha256=sha2(concat_ws(",", col("ids").cast("array<string>")), 256),
        decoded_sha256=sha2("decoded", 256),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the default byte-level BPE vocabulary."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir), Vocabulary.read()
    ).select("doc_id", *token_digests())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report which item it contains."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its target shard if one shard were added."""
    text_bytes = col("text").cast("binary")
    metadata_cols = alias_columns(
        size=octet_length(text_bytes).cast("long") + _ID_BYTES,
        text_crc32=crc32(text_bytes),
        law=lit("key"),
    )
    manifest_df = select_texts(read_corpus_table(spark, data_dir)).select(
        "doc_id", *metadata_cols
    )
    sharded_df = assign_shards(manifest_df, NUM_SHARDS, tiebreak=["size", "text_crc32"])
    return sharded_df.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 or more words that repeat in the corpus, and summarize each document's remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir), window=35
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def _is_held_out(label_col: str) -> Column:
    num_folds, held_out_fold = _HELD_OUT_FOLDS[label_col]
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        held_out_fold
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label_col)).select(
        "doc_id", col(label_col).alias("label")
    )


def _build_predictions(docs: DataFrame, label_col: str, score: Column) -> DataFrame:
    scored_df = docs.select(
        "doc_id", *alias_columns(held_out=_is_held_out(label_col), score=score)
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels in the ``held_out`` fifth are excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    return _build_predictions(
        docs,
        "toxic",
        train_toxicity_model(
            docs, _read_training_labels(spark, data_dir, "toxic")
        ).score(),
    )


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on ``docs`` using the labels in ``data_dir``, excluding the held-out third."""
    return train_quality_model(
        docs, _read_training_labels(docs.sparkSession, data_dir, "quality")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score. Labels in the ``held_out`` third are excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    return _build_predictions(docs, "quality", quality_model(docs, data_dir).score())
