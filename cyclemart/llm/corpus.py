"""Helpers for reading documents and joining operator findings back to their source rows.

Operators work on hashes and ids. Findings are joined back on ``row_key``, which distinguishes rows
even when ids are null or duplicated. Documents are prefiltered to avoid shuffling texts with no findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from cyclemart.llm.bloom import build_key_filter, unique_column_name
from cyclemart.storage.scratch import materialize

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and the text hash. Keys with null ids match if their texts match."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and the sanitized ``text``."""
    return docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))


def split_by_findings(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may match the materialized ``findings`` and rows that definitely do not."""
    return build_key_filter(findings, col("row_key.doc_id")).split(
        docs, col("doc_id").cast("long")
    )


def join_texts(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Join the materialized ``findings`` to the ``text`` of every document with the same ``row_key``."""
    return keyed_texts(split_by_findings(docs, findings)[0]).join(findings, "row_key")


def exclude_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized ``findings``, returning unmatched rows unchanged."""
    candidates, unmatched = split_by_findings(docs, findings)
    join_key = unique_column_name(docs, "row_key")
    return unmatched.union(
        candidates.join(
            findings.select(col("row_key").alias(join_key)),
            row_key() == col(join_key),
            "anti",
        )
    )


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using ``members``, which has ``row_key`` and ``kept`` for every grouped row.

    If several rows share a retained key, exactly one of them is kept.
    """
    key_stats = members.groupBy("row_key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    excluded_keys = materialize(key_stats.filter("NOT kept OR rows > 1"))
    keys_to_dedup = excluded_keys.filter("kept")
    if keys_to_dedup.isEmpty():
        return exclude_findings(docs, excluded_keys)
    join_key = unique_column_name(docs, "row_key")
    candidates, _ = split_by_findings(docs, keys_to_dedup)
    duplicates = candidates.join(
        keys_to_dedup.select(col("row_key").alias(join_key)), row_key() == col(join_key)
    )
    return exclude_findings(docs, excluded_keys).union(
        duplicates.dropDuplicates([join_key]).drop(join_key)
    )
