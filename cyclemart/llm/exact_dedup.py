"""Two-pass exact deduplication using a Bloom filter.

Texts are read once to compute their SHA-256 digests. The first pass over the digests builds a filter
of possible duplicates. The second shuffles and groups only the rows that match the filter; all
other rows are guaranteed to be unique and skip the shuffle.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.llm.bloom import build_duplicate_key_filter
from cyclemart.llm.corpus import keyed_texts, deduplicate_by_group
from cyclemart.llm.tasks import map_slices
from cyclemart.operators.joins import lookup_join
from cyclemart.storage.scratch import materialize


def _compute_digests(part: pa.RecordBatch) -> list[pa.Array]:
    lowercased = pc.ascii_lower(part["text"]).cast(pa.large_binary()).to_pylist()
    return [
        pa.array([hashlib.sha256(text).digest() for text in lowercased], pa.binary())
    ]


def _split_duplicate_candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates and unique rows, each with ``group_size``, ``keep_id`` and ``kept``."""
    hashed = map_slices(
        keyed_texts(docs), _compute_digests, "digest binary", keep=["row_key"]
    )
    digests = materialize(hashed.withColumn("serial", monotonically_increasing_id()))
    candidates, unique_rows = build_duplicate_key_filter(digests, col("digest")).split(
        digests, col("digest")
    )

    sort_key = struct("row_key", "serial")
    groups = materialize(
        candidates.groupBy("digest").agg(
            *alias_columns(winner=F.max(sort_key), group_size=count("*"))
        )
    )
    grouped = lookup_join(
        candidates, groups, "digest", keys_like=digests, how="inner"
    ).select(
        "row_key",
        "digest",
        "group_size",
        *alias_columns(
            keep_id=col("winner.row_key.doc_id"), kept=sort_key == col("winner")
        ),
    )
    singleton_cols = alias_columns(
        group_size=lit(1).cast("long"), keep_id=col("row_key.doc_id"), kept=lit(True)
    )
    return grouped, unique_rows.select("row_key", "digest", *singleton_cols)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after ASCII lowercasing; null and empty texts form one
    group. Exactly one row per group is kept, even if entire rows are duplicated: one with the highest
    id, with nulls ranked lowest. Texts are hashed in full regardless of length. Other columns are
    ignored, and empty input returns no rows.
    """
    grouped, unique_rows = _split_duplicate_candidates(docs)
    hex_digest = lower(F.hex("digest")).alias("text_sha256")
    return grouped.unionByName(unique_rows).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", hex_digest
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return deduplicate_by_group(docs, _split_duplicate_candidates(docs)[0])
