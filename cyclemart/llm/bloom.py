"""Blocked Bloom filters, built on the cluster, that identify at scan time which rows need a shuffle.

Each key sets four bits in one 64-bit word. Filters are capped at ``MAX_WORDS`` words to limit the
broadcast size. The false positive rate is about 0.5% for up to 16 million keys. Beyond that the
rate rises, which increases shuffle volume but never affects results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from cyclemart.llm.tasks import Slices, merge_arrays
from cyclemart.storage.scratch import materialize

MAX_WORDS = 1 << 22
KEYS_PER_WORD = 4
BITS_PER_KEY = 4

# At this many keys per word, the false positive rate exceeds 80%.
_SATURATING_KEYS_PER_WORD = 48


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _compute_filter_size(key_count: int) -> int:
    return min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)


def _word_index(key: Column, size: int) -> Column:
    return pmod(shiftright(xxhash64(key), 16), lit(size))


def _bit_mask(key: Column) -> Column:
    """Build the key's mask, with one bit set in each 16-bit segment of the word."""
    positions = (
        shiftright(xxhash64(key), 4 * segment).bitwiseAND(15) + 16 * segment
        for segment in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``size`` words. ``words`` holds the ``word`` index and ``bits`` of each that can match a key."""

    words: DataFrame
    size: int

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key is definitely not."""
        word_col = unique_column_name(df, "word")
        bits_col = unique_column_name(df, "bits")
        probed = df.join(
            broadcast(self.words.toDF(word_col, bits_col)),
            col(word_col) == _word_index(key, self.size),
            "left",
        )
        is_hit = col(bits_col).bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
        return probed.filter(is_hit).drop(word_col, bits_col), probed.filter(
            ~is_hit
        ).drop(word_col, bits_col)


class SaturatedFilter:
    """A pass-through used when a Bloom filter would be too saturated to justify its broadcast and second scan."""

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Return all rows as possible matches, and an empty DataFrame of non-matches."""
        return df, df.filter(lit(False))


def build_key_filter(df: DataFrame, key: Column) -> BloomFilter | SaturatedFilter:
    """Build a filter containing every key in ``df``."""
    key_count = df.count()
    if key_count >= _SATURATING_KEYS_PER_WORD * MAX_WORDS:
        return SaturatedFilter()
    size = _compute_filter_size(key_count)
    return BloomFilter(
        df.groupBy(_word_index(key, size).alias("word")).agg(
            bit_or(_bit_mask(key)).alias("bits")
        ),
        size,
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against the materialized ``keys`` on column ``name``."""
    return build_key_filter(keys, col(name)).split(df, col(name))


def _merge_saturating_counters(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add counters that saturate at two. Words are interleaved: bits set at least once, then bits set at least twice."""
    merged = left | right
    merged[1::2] |= left[::2] & right[::2]
    return merged


def build_duplicate_key_filter(df: DataFrame, key: Column) -> BloomFilter:
    """Build a filter containing every duplicate key. Only per-task counters are shuffled, not the input rows."""
    size = _compute_filter_size(df.count())

    def build_counters(batches: Slices) -> np.ndarray:
        counters = np.zeros((size, 2), np.int64)
        seen_once, seen_twice = counters.T
        for batch in batches:
            word_indices = batch["word"].to_numpy()
            masks = batch["bits"].to_numpy()
            for bit in np.int64(1) << np.arange(64):
                hit_indices, hit_counts = np.unique(
                    word_indices[masks & bit != 0], return_counts=True
                )
                seen_twice[hit_indices] |= np.where(
                    hit_counts > 1, bit, seen_once[hit_indices] & bit
                )
                seen_once[hit_indices] |= bit
        return counters

    probes = df.select(
        _word_index(key, size).alias("word"), _bit_mask(key).alias("bits")
    )
    counters = merge_arrays(
        probes, build_counters, _merge_saturating_counters, "long"
    ).select("start", posexplode("values"))
    duplicate_bits = counters.filter(
        (col("pos") % 2 == 1) & (bit_count("col") >= BITS_PER_KEY)
    )
    return BloomFilter(
        materialize(
            duplicate_bits.selectExpr("(start + pos) div 2 AS word", "col AS bits")
        ),
        size,
    )
