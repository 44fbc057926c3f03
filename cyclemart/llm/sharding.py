"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

A row's shard is computed from its key and the shard count, with no lookup table. Adding a shard
moves only the rows assigned to the new shard; no rows move between existing shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.llm.bloom import unique_column_name
from cyclemart.operators.skew import find_hot_keys, isin_null_safe
from cyclemart.storage.scratch import materialize

# Number of buckets per shard for row numbering, so that no single task sorts a whole shard.
LANES = 1024

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1

# A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * _MULTIPLIER + 1`` modulo 2^64 on 32-bit halves to avoid overflow errors in ANSI mode."""
    multiplier_high = (_MULTIPLIER >> 32) + 1
    multiplier_low = _MULTIPLIER - (multiplier_high << 32)
    low_product = low * multiplier_low + 1
    high_product = (
        shiftright(low_product, 32)
        + (high * multiplier_low).bitwiseAND(_LOW_32_MASK)
        + low * multiplier_high
    )
    return high_product.bitwiseAND(_LOW_32_MASK), low_product.bitwiseAND(_LOW_32_MASK)


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``num_shards - 1``, matching the published algorithm."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError("the number of shards must be between 1 and 2^31 - 1")

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_state(state["high"], state["low"])
        target = floor(
            (state["target"] + 1) * (lit(float(1 << 31)) / (shiftright(high, 1) + 1))
        )
        new_state = struct(
            *alias_columns(high=high, low=low, shard=state["target"], target=target)
        )
        return when(state["target"] < num_shards, new_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        return (
            when(state["target"] < num_shards, raise_error("too many jumps"))
            .otherwise(state["shard"])
            .cast("int")
        )

    zero = lit(0).cast("long")
    initial_state = struct(
        *alias_columns(
            high=shiftrightunsigned(key, 32),
            low=key.bitwiseAND(_LOW_32_MASK),
            shard=zero,
            target=zero,
        )
    )
    return aggregate(
        sequence(lit(1), lit(min(num_shards, _MAX_JUMPS))),
        initial_state,
        jump,
        extract_shard,
    )


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for the column ``key``, which may be of any atomic type. All null keys share a shard."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Add the columns ``shard`` and ``slot``, a contiguous zero-based row number within each shard.

    Rows with the same key, including null, share a shard and get distinct slots ordered by
    ``tiebreak``. Slots are independent of input partitioning unless there are hot keys too large for
    one task to sort, which are salted across buckets. Existing ``shard`` or ``slot`` columns are
    overwritten; all others, including text, pass through unchanged. Empty input returns no rows.
    """
    bucket_col, offset_col, join_key = (
        unique_column_name(df, name) for name in ("lane", "first_slot", "place")
    )
    hot_keys = find_hot_keys(df, key)
    salt = (
        when(isin_null_safe(key, hot_keys), monotonically_increasing_id()).otherwise(0)
        if hot_keys
        else lit(0).cast("long")
    )
    bucket = struct(
        *alias_columns(
            shard=shard_for_key(key, num_shards),
            number=pmod(F.hash(key, salt), lit(LANES)),
        )
    )
    bucketed_df = df.withColumn(bucket_col, bucket)
    if hot_keys:
        # Materialize the nondeterministic salts so that counting and row numbering see the same values.
        bucketed_df = materialize(bucketed_df)

    shard_window = Window.partitionBy(f"{bucket_col}.shard").orderBy(
        f"{bucket_col}.number"
    )
    bucket_offset = (F.sum("count").over(shard_window) - col("count")).alias(offset_col)
    offsets_df = (
        bucketed_df.groupBy(bucket_col)
        .count()
        .select(col(bucket_col).alias(join_key), bucket_offset)
    )
    slot = (
        col(offset_col)
        + row_number().over(Window.partitionBy(bucket_col).orderBy(key, *tiebreak))
        - 1
    )
    joined_df = bucketed_df.join(offsets_df, col(bucket_col) == col(join_key))
    return joined_df.withColumns(
        {"shard": col(bucket_col)["shard"], "slot": slot}
    ).drop(bucket_col, offset_col, join_key)


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their ``shard`` and ``grown_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.filter("shard != grown_shard")


def write_shards(
    df: DataFrame,
    output_dir: str,
    num_shards: int,
    key: str = "doc_id",
    rows_per_file: int = 100_000,
) -> None:
    """Write ``df`` to a new ``output_dir`` as Parquet, partitioned by shard. Large shards are split across tasks."""
    sharded_df = assign_shards(df, num_shards, key)
    repartitioned_df = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    )
    writer = repartitioned_df.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(output_dir)
