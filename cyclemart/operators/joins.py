"""Skew-tolerant joins for cases where one side is large and skewed and the other grows with it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from cyclemart.functions.columns import all_of
from cyclemart.operators.skew import (
    can_broadcast_keys,
    find_hot_keys,
    isin_null_safe,
    is_broadcastable,
    shuffle_partitions,
)

# Joins salt a hot key into one bucket per shuffle partition, subject to this minimum.
MIN_SALT_BUCKETS = 256


def salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets for a hot key in ``df``."""
    return max(shuffle_partitions(df), MIN_SALT_BUCKETS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in key}
    join_condition = all_of(equal_null(name, alias) for name, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    *key: str,
    keys_like: DataFrame | None = None,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``dimension``, which has one row per ``key``, using a left, inner, semi or anti join.

    A small dimension is broadcast. Otherwise, fact rows with a hot value in the first key column
    are salted across all tasks, and only the matching dimension rows are replicated. Hot keys are
    detected from ``keys_like`` if given: any cheaper DataFrame with a similar key distribution.
    """
    join_fn = join_null_safe if null_safe else type(facts).join
    if is_broadcastable(dimension):
        return join_fn(facts, broadcast(dimension), list(key), how)
    return _salted_lookup_join(
        join_fn, facts, dimension, key, how, facts if keys_like is None else keys_like
    )


def _salted_lookup_join(
    join_fn: Callable,
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    how: str,
    keys_like: DataFrame,
) -> DataFrame:
    hot_keys = find_hot_keys(keys_like, key[0])
    if not hot_keys:
        return join_fn(facts, dimension, list(key), how)

    num_buckets = when(
        isin_null_safe(key[0], hot_keys), salt_bucket_count(facts)
    ).otherwise(1)
    # The salt is deterministic, so task retries route rows identically. The partition id spreads out duplicate rows.
    salted = facts.withColumn(
        "_lane", pmod(F.hash(*facts.columns, spark_partition_id()), num_buckets)
    )
    replicated = dimension.withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return join_fn(salted, replicated, [*key, "_lane"], how).drop("_lane")


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    if can_broadcast_keys(keys):
        return lookup_join(df, keys, *keys.columns, how=how, null_safe=True)
    # Hint a sort-merge join, or the planner would broadcast millions of keys based on their small on-disk size.
    distinct_keys = (
        keys.distinct().hint("merge") if is_broadcastable(keys) else keys.distinct()
    )
    return _salted_lookup_join(join_null_safe, df, distinct_keys, keys.columns, how, df)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all key columns, using null-safe equality."""
    return _filter_by_keys(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match in ``keys``: the complement of ``semi_join``."""
    return _filter_by_keys(df, keys, "left_anti")
