"""DataFrame size estimation and hot key detection. These affect query plans only, never results."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, grouping, isnotnull, isnull

# A key must exceed this row count to be considered hot.
HOT_KEY_ROWS = 20_000

# Fraction of rows sampled for hot key detection.
PROBED_SHARE = 0.001

# Key columns compress far better on disk than full rows, so limit them to this fraction of the broadcast threshold.
_KEY_BROADCAST_FRACTION = 1 / 3


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, derived from the input files without running a job.

    The planner multiplies the sizes of joined tables. Our joins are lookups, so cap it at the total input size.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return min(int(plan.stats().sizeInBytes()), input_bytes)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the estimated size is within the session's ``autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether a DataFrame containing only key columns is small enough to broadcast."""
    return (
        estimated_bytes(keys)
        <= keys.sparkSession._jconf.autoBroadcastJoinThreshold()
        * _KEY_BROADCAST_FRACTION
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return df.sparkSession._jconf.numShufflePartitions()


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the values of ``key``, including None, that have more rows than an average shuffle partition.

    Only the key column is scanned, and counts come from a sample. A broadcastable DataFrame fits
    in a single task, so it has no hot keys and is not scanned.
    """
    if is_broadcastable(df):
        return []
    counts = df.select(key).sample(PROBED_SHARE, seed=0).rollup(key).count()
    # The first row is the grand total. The number of keys above the partition average is less than the partition count.
    top_counts = counts.orderBy(desc("count"), desc(grouping(key))).take(
        1 + shuffle_partitions(df)
    )
    avg_partition_rows = (
        top_counts[0]["count"] / shuffle_partitions(df) if top_counts else 0
    )
    return [
        value
        for value, count in top_counts[1:]
        if count > max(avg_partition_rows, HOT_KEY_ROWS * PROBED_SHARE)
    ]


def isin_null_safe(key: str, values: Sequence[Any]) -> Column:
    """Test whether column ``key`` is in ``values``, with null matching None. The result is never null."""
    is_in_values = col(key).isin([value for value in values if value is not None])
    return (
        isnull(key) | is_in_values if None in values else isnotnull(key) & is_in_values
    )
