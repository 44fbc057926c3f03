"""Deduplication and row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cyclemart.functions.columns import ColumnOrName, alias_columns
from cyclemart.operators.joins import join_null_safe
from cyclemart.operators.skew import find_hot_keys, is_broadcastable
from cyclemart.storage.scratch import materialize


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``. Null is treated as a regular key value.

    Spark plans this filter as a partial ``WindowGroupLimit``: each map task shuffles only one row
    per key, so even a key with billions of rows or duplicates cannot overload a single task.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def first_of_few(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Apply ``first_per_key``, optimized for wide rows read directly from files with typically few rows per key.

    For such input, sorting a whole file split before the shuffle costs more in spill than it saves.
    Unless the first key column has a hot value, the rows are repartitioned first and sorted only once.
    """
    should_repartition = not (is_broadcastable(rows) or find_hot_keys(rows, key[0]))
    return first_per_key(
        rows.repartition(*key) if should_repartition else rows, key, order
    )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group by ``order``, without sorting a whole group in one task.

    The rows are range-partitioned, sorted and materialized, which fixes each row's partition and
    position. A window over the per-partition row counts then gives each partition's offset.
    """
    # Range partitioning reads its input twice, first to sample the range boundaries.
    materialized = materialize(rows)
    indexed = materialize(
        materialized.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_chunk": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    chunk_key = [*group_cols, "_chunk"]
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_chunk")
    ) - col("_size")
    offsets = (
        indexed.groupBy(*chunk_key)
        .agg(*alias_columns(_size=count("*"), _first_place=F.min("_place")))
        .select(*chunk_key, (preceding_count - col("_first_place") + 1).alias("_shift"))
    )
    return join_null_safe(indexed, offsets, chunk_key).select(
        *rows.columns, (col("_place") + col("_shift")).alias(output_col)
    )
