"""Insert, upsert and synchronize operations for warehouse tables.

Each operation reads full rows only from partitions matching the incoming keys and rewrites only the
partitions that change. All are idempotent: replaying the same rows adds no data.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import equal_null, lit, md5, struct, to_json

from cyclemart.operators.joins import semi_join, anti_join
from cyclemart.operators.ranking import first_of_few
from cyclemart.operators.skew import can_broadcast_keys, is_broadcastable
from cyclemart.storage.table import Table
from cyclemart.storage.warehouse import Load, WarehouseSnapshot


def find_candidate_partitions(
    snapshot: WarehouseSnapshot, table: Table, keys_df: DataFrame
) -> set[str]:
    """Return the partitions that may contain rows matching ``keys_df``, scanning at most the key columns."""
    if not table.partition_by:
        return snapshot.partitions(table)
    return table.partitions_of(
        keys_df
        if table.dated_by in keys_df.columns
        else semi_join(snapshot.read(table), keys_df)
    )


def read_matching_rows(
    snapshot: WarehouseSnapshot, table: Table, keys_df: DataFrame
) -> DataFrame:
    """Read the rows of ``table`` that match ``keys_df``."""
    return semi_join(
        snapshot.read(table, find_candidate_partitions(snapshot, table, keys_df)),
        keys_df,
    )


def prefilter_by_keys(target_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``target_df`` with a broadcast semi join to avoid shuffling unmatched rows.

    Returns ``target_df`` unchanged if the keys are too large to broadcast or it is itself broadcastable.
    """
    return (
        semi_join(target_df, keys_df)
        if can_broadcast_keys(keys_df) and not is_broadcastable(target_df)
        else target_df
    )


def prune_keys(load: Load, target_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Reduce ``keys_df`` to the keys present in ``target_df``, unless either side is already broadcastable.

    Only key columns are shuffled. If few keys remain, later joins avoid shuffling full target rows.
    """
    if can_broadcast_keys(keys_df) or is_broadcastable(target_df):
        return keys_df
    return load.working_copies.materialize(
        semi_join(target_df.select(*keys_df.columns), keys_df)
    )


def insert_new(
    load: Load,
    table: Table,
    source_df: DataFrame,
    key_columns: Sequence[str],
    within: Collection[str] | None = None,
) -> DataFrame:
    """Append and return the source rows whose keys are not yet in the table. Keys must be unique and non-null.

    If matching keys can only be in certain partitions, pass those as ``within`` to skip the rest.
    """
    if load.has(table):
        existing_keys_df = prefilter_by_keys(
            load.read(table, within).select(*key_columns),
            source_df.select(*key_columns),
        )
        source_df = source_df.join(
            existing_keys_df, list(key_columns), "left_anti"
        ).select(*source_df.columns)
    return load.append(table, source_df)


def quarantine(load: Load, table: Table, rejected_df: DataFrame) -> DataFrame:
    """Append rejected rows to a quarantine table, deduplicating by row hash within and across loads."""
    row_hash = md5(to_json(struct(*rejected_df.columns)))
    return insert_new(
        load,
        table,
        rejected_df.distinct().withColumn("row_hash", row_hash),
        ["row_hash"],
    )


def upsert(
    load: Load,
    table: Table,
    source_df: DataFrame,
    keys_df: DataFrame | None = None,
    within: Collection[str] | None = None,
) -> None:
    """Replace the target rows matching ``keys_df`` (by default, the source keys) with ``source_df``.

    Both DataFrames are read twice, so they should be materialized. See ``insert_new`` for ``within``.
    """
    if not load.has(table):
        load.append(table, source_df)
        return
    keys_df = source_df.select(*table.key) if keys_df is None else keys_df
    affected_df = (
        keys_df
        if table.dated_by in keys_df.columns
        else semi_join(load.read(table, within), keys_df).unionByName(source_df)
    )
    if affected_partitions := table.partitions_of(affected_df):
        target_df = load.read(table, affected_partitions)
        load.append(
            table,
            anti_join(target_df, prune_keys(load, target_df, keys_df)).unionByName(
                source_df
            ),
            instead_of=affected_partitions,
        )


def select_winning_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[Column],
    pruned_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the top source row per key by ``order_by``, unless a target row ranks equal or higher.

    Optionally pass the ``prune_keys`` result for the source as ``pruned_keys_df`` to prefilter the target.
    """
    existing_df = prefilter_by_keys(
        target_df.select(*source_df.columns),
        source_df.select(*key_columns) if pruned_keys_df is None else pruned_keys_df,
    )
    candidates_df = source_df.withColumn("_is_new", lit(True)).unionByName(
        existing_df.withColumn("_is_new", lit(False))
    )
    return (
        first_of_few(candidates_df, key_columns, [*order_by, "_is_new"])
        .filter("_is_new")
        .drop("_is_new")
    )


def upsert_top_rows(
    load: Load, table: Table, source_df: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Upsert to keep the top row per key by ``order_by``, regardless of arrival order. Return the upserted rows."""
    if not load.has(table):
        return load.append(table, first_of_few(source_df, table.key, order_by))
    partitions = find_candidate_partitions(load, table, source_df.select(*table.key))
    target_df = load.read(table, partitions)
    pruned_keys_df = prune_keys(load, target_df, source_df.select(*table.key))
    updates_df = load.working_copies.materialize(
        select_winning_rows(source_df, target_df, table.key, order_by, pruned_keys_df)
    )
    upsert(load, table, updates_df, within=partitions)
    return updates_df


def synchronize(
    load: Load, table: Table, source_df: DataFrame, scope_df: DataFrame
) -> None:
    """Insert, update and delete so that the rows matching ``scope_df`` equal ``source_df``. Keys must be non-null."""
    if not load.has(table):
        load.append(table, source_df)
        return
    partitions = find_candidate_partitions(load, table, scope_df)
    row_struct = struct(*source_df.columns)
    target_df = semi_join(load.read(table, partitions), scope_df).select(
        *table.key, row_struct.alias("_stored")
    )
    joined_df = source_df.withColumn("_wanted", row_struct).join(
        target_df, list(table.key), "full"
    )
    changes_df = joined_df.filter(~equal_null("_wanted", "_stored")).select(
        *table.key, "_wanted"
    )
    changes_df = load.working_copies.materialize(changes_df)
    upsert(
        load,
        table,
        changes_df.filter("_wanted IS NOT NULL").select("_wanted.*"),
        changes_df.select(*table.key),
        partitions,
    )
