"""Insert-only loaders that populate hubs, links and satellites from record versions timestamped by ``updated_at``.

A satellite row invalidated by a late-arriving version stays in storage and is logically deleted by
a tombstone in the satellite's small withdrawals table.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, lit, struct

from cyclemart.functions.columns import all_of
from cyclemart.functions.hashing import pack_hash
from cyclemart.functions.text import has_text
from cyclemart.operators.joins import semi_join, anti_join
from cyclemart.operators.timeline import Timeline, differs_from_previous
from cyclemart.storage.concurrency import run_concurrently
from cyclemart.storage.merge import insert_new
from cyclemart.storage.warehouse import Load, WarehouseSnapshot
from cyclemart.vault.model import (
    BUSINESS_KEYS,
    IS_NEW_ENTITY,
    LOAD_NUMBER,
    PAYLOADS,
    KeyTable,
    Satellite,
    vault_column,
)


def _select_target_columns(
    target: KeyTable | Satellite, versions_df: DataFrame
) -> DataFrame:
    columns = filter(None, (*target.columns, target.partition_by))
    return versions_df.select(
        *[vault_column(name, target.record_source) for name in columns]
    )


def load_keys(
    load: Load,
    target: KeyTable,
    versions_df: DataFrame,
    months: Collection[str] | None = None,
) -> None:
    """Insert new business keys into a hub or link, using each key's earliest ``updated_at`` as its load date.

    For a partitioned link, only ``months``, the home month partitions of the incoming entities, are read.
    """
    key_cols = target.business_key
    eligible_df = versions_df.filter(target.only_if or all_of(map(has_text, key_cols)))
    # Each key has one month, so grouping by key alone avoids another shuffle in the join with existing keys.
    min_exprs = [
        F.min(name).alias(name)
        for name in filter(None, ("updated_at", target.partition_by))
    ]
    first_seen_df = eligible_df.groupBy(*key_cols).agg(*min_exprs)
    valid_df = (
        first_seen_df
        if target.only_if
        else first_seen_df.filter(isnotnull("updated_at"))
    )
    insert_new(
        load,
        target.table,
        _select_target_columns(target, valid_df),
        key_cols,
        months if target.partition_by else None,
    )


def flag_changes(timeline: Timeline, satellites: Sequence[Satellite]) -> DataFrame:
    """Add the ``change_flag`` and derived columns of each of an entity's satellites to every version.

    Changes are detected in update time order, in a single pass for all satellites.
    """
    if not satellites:
        return timeline.rows
    (only_if,) = {satellite.only_if for satellite in satellites}
    condition_cols = [only_if] if only_if else []
    tracked_cols = [name for satellite in satellites for name in satellite.tracked]
    new_cols = {}
    for satellite in satellites:
        new_cols[satellite.change_flag] = all_of(
            [*condition_cols, differs_from_previous(satellite.tracked)]
        )
        new_cols |= {
            name: build_expr() for name, build_expr in satellite.derived.items()
        }
    return (
        timeline.with_previous(tracked_cols, within=condition_cols)
        .rows.withColumns(new_cols)
        .drop("previous")
    )


def satellite_rows(satellite: Satellite, flagged_df: DataFrame) -> DataFrame:
    """Filter to the versions flagged as changes for the satellite and select its columns."""
    return _select_target_columns(satellite, flagged_df.filter(satellite.change_flag))


def _read_active_rows(
    vault: WarehouseSnapshot,
    satellite: Satellite,
    months: Collection[str] | None = None,
) -> DataFrame:
    df = vault.read(satellite.table, months)
    return (
        anti_join(df, vault.read(satellite.withdrawals))
        if vault.partitions(satellite.withdrawals)
        else df
    )


def read_vault_table(vault: WarehouseSnapshot, spec: KeyTable | Satellite) -> DataFrame:
    """Read a hub, link or satellite, excluding tombstoned satellite rows."""
    return (
        _read_active_rows(vault, spec)
        if isinstance(spec, Satellite)
        else vault.read(spec.table)
    ).select(*spec.columns)


def read_with_packed_hashes(
    vault: WarehouseSnapshot, spec: KeyTable | Satellite
) -> DataFrame:
    """Like ``read_vault_table``, but pack hashes to half their size for callers that only compare them."""
    hash_cols = [
        name for name in spec.columns if name in BUSINESS_KEYS or name in PAYLOADS
    ]
    return read_vault_table(vault, spec).withColumns(
        {name: pack_hash(name) for name in hash_cols}
    )


def load_satellite(
    load: Load,
    satellite: Satellite,
    flagged_df: DataFrame,
    months: Collection[str] | None = None,
    updated_keys_df: DataFrame | None = None,
) -> None:
    """Reconcile a satellite with ``flagged_df``, which must contain the full version history of its entities.

    A late-arriving version can insert a row at a later timestamp (A, A becomes A, B, A) or tombstone
    one (A, B becomes A, B, B). Only ``months``, the home month partitions of these entities, are read.

    If ``updated_keys_df`` is given, only those entities are compared with existing rows. Versions of
    all other entities must be flagged ``is_new_entity`` and are inserted directly.
    """

    def build_target_rows(versions_df: DataFrame) -> DataFrame:
        return satellite_rows(satellite, versions_df).withColumn(
            LOAD_NUMBER, lit(load.number)
        )

    join_keys = [satellite.entity, "ldts"]
    view_sql = f"SELECT {', '.join(satellite.columns)} FROM $db.{satellite.table.name}"
    if not load.has(satellite.table):
        load.append(satellite.table, build_target_rows(flagged_df), is_arranged=True)
        load.define_view(satellite.name, view_sql)
        return

    is_new = lit(False) if updated_keys_df is None else col(IS_NEW_ENTITY)
    entity_keys_df = (
        flagged_df.select(satellite.entity)
        if updated_keys_df is None
        else updated_keys_df
    )
    expected_df = build_target_rows(flagged_df.filter(~is_new))
    payload = struct(*(satellite.change_hashes or satellite.columns))
    existing_df = semi_join(_read_active_rows(load, satellite, months), entity_keys_df)
    existing_df = existing_df.select(
        *join_keys, payload.alias("_stored"), col(LOAD_NUMBER).alias("_stored_by")
    )
    joined_df = expected_df.withColumn("_wanted", payload).join(
        existing_df, join_keys, "full"
    )
    changes_df = joined_df.filter(~equal_null("_wanted", "_stored")).select(
        *expected_df.columns, "_stored_by"
    )
    changes_df = load.working_copies.materialize(changes_df)

    def write_tombstones() -> None:
        tombstones_df = changes_df.select(
            *join_keys, col("_stored_by").alias(LOAD_NUMBER)
        ).dropna()
        if not tombstones_df.isEmpty():
            load.append(satellite.withdrawals, tombstones_df)
            anti_join_sql = f"LEFT ANTI JOIN $db.{satellite.withdrawals.name} USING ({', '.join(tombstones_df.columns)})"
            load.define_view(satellite.name, f"{view_sql} {anti_join_sql}")

    inserts_df = (
        changes_df.filter(isnotnull(LOAD_NUMBER))
        .drop("_stored_by")
        .unionByName(build_target_rows(flagged_df.filter(is_new)))
    )
    run_concurrently(
        load.spark, write_tombstones, partial(load.append, satellite.table, inserts_df)
    )
