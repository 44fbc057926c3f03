"""The payment fact table: one row per payment, holding its latest version.

A payment is attributed to a provider only if its provider id has an exact match in the provider feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from cyclemart.functions.dates import truncate_to_month
from cyclemart.functions.text import blank_to_null, has_text
from cyclemart.operators.joins import lookup_join
from cyclemart.staging import payments
from cyclemart.staging.payments import AMOUNT_COLUMNS, CODE_COLUMNS
from cyclemart.storage.merge import (
    prune_keys,
    find_candidate_partitions,
    read_matching_rows,
    upsert,
    select_winning_rows,
)
from cyclemart.storage.table import Table
from cyclemart.storage.warehouse import Load, WarehouseSnapshot

FACT_COLUMNS = (
    "payment_id",
    "order_id",
    "provider_id",
    "payment_datetime",
    "payment_date",
    "posting_date",
    *AMOUNT_COLUMNS,
    *CODE_COLUMNS,
    "is_refund",
)

# The remaining source columns are also stored, so an upsert can rank incoming rows against the existing row.
_LINEAGE_COLUMNS = (
    "delivered_order_id",
    "delivered_provider_id",
    "payer_id",
    "created_at",
    "updated_at",
    "gcs_uri",
    "arrival",
)

FACT = Table(
    "fact_payment_events",
    key=("payment_id",),
    partition_by="payment_month",
    cluster_by=("provider_id", "payment_id"),
)


def with_payment_day(versions: DataFrame) -> DataFrame:
    """Move the payment timestamp to ``payment_datetime`` and set ``payment_date`` to its UTC date, as the marts expect."""
    return versions.withColumns(
        {
            "payment_datetime": col("payment_date"),
            "payment_date": to_date("payment_date"),
        }
    )


def attribute_to_providers(
    df: DataFrame, provider_ids: DataFrame, *, keys_like: DataFrame
) -> DataFrame:
    """Left join payments to ``provider_ids``, setting ``provider_id`` to null where there is no match.

    The original id is preserved as ``delivered_provider_id``. Hot keys are detected from
    ``keys_like``; see ``lookup_join``.
    """
    known_providers = provider_ids.withColumn("_known_id", col("provider_id"))
    joined = lookup_join(df, known_providers, "provider_id", keys_like=keys_like)
    return joined.withColumnsRenamed(
        {"provider_id": "delivered_provider_id", "_known_id": "provider_id"}
    )


def _fact_rows(
    latest: DataFrame, provider_ids: DataFrame, typed_payments: DataFrame
) -> DataFrame:
    order_id_cols = {
        "order_id": blank_to_null("order_id"),
        "delivered_order_id": col("order_id"),
    }
    attributed = attribute_to_providers(
        latest, provider_ids.select("provider_id"), keys_like=typed_payments
    ).withColumns(order_id_cols)
    return with_payment_day(attributed).select(
        *FACT_COLUMNS,
        *_LINEAGE_COLUMNS,
        truncate_to_month("payment_date").alias("payment_month"),
    )


def _to_typed_rows(fact_rows: DataFrame) -> DataFrame:
    """Convert stored fact rows back to the typed payment schema, with ``is_credited`` flagging attributed rows."""
    source_cols = {
        "order_id": col("delivered_order_id"),
        "provider_id": col("delivered_provider_id"),
        "payment_date": col("payment_datetime"),
        "is_credited": isnotnull("provider_id"),
    }
    return fact_rows.withColumns(source_cols).select(
        *payments.TYPED_COLUMNS, "is_credited"
    )


def build_fact(typed_payments: DataFrame, provider_ids: DataFrame) -> DataFrame:
    """Build the full fact table, including lineage columns, from typed payment rows."""
    return _fact_rows(
        payments.select_latest_rows(typed_payments), provider_ids, typed_payments
    )


def upsert_fact(
    load: Load,
    typed_payments: DataFrame,
    provider_ids: DataFrame,
    new_provider_ids: DataFrame | None = None,
) -> DataFrame:
    """Upsert typed payments into the fact table and return the changed rows, which are readable until the load ends.

    A late-arriving older version never overwrites the existing row. Unattributed payments that
    reference ``new_provider_ids``, a subset of ``provider_ids``, are attributed to those providers.
    Only id columns are scanned across the full table, and only changed month partitions are rewritten.
    """
    if not load.has(FACT):
        return load.append(FACT, build_fact(typed_payments, provider_ids))
    incoming = typed_payments.filter(has_text("payment_id")).withColumn(
        "is_credited", lit(False)
    )
    if new_provider_ids is not None:
        unattributed_keys = new_provider_ids.selectExpr(
            "provider_id AS delivered_provider_id", "string(NULL) AS provider_id"
        )
        # Materialize these few rows, or the planner would estimate them at the size of the full fact table.
        attributable = load.working_copies.materialize(
            _to_typed_rows(read_matching_rows(load, FACT, unattributed_keys))
        )
        incoming = incoming.unionByName(
            attributable.withColumn("is_credited", lit(True))
        )
    candidate_months = find_candidate_partitions(load, FACT, incoming.select(*FACT.key))
    existing = _to_typed_rows(load.read(FACT, candidate_months))
    pruned_keys = prune_keys(load, existing, incoming.select(*FACT.key))
    latest = select_winning_rows(
        incoming,
        existing,
        FACT.key,
        [*payments.latest_version_order(), desc("is_credited")],
        pruned_keys,
    )
    changed = load.working_copies.materialize(
        _fact_rows(latest.filter(isnotnull("updated_at")), provider_ids, typed_payments)
    )
    upsert(load, FACT, changed, within=candidate_months)
    return changed


def read_fact(snapshot: WarehouseSnapshot) -> DataFrame:
    """Read the fact table without its lineage columns."""
    return snapshot.read(FACT).select(*FACT_COLUMNS)


def compare_facts(
    before: WarehouseSnapshot, after: WarehouseSnapshot, action_col: str
) -> DataFrame:
    """Diff two snapshots, labeling each payment INSERTED, UPDATED, DELETED or UNCHANGED in ``action_col``.

    Deleted payments keep their old values. Only rewritten month partitions are compared.
    """
    rewritten_months = {
        month for _, month in set(before.folders(FACT)) ^ set(after.folders(FACT))
    }
    values = struct(*FACT_COLUMNS[1:])
    old = col("old")
    new = col("new")
    action = (
        when(old.isNull(), "INSERTED")
        .when(new.isNull(), "DELETED")
        .when(old != new, "UPDATED")
    )
    diff = (
        before.read(FACT, rewritten_months)
        .select("payment_id", values.alias("old"))
        .join(
            after.read(FACT, rewritten_months).select(
                "payment_id", values.alias("new")
            ),
            "payment_id",
            "full",
        )
        .withColumn("latest", coalesce(new, old))
        .select(
            "payment_id", "latest.*", action.otherwise("UNCHANGED").alias(action_col)
        )
    )
    unchanged = after.read(FACT, after.partitions(FACT) - rewritten_months)
    return diff.unionByName(
        unchanged.select(*FACT_COLUMNS, lit("UNCHANGED").alias(action_col))
    )


def payments_as_of(
    typed_payments: DataFrame, snapshot_dates: Sequence[date], columns: Sequence[str]
) -> DataFrame:
    """Return point-in-time versions of the payments made before each ``snapshot_date``, with their source provider id.

    The result includes ``provider_id``, the payment date and timestamp, and ``columns``. Later
    corrections are excluded, so they cannot leak into features.
    """
    versions = with_payment_day(
        payments.versions_as_of(
            typed_payments, snapshot_dates, ["provider_id", "payment_date", *columns]
        )
    )
    return versions.filter(
        isnotnull("provider_id") & (col("payment_date") < col("snapshot_date"))
    )
