"""Queries that build the vault models from a directory of source tables.

Each persisted model is loaded into an empty warehouse with the nightly job's insert-only loaders
and then read back. A table loaded without its hub is not partitioned by home month.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cyclemart.ingestion.log import with_backfill_run
from cyclemart.operators.joins import union_all
from cyclemart.operators.timeline import Timeline
from cyclemart.plans.lineage import Models
from cyclemart.sources.tables import folder_sources
from cyclemart.staging import payments, providers
from cyclemart.storage.catalog import register_view
from cyclemart.storage.merge import quarantine
from cyclemart.storage.scratch import materialize_compact
from cyclemart.storage.warehouse import Warehouse
from cyclemart.vault import model
from cyclemart.vault.loaders import (
    flag_changes,
    load_keys,
    load_satellite,
    read_vault_table,
)

# A backfill has one run for the deliveries before each cutoff date and a final run for the rest.
BACKFILL_CUTOFFS = (date(2025, 1, 1), date(2025, 7, 1))


def _build_key_table(target: model.KeyTable, versions_df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(versions_df.sparkSession)
    target = replace(target, partition_by=None)
    with warehouse.load() as load:
        load_keys(load, target, versions_df)
    return read_vault_table(warehouse, target)


def _build_satellite(satellite: model.Satellite, timeline: Timeline) -> DataFrame:
    warehouse = Warehouse.scratch(timeline.ordinary.sparkSession)
    satellite = replace(satellite, partition_by=None)
    with warehouse.load() as load:
        load_satellite(load, satellite, flag_changes(timeline, [satellite]))
    return read_vault_table(warehouse, satellite)


def _build_payment_key_table(
    spark: SparkSession, data_dir: str, target: model.KeyTable
) -> DataFrame:
    return _build_key_table(
        target, Models.over(spark, data_dir).payment_versions(*target.business_key).rows
    )


def _build_payment_satellite(
    spark: SparkSession, data_dir: str, satellite: model.Satellite
) -> DataFrame:
    return _build_satellite(
        satellite, Models.over(spark, data_dir).payment_versions(*satellite.tracked)
    )


def _backfill_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split raw payments by backfill run. Rows are materialized with their run because a load reads them repeatedly."""
    read_source = folder_sources(spark, data_dir)
    # Partitioning the output by run would require sorting all rows.
    payments_df = materialize_compact(
        with_backfill_run(
            read_source("payments_raw"), read_source("ingestion_log"), BACKFILL_CUTOFFS
        )
    )
    return [
        payments_df.filter(col("run") == run)
        for run in range(1, len(BACKFILL_CUTOFFS) + 2)
    ]


def dv_stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage payment versions with load date, record source and hashes; keyless rows go to ``quarantine_payments``."""
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as load:
        rejected_df = quarantine(
            load,
            model.PAYMENT_QUARANTINE,
            payments.rows_missing_key(models.source("payments_raw")),
        )
    register_view(rejected_df, model.PAYMENT_QUARANTINE.name)
    return register_view(models.vault_stage, "dv_stage_payments")


def hub_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment id, with its first-seen timestamp."""
    # Duplicates of a version share the same id and update timestamp, so deduplication can be skipped.
    return _build_key_table(
        model.HUB_PAYMENT, Models.over(spark, data_dir).typed_payments
    )


def hub_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order id referenced by a payment version."""
    return _build_payment_key_table(spark, data_dir, model.HUB_ORDER)


def hub_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per provider id in the provider feed."""
    return _build_key_table(
        model.HUB_PROVIDER, Models.over(spark, data_dir).staged_providers
    )


def hub_crm_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per CRM provider id, with its first-seen timestamp."""
    return _build_key_table(
        model.HUB_CRM_PROVIDER, folder_sources(spark, data_dir)("crm_providers")
    )


def link_payment_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payment-order pairs."""
    return _build_payment_key_table(spark, data_dir, model.LINK_PAYMENT_ORDER)


def link_payment_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payment-provider pairs, including providers missing from the provider feed."""
    return _build_payment_key_table(spark, data_dir, model.LINK_PAYMENT_PROVIDER)


def link_payment_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payment-payer pairs."""
    return _build_payment_key_table(spark, data_dir, model.LINK_PAYMENT_PAYER)


def link_provider_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of CRM providers and the known programs they have subscribed to."""
    return _build_key_table(
        model.LINK_PROVIDER_ORDER,
        Models.over(spark, data_dir).subscription_versions.rows,
    )


def sat_payment_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's amounts, one row per change."""
    return _build_payment_satellite(spark, data_dir, model.SAT_FINANCIALS)


def sat_payment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's dates, status, method, payer type and refund flag, one row per change."""
    return _build_payment_satellite(spark, data_dir, model.SAT_CONTEXT)


def sat_payment_technical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's creation time and source file, one row per change."""
    return _build_payment_satellite(spark, data_dir, model.SAT_TECHNICAL)


def sat_provider_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pharmacy provider's profile, one row per change."""
    timeline = providers.version_timeline(Models.over(spark, data_dir).staged_providers)
    return _build_satellite(model.SAT_PROFILE, timeline)


def sat_provider_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CRM provider's subscription, one row per change: OPEN, PAUSE, RESUME, CANCEL or CHANGE."""
    return _build_satellite(
        model.SAT_SUBSCRIPTION, Models.over(spark, data_dir).subscription_versions
    )
