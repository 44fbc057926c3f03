"""Query entry points that build the staging models from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclemart.plans.lineage import Models
from cyclemart.staging.providers import rejected_providers
from cyclemart.storage.catalog import register_view
from cyclemart.storage.merge import quarantine
from cyclemart.storage.warehouse import Warehouse
from cyclemart.vault.model import PROVIDER_QUARANTINE


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw payments with timestamps, amounts and the refund flag cast. Invalid values become null."""
    return Models.over(spark, data_dir).typed_payments.drop("arrival")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed payments deduplicated by version and register them as the ``stg_payments`` view."""
    return register_view(Models.over(spark, data_dir).staged_payments, "stg_payments")


def stg_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, pseudonymized pharmacy providers. Rows with malformed timestamps go to ``quarantine_providers``."""
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as load:
        rejected_df = quarantine(
            load,
            PROVIDER_QUARANTINE,
            rejected_providers(models.source("providers_raw")),
        )
    register_view(rejected_df, PROVIDER_QUARANTINE.name)
    return register_view(models.staged_providers, "stg_providers")


def stg_crm_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, pseudonymized row per version of a CRM provider record."""
    return register_view(
        Models.over(spark, data_dir).staged_crm_providers, "stg_crm_providers"
    )


def stg_order_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM programs with their cycle lengths and grace periods."""
    return register_view(Models.over(spark, data_dir).programs, "stg_order_types")


def int_provider_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per NPI, merged from the pharmacy system and the CRM."""
    return register_view(
        Models.over(spark, data_dir).conformed_providers, "int_provider_conformed"
    )
