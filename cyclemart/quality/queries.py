"""Data quality reports exposed as queries over a folder of source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cyclemart.plans.lineage import Models
from cyclemart.sources.tables import folder_sources, read_table
from cyclemart.staging.conformance import conformance_conflicts
from cyclemart.storage.concurrency import run_concurrently
from cyclemart.storage.warehouse import Warehouse


def provider_conformance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile fields that differ between the CRM and the pharmacy system for the same NPI."""
    models = Models.over(spark, data_dir)
    return conformance_conflicts(models.current_providers, models.current_crm_providers)
