"""End-to-end jobs exposed as queries over a folder of source tables. Each writes to a new warehouse."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclemart.periods import Periods
from cyclemart.plans.reload import reload_corrections
from cyclemart.sources.tables import folder_sources, override_tables
from cyclemart.storage.warehouse import Warehouse

# In nightly_marts_refresh, CRM rows updated on or after this date arrive in the nightly incremental load.
CRM_CUTOFF = date(2025, 12, 21)


def changed_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload export files that were corrected after ingestion and return each payment's reload action."""
    return reload_corrections(Warehouse.scratch(spark), folder_sources(spark, data_dir))
