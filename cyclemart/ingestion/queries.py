"""Ingestion and monitoring queries over a directory of source tables.

The ``export_files`` table represents the export server and ``ingestion_log`` holds the ingestion
history. Files land in a new warehouse; the source tables are never modified.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cyclemart.ingestion import log, monitoring
from cyclemart.periods import Periods, month_start
from cyclemart.sources.tables import folder_sources
from cyclemart.storage.warehouse import Warehouse


def ingestion_log_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's latest logged status, to identify stuck and failed files."""
    return log.get_latest_attempts(folder_sources(spark, data_dir)("ingestion_log"))


def changed_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as unchanged, changed, a copy or new using the logged checksums."""
    read_source = folder_sources(spark, data_dir)
    return monitoring.detect_changed_files(
        read_source("export_files"), read_source("ingestion_log")
    )


def expiring_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that were never loaded, with the date the export server will permanently delete each."""
    read_source = folder_sources(spark, data_dir)
    return monitoring.find_unloaded_files(
        read_source("export_files"), read_source("ingestion_log")
    )


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's daily delivery and load status for the reporting months and the open month."""
    periods = Periods.of_session(spark)
    end_date = month_start(periods.last_close, 1) - timedelta(days=1)
    return monitoring.check_daily_deliveries(
        folder_sources(spark, data_dir)("ingestion_log"), periods.first_month, end_date
    )


def raw_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw tables with the log by file to find unlogged and duplicate loads."""
    read_source = folder_sources(spark, data_dir)
    return monitoring.reconcile_raw_with_log(
        read_source("payments_raw"),
        read_source("providers_raw"),
        read_source("ingestion_log"),
    )


def delivery_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate payment rows and the arrival delay of new versions per delivery date."""
    read_source = folder_sources(spark, data_dir)
    return monitoring.compute_daily_overlap(
        read_source("payments_raw"), read_source("ingestion_log")
    )
