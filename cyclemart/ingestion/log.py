"""The ingestion log: one row per file ingestion attempt, with its latest status.

An attempt is UPLOADED once the file has landed and SUCCESS once it is loaded; either step may end
in FAILED. The log, not the landing directory, is the source of truth for pending work.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.operators.joins import lookup_join, semi_join
from cyclemart.operators.skew import is_broadcastable
from cyclemart.storage.scratch import materialize_compact
from cyclemart.storage.table import Table

INGESTION_LOG = Table(
    "ingestion_log",
    key=("source_path", "started_at"),
    partition_by="start_month",
    dated_by="started_at",
)

LOG_COLUMNS = (
    "file_type",
    "file_date",
    "source_system",
    "source_path",
    "gcs_uri",
    "gcs_generation",
    "gcs_md5",
    "gcs_size_bytes",
    "target_dataset",
    "target_table",
    "load_job_id",
    "started_at",
    "finished_at",
    "status",
    "error_message",
    "rows_loaded",
    "rows_rejected",
)

LANDED_STATUSES = ("UPLOADED",)
LOADED_STATUSES = ("SUCCESS",)
LANDED_OR_LOADED_STATUSES = (*LANDED_STATUSES, *LOADED_STATUSES)

HEADER_MISMATCH_MESSAGE = "the header does not match the declared columns"


def exclude_logged_files(
    files: DataFrame, log: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Return the ``files`` whose path has no logged attempt with a status in ``statuses``."""
    logged_paths = log.filter(col("status").isin(*statuses)).select("source_path")
    if is_broadcastable(logged_paths):
        return files.join(logged_paths, "source_path", "left_anti")
    # Anti-join only the paths against a large log to avoid shuffling the content of already processed files.
    return semi_join(
        files,
        files.select("source_path").join(
            logged_paths.distinct(), "source_path", "left_anti"
        ),
    )


def with_delivery_date(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``delivery_date``: the earliest ``file_date`` logged for each row's ``gcs_uri``, or null if there is none."""
    delivery_dates = (
        log.filter(isnotnull("gcs_uri"))
        .groupBy("gcs_uri")
        .agg(F.min("file_date").alias("delivery_date"))
    )
    if not is_broadcastable(delivery_dates):
        # The log also covers other feeds. Once pruned and materialized, it may be broadcastable, which avoids shuffling df.
        delivery_dates = materialize_compact(
            delivery_dates.join(df.select("gcs_uri").distinct(), "gcs_uri")
        )
    return lookup_join(df, delivery_dates, "gcs_uri")


def with_backfill_run(
    df: DataFrame, log: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Add a backfill ``run`` number: 1 for raw rows delivered before the first of the ascending ``cutoffs``, and so on.

    Rows delivered on or after the last cutoff, or with no delivery date, are assigned to the final run.
    """
    run_cases = [
        when(col("delivery_date") < cutoff, run)
        for run, cutoff in enumerate(cutoffs, 1)
    ]
    return with_delivery_date(df, log).select(
        *df.columns, coalesce(*run_cases, lit(len(cutoffs) + 1)).alias("run")
    )


def get_latest_attempts(log: DataFrame) -> DataFrame:
    """Return each file's latest attempt, its attempt count and whether it was ever loaded."""
    aggregations = alias_columns(
        attempts_count=count_distinct("started_at"),
        first_started_at=F.min("started_at"),
        latest=F.max(struct("started_at", "finished_at", "status", "error_message")),
        ever_loaded=bool_or(col("status").isin(*LOADED_STATUSES)),
    )
    latest_columns = [
        f"latest.{name}"
        for name in ("status", "started_at", "finished_at", "error_message")
    ]
    files = log.groupBy("source_path").agg(*aggregations)
    return files.select(
        "source_path",
        "attempts_count",
        "first_started_at",
        *latest_columns,
        "ever_loaded",
    )
