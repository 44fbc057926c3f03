"""Delivery monitoring reports: completeness, change detection, load reconciliation and late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    to_date,
    when,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.functions.dates import days_between
from cyclemart.functions.money import zero_if_null
from cyclemart.functions.parsing import is_readable_time
from cyclemart.ingestion.deliveries import FILE_KINDS, deliveries
from cyclemart.ingestion.log import (
    LANDED_OR_LOADED_STATUSES,
    LOADED_STATUSES,
    get_latest_attempts,
    with_delivery_date,
)
from cyclemart.operators.joins import lookup_join, union_all
from cyclemart.staging.payments import VERSION_KEY, cast_payments

# File retention period on the export server.
RETENTION_MONTHS = 1


def detect_changed_files(exports: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each delivery by checksum as UNCHANGED, CHANGED, a COPY of an ingested file, or NEW.

    Empty files all have the same checksum, so they are never classified as copies.
    """
    ingested = log.filter(
        col("status").isin(*LANDED_OR_LOADED_STATUSES)
    ).withColumnRenamed("gcs_md5", "content_md5")

    def build_lookup(flag_name: str, *join_keys: str) -> DataFrame:
        return ingested.select(*join_keys).distinct().withColumn(flag_name, lit(True))

    files = deliveries(exports).select("source_path", "size_bytes", "content_md5")
    change_status = (
        when(col("has_both"), "UNCHANGED")
        .when(col("has_path"), "CHANGED")
        .when(col("has_checksum") & (col("size_bytes") > 0), "COPY")
        .otherwise("NEW")
    )
    return (
        lookup_join(files, build_lookup("has_checksum", "content_md5"), "content_md5")
        .join(build_lookup("has_path", "source_path"), "source_path", "left")
        .join(
            build_lookup("has_both", "source_path", "content_md5"),
            ["source_path", "content_md5"],
            "left",
        )
        .select(*files.columns, change_status.alias("verdict"))
    )


def find_unloaded_files(exports: DataFrame, log: DataFrame) -> DataFrame:
    """Return deliveries that were never loaded, with their latest status and expiry date on the export server."""
    return (
        deliveries(exports)
        .join(get_latest_attempts(log), "source_path", "left")
        .filter("ever_loaded IS NOT TRUE")
        .select(
            "source_path",
            "file_type",
            "size_bytes",
            col("status").alias("last_status"),
            zero_if_null("attempts_count").alias("attempts_count"),
            add_months(to_date("modified_at"), RETENTION_MONTHS).alias("expires_on"),
        )
    )


def check_daily_deliveries(
    log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Classify each file type and date as MISSING, INCOMPLETE or COMPLETE. Empty files count as delivered."""
    key_columns = ["file_type", "file_date"]
    calendar = log.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(
        explode(lit([kind.file_type for kind in FILE_KINDS])).alias("file_type"),
        date_add(lit(start_date), col("id").cast("int")).alias("file_date"),
    )
    is_loaded = col("status").isin(*LOADED_STATUSES)
    files = log.groupBy(*key_columns, "source_path").agg(
        *alias_columns(
            is_loaded=bool_or(is_loaded),
            is_empty=bool_or(is_loaded & (col("gcs_size_bytes") == 0)),
        )
    )
    daily_counts = files.groupBy(*key_columns).agg(
        *alias_columns(
            files_count=count("*"),
            loaded_count=count_if("is_loaded"),
            empty_count=count_if("is_empty"),
        )
    )
    delivery_status = (
        when(col("files_count") == 0, "MISSING")
        .when(col("files_count") == col("loaded_count"), "COMPLETE")
        .otherwise("INCOMPLETE")
    )
    return (
        calendar.join(daily_counts, key_columns, "left")
        .fillna(0)
        .withColumn("verdict", delivery_status)
    )


def reconcile_raw_with_log(
    payments_raw: DataFrame, providers_raw: DataFrame, log: DataFrame
) -> DataFrame:
    """Reconcile raw row counts with logged loads, marking each landed file UNLOGGED, RELOADED, NO_ROWS or OK."""
    file_references = union_all(
        [
            payments_raw.select("gcs_uri", lit(True).alias("is_payment")),
            providers_raw.select("gcs_uri", lit(True).alias("is_provider")),
            log.filter(
                col("status").isin(*LOADED_STATUSES) & isnotnull("gcs_uri")
            ).select("gcs_uri", "started_at"),
        ]
    )
    aggregations = alias_columns(
        payment_rows=count("is_payment"),
        provider_rows=count("is_provider"),
        loads_count=count_distinct("started_at"),
    )
    reconciliation_status = (
        when(col("loads_count") == 0, "UNLOGGED")
        .when(col("loads_count") > 1, "RELOADED")
        .when(col("payment_rows") + col("provider_rows") == 0, "NO_ROWS")
        .otherwise("OK")
    )
    return (
        file_references.groupBy("gcs_uri")
        .agg(*aggregations)
        .withColumn("verdict", reconciliation_status)
    )


def compute_daily_overlap(payments_raw: DataFrame, log: DataFrame) -> DataFrame:
    """Report duplicate payment rows and the arrival delay of new versions per delivery date.

    A version is late if it arrives more than a day after its update; export overlap accounts for one day.
    """
    valid_payments = cast_payments(
        payments_raw.filter(isnotnull("payment_id") & is_readable_time("updated_at"))
    )
    delivered = with_delivery_date(
        valid_payments.select(*VERSION_KEY, "gcs_uri"), log
    ).filter(isnotnull("delivery_date"))
    # Rows are pre-aggregated by version and date, so each window partition has at most one row per day.
    is_new = col("delivery_date") == F.min("delivery_date").over(
        Window.partitionBy(*VERSION_KEY)
    )
    delay = when(is_new, days_between(to_date("updated_at"), "delivery_date"))
    version_counts = (
        delivered.groupBy(*VERSION_KEY, "delivery_date")
        .count()
        .withColumn("delay", delay)
    )
    aggregations = alias_columns(
        rows_count=F.sum("count"),
        new_versions=count("delay"),
        repeated_rows=F.sum("count") - count("delay"),
        late_versions=count_if(col("delay") > 1),
        max_delay_days=F.max("delay"),
    )
    return version_counts.groupBy("delivery_date").agg(*aggregations)
