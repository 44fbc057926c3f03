"""Streaming jobs for raw payment rows and the export files that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from cyclemart.functions.columns import alias_columns
from cyclemart.ingestion.deliveries import deliveries
from cyclemart.ingestion.landing import without_done, without_rejected
from cyclemart.ingestion.loading import ingest
from cyclemart.ingestion.log import LOADED_STATUSES
from cyclemart.marts.activity import DAILY_KEY, daily_totals
from cyclemart.marts.payment_fact import upsert_fact, with_payment_day
from cyclemart.quality.checks import FAILURE_COUNTS, flag_failures
from cyclemart.sources.export_folder import list_export_folder, with_content
from cyclemart.staging import payments
from cyclemart.storage.merge import insert_new, upsert_top_rows, upsert
from cyclemart.storage.table import Table
from cyclemart.storage.warehouse import Load
from cyclemart.streaming.runner import Runner
from cyclemart.vault import feeds
from cyclemart.vault.model import PAYMENT_FEED, Feed

STAGED_PAYMENTS = Table(
    "staged_payments",
    payments.VERSION_KEY,
    partition_by="update_month",
    dated_by="updated_at",
)
NEWEST_PAYMENTS = Table(
    "newest_payments",
    ("payment_id",),
    partition_by="payment_month",
    dated_by="payment_date",
)
DAILY_PAYMENTS = Table(
    "daily_payments", DAILY_KEY, partition_by="payment_month", dated_by="payment_date"
)
FILE_QUALITY = Table("payment_file_quality", ("gcs_uri",))
CREDITED_PROVIDERS = Table("credited_providers")


def load_files(runner: Runner, exports_df: DataFrame) -> StreamingQuery:
    """Land, load, log and archive export files as they arrive, each exactly once. Only failed transfers are retried."""

    def load_batch(batch_df: DataFrame) -> None:
        ingest(
            runner.warehouse, without_rejected(runner.warehouse, deliveries(batch_df))
        )

    return runner.start("file_loads", exports_df, load_batch)


def watch_folder(runner: Runner, export_dir: str) -> StreamingQuery:
    """Load each export file that arrives under ``export_dir`` exactly once.

    Spark's file source skips zero-byte files and directories whose names start with an underscore,
    but both can hold deliveries. Each trigger therefore lists the directory itself and checks the
    ingestion log to find new files.
    """
    warehouse = runner.warehouse

    def load_pending(_: DataFrame) -> None:
        unloaded_df = without_done(
            warehouse, list_export_folder(warehouse.spark, export_dir), LOADED_STATUSES
        )
        pending_df = without_rejected(warehouse, deliveries(with_content(unloaded_df)))
        if not pending_df.isEmpty():
            ingest(warehouse, pending_df)

    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return runner.start("folder_loads", trigger_df, load_pending)


def stage_payments(runner: Runner, raw: DataFrame) -> StreamingQuery:
    """Upsert one row per version into ``STAGED_PAYMENTS``. A higher-ranked duplicate replaces the existing row."""

    def merge_batch(load: Load, batch_df: DataFrame) -> None:
        upsert_top_rows(
            load,
            STAGED_PAYMENTS,
            payments.cast_payments(batch_df),
            payments.rival_order(),
        )

    return runner.merge("staged_payments", raw, merge_batch)


def load_vault(
    runner: Runner, raw: DataFrame, feed: Feed = PAYMENT_FEED
) -> StreamingQuery:
    """Load each micro-batch into the payment hubs, links and satellites."""
    return runner.merge(
        "payment_vault",
        raw,
        lambda load, batch_df: feeds.load_payments(load, batch_df, feed),
    )


def maintain_fact(
    runner: Runner, raw: DataFrame, provider_ids_df: DataFrame
) -> StreamingQuery:
    """Incrementally update the payment fact table to match a batch build over all payments seen so far.

    Providers are read once per query start and persisted in the warehouse. Existing payments are
    attributed to any providers added since the previous start.
    """
    is_first_batch = True

    def merge_batch(load: Load, batch_df: DataFrame) -> None:
        nonlocal is_first_batch
        new_providers_df = (
            insert_new(load, CREDITED_PROVIDERS, provider_ids_df, ["provider_id"])
            if is_first_batch
            else None
        )
        upsert_fact(
            load,
            payments.cast_payments(batch_df),
            load.read(CREDITED_PROVIDERS),
            new_providers_df,
        )
        is_first_batch = False

    return runner.merge("payment_fact", raw, merge_batch)


def merge_daily_payments(load: Load, raw: DataFrame) -> None:
    """Update ``DAILY_PAYMENTS`` from a batch of raw rows.

    Distinct order counts are not additive, so the old and new months of each changed payment are
    recomputed from the latest payment versions. Days with no remaining payments are removed.
    """
    typed_df = payments.cast_payments(raw.filter(payments.has_version_key()))
    upsert_top_rows(load, NEWEST_PAYMENTS, typed_df, payments.latest_version_order())
    if (changed_months := load.changes.get(NEWEST_PAYMENTS.name)) is not None:
        latest_df = with_payment_day(
            payments.nullify_blank_ids(load.read(NEWEST_PAYMENTS, changed_months))
        )
        load.append(DAILY_PAYMENTS, daily_totals(latest_df), instead_of=changed_months)


def maintain_daily_payments(runner: Runner, raw: DataFrame) -> StreamingQuery:
    """Maintain daily totals per provider. A correction retracts the previous version's contribution."""
    return runner.merge("daily_payments", raw, merge_daily_payments)


def count_failures(runner: Runner, raw: DataFrame) -> StreamingQuery:
    """Run payment quality checks on the stream and upsert failure counts per source file into ``FILE_QUALITY``.

    Duplicate rows are counted here, so the running totals are kept in Spark's state store, a few
    counters per file. Batch totals also appear in the query progress as the ``payment_tests`` metrics.
    """
    count_exprs = alias_columns(
        rows_count=count("*"),
        **{flag: count_if(flag) for flag in (*FAILURE_COUNTS, "failed_rows")},
    )
    file_counts_df = (
        flag_failures(raw)
        .observe("payment_tests", *count_exprs)
        .groupBy("gcs_uri")
        .agg(*count_exprs)
    )

    def merge_batch(load: Load, batch_df: DataFrame) -> None:
        upsert(load, FILE_QUALITY, load.working_copies.materialize(batch_df))

    return runner.merge("file_quality", file_counts_df, merge_batch, "update")
