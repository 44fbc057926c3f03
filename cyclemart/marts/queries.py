"""Queries that build the marts from a directory of source tables.

Persisted marts are written to a new warehouse, registered in the catalog and read back from there.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cyclemart.ingestion.log import with_backfill_run
from cyclemart.marts import (
    activity,
    churn,
    dimensions,
    engagement,
    payment_fact,
    revenue,
    subscriptions,
)
from cyclemart.marts.payment_fact import FACT, FACT_COLUMNS
from cyclemart.plans.lineage import Models
from cyclemart.staging.payments import AMOUNT_COLUMNS, CODE_COLUMNS, cast_payments
from cyclemart.storage.scratch import materialize_compact
from cyclemart.storage.warehouse import WarehouseSnapshot, Warehouse

# fact_payment_events_merge uses files delivered before this date as the initial load and upserts the rest.
MERGE_CUTOFF = date(2025, 7, 1)


def _stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.scratch(spark).save_table(FACT, Models.over(spark, data_dir).fact)


def fact_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment with its current amounts, context, order and provider."""
    return _stored_fact(spark, data_dir).select(*FACT_COLUMNS)


def fact_payment_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by month and clustered by provider, and summarize each partition."""
    return revenue.monthly_summary(_stored_fact(spark, data_dir))


def fact_payment_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later deliveries into a fact table built from earlier ones, and report each payment's merge action."""
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    # Materialize the input: a merge reads it several times, and each read would repeat the ingestion log lookup.
    raw_payments = with_backfill_run(
        models.source("payments_raw"), models.source("ingestion_log"), [MERGE_CUTOFF]
    )
    raw_payments = materialize_compact(raw_payments)
    provider_ids = materialize_compact(models.provider_ids)

    def upsert_batch(batch: DataFrame) -> WarehouseSnapshot:
        with warehouse.load() as load:
            payment_fact.upsert_fact(load, cast_payments(batch), provider_ids)
        return warehouse.snapshot()

    return payment_fact.compare_facts(
        upsert_batch(raw_payments.filter("run = 1")),
        upsert_batch(raw_payments.filter("run = 2")),
        "merge_action",
    )


def payments_at_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider payments as of the feature snapshot date, excluding later corrections."""
    models = Models.over(spark, data_dir)
    detail_cols = [
        "payment_id",
        "order_id",
        "posting_date",
        *AMOUNT_COLUMNS,
        *CODE_COLUMNS,
        "is_refund",
    ]
    snapshot_date = models.periods.feature_snapshot
    return payment_fact.payments_as_of(
        models.typed_payments, [snapshot_date], detail_cols
    ).select(*FACT_COLUMNS)


def payment_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the subscription state in effect at payment time."""
    models = Models.over(spark, data_dir)
    return subscriptions.join_state_at_payment(
        models.current_payments("payment_id", "provider_id", "total_amount"),
        models.provider_ids,
        models.subscribers,
        models.subscription_changes,
        keys_like=models.source("payments_raw"),
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how corrections changed each month's revenue after month close."""
    return revenue.restatements(
        Models.over(spark, data_dir).payment_versions("payment_date", "total_amount")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue change into new, returning, expansion, contraction and lost revenue."""
    models = Models.over(spark, data_dir)
    return revenue.build_revenue_bridge(models.daily_earnings, models.periods)


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's current conformed profile and its ids in both source systems."""
    return Warehouse.scratch(spark).save_table(
        dimensions.DIM_PROVIDER, Models.over(spark, data_dir).dim_provider
    )


def dim_program_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program's cycle length, grace period and provider usage metrics."""
    return Warehouse.scratch(spark).save_table(
        dimensions.DIM_PROGRAM, Models.over(spark, data_dir).dim_program
    )


def subscription_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's numbered cycles, classified as NEW, RENEWAL or REACTIVATED."""
    return Models.over(spark, data_dir).cycles.select(*subscriptions.CYCLE_COLUMNS)


def cycle_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, orders, revenue, cost and profit per cycle."""
    models = Models.over(spark, data_dir)
    order_activity = activity.order_activity(
        models.current_payments("provider_id", "order_id", *AMOUNT_COLUMNS)
    )
    attributed = activity.filter_known_providers(order_activity, models.provider_ids)
    return subscriptions.cycle_totals(models.cycles, models.subscribers, attributed)


def provider_month_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's status, grace period flag and churn label at every month close."""
    return Models.over(spark, data_dir).monthly_status.select(
        *subscriptions.STATUS_COLUMNS
    )


def churn_scores_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's latest external churn score and its risk band at every month close."""
    return Models.over(spark, data_dir).monthly_scores.select(
        "crm_provider_id",
        "period_month",
        "scored_at",
        "churn_probability",
        "churn_probability_band",
    )


def fact_provider_subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart that feeds both dashboards: event, status, risk and revenue per provider and month."""
    return Warehouse.scratch(spark).save_table(
        churn.SUBSCRIPTION_MART, Models.over(spark, data_dir).subscription_mart
    )


def fact_provider_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and revenue by month, cycle length and state."""
    return Warehouse.scratch(spark).save_table(
        churn.CHURN_MONTHLY, Models.over(spark, data_dir).churn_monthly
    )


def fact_provider_risk_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's churn risk, expected lost profit and recent payments at the latest month close."""
    return Warehouse.scratch(spark).save_table(
        churn.RISK_SNAPSHOT, Models.over(spark, data_dir).risk_snapshot
    )


def fact_provider_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, orders, revenue, cost, profit and refunds per provider and day."""
    return Warehouse.scratch(spark).save_table(
        activity.DAILY_MART, Models.over(spark, data_dir).daily_metrics
    )


def fact_provider_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine CRM activities, meetings and calls with payments, orders and revenue per provider and day."""
    daily_engagement = Models.over(spark, data_dir).daily_engagement
    return Warehouse.scratch(spark).save_table(
        engagement.ENGAGEMENT_MART, daily_engagement
    )


def provider_trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each provider's activity over the 30, 60 and 90 days before each of its payment dates."""
    return activity.trailing_windows(Models.over(spark, data_dir).daily_earnings)
