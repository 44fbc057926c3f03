"""Analytics queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclemart.analytics import estimates, identity, retention, segments
from cyclemart.marts.activity import filter_known_providers
from cyclemart.marts.payment_fact import attribute_to_providers
from cyclemart.periods import month_start
from cyclemart.plans import scoring
from cyclemart.plans.lineage import Models
from cyclemart.staging.engagement import clean_activities, clean_calls
from cyclemart.staging.payments import AMOUNT_COLUMNS
from cyclemart.storage.warehouse import Warehouse


def churn_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscribed provider's predicted three-month churn probability and actual outcome."""
    return scoring.train_and_test(
        Warehouse.scratch(spark), Models.over(spark, data_dir)
    )


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then forecast churn and profit at risk as of the last month's close."""
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    scoring.train_and_test(warehouse, models)
    return scoring.forecast_churn(warehouse, models)


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their effect on predicted churn, per provider and overall (null provider id)."""
    return scoring.rank_features(Models.over(spark, data_dir))


def churn_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare external churn scores with observed churn per risk band."""
    models = Models.over(spark, data_dir)
    return retention.calibration(
        models.monthly_outcomes, models.monthly_scores, models.periods.feature_snapshot
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention curves by onboarding month and first cycle length."""
    return retention.compute_retention_curves(
        Models.over(spark, data_dir).monthly_status
    )


def program_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize providers' program-to-program transitions through renewal or reactivation."""
    return retention.compute_program_transitions(Models.over(spark, data_dir).cycles)


def renewal_outreach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute renewal rates per program, with and without a retention call or meeting shortly before cycle end."""
    models = Models.over(spark, data_dir)
    activities_df = clean_activities(models.source("crm_activities"))
    calls_df = clean_calls(models.source("call_center_calls"))
    end_of_open_month = month_start(models.periods.last_close, 1)
    return retention.compute_outreach_outcomes(
        models.cycles, activities_df, calls_df, end_of_open_month
    )


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying provider's totals and segment, from 1 (smallest providers) to 5."""
    models = Models.over(spark, data_dir)
    totals_df = segments.compute_provider_totals(
        models.current_payments("provider_id", *AMOUNT_COLUMNS)
    )
    return segments.with_segment(filter_known_providers(totals_df, models.provider_ids))


def provider_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pharmacy and CRM provider records that are transitively linked by a shared NPI, email or phone."""
    models = Models.over(spark, data_dir)
    return identity.build_identity_clusters(
        models.current_providers, models.current_crm_providers
    )


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active provider and order counts per month, per year and overall."""
    models = Models.over(spark, data_dir)
    current_df = models.current_payments("provider_id", "order_id")
    raw_df = models.source("payments_raw")
    return estimates.estimate_active_counts(
        attribute_to_providers(current_df, models.provider_ids, keys_like=raw_df)
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of payment amounts per month and payer type."""
    current_df = Models.over(spark, data_dir).current_payments(
        "payer_type", "total_amount", "is_refund"
    )
    return estimates.estimate_payment_quantiles(current_df)
