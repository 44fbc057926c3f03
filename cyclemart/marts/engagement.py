"""Daily CRM activity and call totals per provider, and the engagement mart that combines them with payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cyclemart.functions.columns import alias_columns
from cyclemart.functions.money import sum_or_zero
from cyclemart.marts.activity import DAILY_KEY
from cyclemart.operators.joins import union_all
from cyclemart.staging.engagement import clean_activities, clean_calls
from cyclemart.storage.table import Table

ENGAGEMENT_MART = Table("fact_provider_daily_engagement")

CONTACT_DAY_KEY = ("crm_provider_id", "activity_date")
_CONTACT_TOTALS = ("activities_count", "meetings_count", "calls_count", "call_seconds")


def union_contacts(activities: DataFrame, calls: DataFrame) -> DataFrame:
    """Clean and union raw activities and calls into one schema with additive measures. Supports streaming input."""
    activity_cols = alias_columns(
        kind=lit("activity"),
        contact_id=col("activity_id"),
        activities_count=lit(1),
        meetings_count=when(col("activity_type") == "MEETING", 1),
    )
    call_cols = alias_columns(
        activity_date=col("call_date"),
        kind=lit("call"),
        contact_id=col("call_id"),
        calls_count=lit(1),
        call_seconds=col("duration_sec"),
    )
    return union_all(
        [
            clean_activities(activities).select(
                "crm_provider_id", "activity_date", *activity_cols
            ),
            clean_calls(calls).select("crm_provider_id", *call_cols),
        ]
    )


def contact_totals(contacts: DataFrame) -> DataFrame:
    """Sum deduplicated ``union_contacts`` rows, or previously aggregated totals, by CRM provider and day."""
    return contacts.groupBy(*CONTACT_DAY_KEY).agg(
        *[sum_or_zero(name).alias(name) for name in _CONTACT_TOTALS]
    )


def daily_engagement(
    daily_payments: DataFrame, daily_contacts: DataFrame, dim_provider: DataFrame
) -> DataFrame:
    """Combine payment and contact totals per provider and day, dropping contacts whose CRM id is not in the dimension.

    Both inputs are pre-aggregated by day, so no provider is a hot key in the joins.
    """
    payments = daily_payments.withColumnRenamed("payment_date", "activity_date")
    providers = dim_provider.select("provider_id", "crm_provider_id", "state")
    enriched_dfs = [
        payments.join(providers, "provider_id", "left"),
        daily_contacts.join(providers, "crm_provider_id"),
    ]
    agg_exprs = [
        sum_or_zero(name).alias(name)
        for name in (*daily_payments.drop(*DAILY_KEY).columns, *_CONTACT_TOTALS)
    ]
    return (
        union_all(enriched_dfs)
        .groupBy("provider_id", "activity_date", "crm_provider_id", "state")
        .agg(*agg_exprs)
    )
