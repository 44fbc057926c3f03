"""Churn marts: the provider-month subscription mart used by the dashboards and the two marts derived from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    struct,
    when,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.functions.dates import days_between, truncate_to_month, within_days
from cyclemart.functions.display import risk_band
from cyclemart.functions.money import zero_if_null, sum_or_zero
from cyclemart.operators.ranges import RangeSum, with_range_sums
from cyclemart.periods import month_start
from cyclemart.storage.table import Table

SUBSCRIPTION_MART = Table("fact_provider_subscription_history")
CHURN_MONTHLY = Table("fact_provider_churn_monthly")
RISK_SNAPSHOT = Table("fact_provider_risk_snapshot")

_DESCRIPTIVE_COLUMNS = (
    "provider_id",
    "period_month",
    "provider_name",
    "npi",
    "state",
    "program_name",
    "cycle_length_months",
    "subscription_event_type",
    "subscription_status",
    "churn_label",
    "churn_probability",
    "churn_probability_band",
    "is_in_grace_period",
    "days_to_cycle_end",
)


def expected_loss(profit_column: str) -> Column:
    """Return the expected loss from churn: ``churn_probability`` times the profit, floored at zero."""
    return col("churn_probability") * greatest(profit_column, lit(0)).cast("double")


def _event_type() -> Column:
    """Classify the month's event, in order of precedence: cycle start, cycle end, upcoming expiry or renewal."""
    status = col("subscription_status")
    month = col("period_month")
    end_month = truncate_to_month("cycle_end_date")
    return (
        when(truncate_to_month("cycle_start_date") == month, col("start_event"))
        .when(status.isin("CANCELLED", "FROZEN"), status)
        .when(col("churn_label") == "CHURNED", "EXPIRED")
        .when(end_month == month, "EXPIRING_THIS_MONTH")
        .when(end_month == col("snapshot_date"), "UP_FOR_RENEWAL")
    )


def _deduplicate_churn_months(monthly_status: DataFrame) -> DataFrame:
    """Keep only the first of a cycle's consecutive churned months, so each churn is counted once."""
    churned_cycle = when(col("churn_label") == "CHURNED", col("cycle_start_date"))
    previous_churned_cycle = lag(churned_cycle).over(
        Window.partitionBy("crm_provider_id").orderBy("snapshot_date")
    )
    return monthly_status.withColumn(
        "is_old_churn", churned_cycle == previous_churned_cycle
    ).filter("is_old_churn IS NOT TRUE")


def subscription_mart(
    *,
    monthly_status: DataFrame,
    monthly_scores: DataFrame,
    subscribers: DataFrame,
    programs: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Build the subscription mart with each subscribed provider's monthly event, status, churn risk and revenue.

    Status, scores and provider attributes are joined on the CRM id alone, then revenue on the conformed id.
    Scores and program names are grouped by their join key, so Spark knows those joins cannot add
    rows and can eliminate them from queries that do not use their columns.
    """
    scores_by_date = map_from_entries(
        collect_list(struct("snapshot_date", "churn_probability"))
    )
    scores = monthly_scores.groupBy("crm_provider_id").agg(
        scores_by_date.alias("scores")
    )
    by_program = programs.groupBy(col("order_type_id").alias("program_id"))
    program_names = by_program.agg(F.min("program_name").alias("program_name"))
    derived_columns = {
        "subscription_event_type": _event_type(),
        "churn_probability": col("scores")[col("snapshot_date")],
        # Treat a cycle that ends before it starts as an empty range.
        "passed_until": greatest(
            "cycle_start_date", least("cycle_end_date", "snapshot_date")
        ),
    }
    enriched_status = (
        _deduplicate_churn_months(monthly_status)
        .join(scores, "crm_provider_id", "left")
        .withColumns(derived_columns)
        .join(
            subscribers.select(
                "crm_provider_id", "provider_id", "provider_name", "npi", "state"
            ),
            "crm_provider_id",
        )
    )
    with_earnings = with_range_sums(
        enriched_status,
        daily,
        "provider_id",
        "payment_date",
        identity=["snapshot_date"],
        cycle_revenue=RangeSum("revenue_total", "cycle_start_date", "passed_until"),
        cycle_profit=RangeSum("profit_total", "cycle_start_date", "passed_until"),
        lifetime_revenue=RangeSum("revenue_total", None, "snapshot_date"),
    )
    with_risk_band = with_earnings.withColumn(
        "churn_probability_band", risk_band("churn_probability")
    )
    return with_risk_band.join(program_names, "program_id", "left").select(
        *_DESCRIPTIVE_COLUMNS,
        *alias_columns(
            current_cycle_start_date=col("cycle_start_date"),
            current_cycle_end_date=col("cycle_end_date"),
        ),
        "cycle_revenue",
        "lifetime_revenue",
        expected_loss("cycle_profit").alias("lost_profit_expected"),
    )


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return provider-months whose label, event or cycle end differs between two versions of the subscription mart."""
    join_keys = ["provider_id", "period_month"]
    compared_columns = (
        "churn_label",
        "subscription_event_type",
        "current_cycle_end_date",
    )
    versions = {"before": before, "after": after}
    old, new = (
        mart.select(*join_keys, struct(*compared_columns).alias(version))
        for version, mart in versions.items()
    )
    diff_columns = [
        col(version)[name].alias(f"{name}_{version}")
        for name in compared_columns
        for version in versions
    ]
    return (
        old.join(new, join_keys, "full")
        .filter(~equal_null(*versions))
        .select(*join_keys, *diff_columns)
    )


def churn_monthly(mart: DataFrame, daily: DataFrame) -> DataFrame:
    """Aggregate churn and revenue by month, cycle length and state.

    Payments are included only for months in which the provider has a row in ``mart``.
    """
    monthly_earnings = daily.groupBy(
        "provider_id", truncate_to_month("payment_date").alias("period_month")
    ).agg(*alias_columns(revenue=F.sum("revenue_total"), profit=F.sum("profit_total")))
    event = col("subscription_event_type")
    churned_count = count_if(col("churn_label") == "CHURNED")
    measures = alias_columns(
        providers_count=count("*"),
        new_count=count_if(event == "NEW"),
        renewals_count=count_if(event == "RENEWAL"),
        reactivated_count=count_if(event == "REACTIVATED"),
        churned_count=churned_count,
        churn_rate=churned_count / count("*"),
        total_lost_profit=sum_or_zero("lost_profit_expected"),
        revenue_total=sum_or_zero("revenue"),
        profit_total=sum_or_zero("profit"),
    )
    with_earnings = mart.join(monthly_earnings, ["provider_id", "period_month"], "left")
    return with_earnings.groupBy("period_month", "cycle_length_months", "state").agg(
        *measures
    )


def risk_snapshot(mart: DataFrame, daily: DataFrame, close_date: date) -> DataFrame:
    """Return each provider's churn risk, last payment date and trailing 90-day totals as of a month's ``close_date``."""
    snapshot_date = lit(close_date)
    is_recent = within_days("payment_date", 90, snapshot_date)
    recency_metrics = alias_columns(
        last_payment_date=F.max("payment_date"),
        revenue=sum_or_zero("revenue_total", is_recent),
        profit=sum_or_zero("profit_total", is_recent),
    )
    recent_activity = (
        daily.filter(col("payment_date") < snapshot_date)
        .groupBy("provider_id")
        .agg(*recency_metrics)
    )
    return (
        mart.filter(col("period_month") == month_start(close_date, -1))
        .join(recent_activity, "provider_id", "left")
        .select(
            "provider_id",
            snapshot_date.alias("snapshot_date"),
            *("provider_name", "state", "program_name", "cycle_length_months"),
            *(
                "subscription_status",
                "churn_label",
                "is_in_grace_period",
                "days_to_cycle_end",
            ),
            *("churn_probability", "churn_probability_band", "lost_profit_expected"),
            "last_payment_date",
            days_between("last_payment_date", snapshot_date).alias(
                "days_since_last_payment"
            ),
            *alias_columns(
                revenue_90d_total=zero_if_null("revenue"),
                profit_90d_total=zero_if_null("profit"),
            ),
        )
    )
