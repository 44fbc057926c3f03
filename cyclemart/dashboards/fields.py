"""Dimension and measure definitions for the subscription mart, shared by all dashboard tiles."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    when,
    year,
)

from cyclemart.functions.display import HIGH_RISK_BAND, as_dollars, as_percent
from cyclemart.functions.money import safe_divide, sum_or_zero

_MART_COLUMNS = (
    "provider_id",
    "provider_name",
    "npi",
    "state",
    "program_name",
    "cycle_length_months",
    "period_month",
    "subscription_event_type",
    "subscription_status",
    "churn_label",
    "churn_probability",
    "churn_probability_band",
    "is_in_grace_period",
    "days_to_cycle_end",
    "current_cycle_start_date",
    "current_cycle_end_date",
    "cycle_revenue",
    "lifetime_revenue",
    "lost_profit_expected",
)

# Maps each dashboard filter to the dimension it filters on.
DASHBOARD_FILTERS = {"month_filter": "period_month", "state_filter": "state"}

_PERCENT_FIELDS = (
    "churn_probability",
    "overall_churn_rate",
    "avg_churn_probability",
    "churned_provider_share",
)
_CURRENCY_FIELDS = (
    "total_lost_profit",
    "total_cycle_revenue",
    "high_risk_lost_profit",
    "high_risk_lost_profit_by_cycle",
)

# Maps field names to their display formatters.
FORMATS = dict.fromkeys(_PERCENT_FIELDS, as_percent) | dict.fromkeys(
    _CURRENCY_FIELDS, as_dollars
)


@cache
def dimensions() -> dict[str, Column]:
    """Return the dimensions for grouping and filtering: the mart's columns and date parts of ``period_month``."""
    return {
        **{name: col(name) for name in _MART_COLUMNS},
        "month_text": date_format("period_month", "yyyy-MM"),
        "month_name": date_format("period_month", "MMMM"),
        "period_year": year("period_month"),
    }


@cache
def dashboard_measures() -> dict[str, Column]:
    """Return the 18 dashboard measures. All counts except ``providers_count`` count provider-months."""
    event = col("subscription_event_type")
    is_high_risk = col("churn_probability_band") == HIGH_RISK_BAND
    providers_count = count_distinct("provider_id")
    churned_count = count_if(col("churn_label") == "CHURNED")
    high_risk_lost_profit = sum_or_zero("lost_profit_expected", is_high_risk)
    return {
        "providers_count": providers_count,
        "records_count": count("*"),
        "total_lost_profit": sum_or_zero("lost_profit_expected"),
        "total_cycle_revenue": sum_or_zero("cycle_revenue"),
        "new_subscriptions_count": count_if(event == "NEW"),
        "renewals_count": count_if(event == "RENEWAL"),
        "reactivated_subscriptions_count": count_if(event == "REACTIVATED"),
        "frozen_subscriptions_count": count_if(col("subscription_status") == "FROZEN"),
        "up_for_renewal_count": count_if(event == "UP_FOR_RENEWAL"),
        "expiring_this_month_count": count_if(event == "EXPIRING_THIS_MONTH"),
        "churned_providers_count": churned_count,
        # Churn count per provider. It can exceed 1 over several months, as a provider can churn more than once.
        "overall_churn_rate": safe_divide(churned_count, providers_count),
        "providers_in_grace_period_count": count_if("is_in_grace_period"),
        "high_risk_providers_count": count_if(is_high_risk),
        "high_risk_lost_profit": high_risk_lost_profit,
        "avg_churn_probability": avg("churn_probability"),
        "providers_by_band": count("*"),
        "high_risk_lost_profit_by_cycle": high_risk_lost_profit,
    }


@cache
def measures() -> dict[str, Column]:
    """Return the ``dashboard_measures`` plus the measures used only in ad-hoc queries."""
    churned_providers = count_distinct(
        when(col("churn_label") == "CHURNED", col("provider_id"))
    )
    return dashboard_measures() | {
        "churned_provider_share": safe_divide(
            churned_providers, count_distinct("provider_id")
        )
    }
