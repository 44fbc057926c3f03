"""Revenue by calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    when,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.functions.dates import truncate_to_month
from cyclemart.functions.money import exact_sum, sum_or_zero
from cyclemart.operators.timeline import Timeline
from cyclemart.periods import Periods


def monthly_summary(stored_fact: DataFrame) -> DataFrame:
    """Aggregate counts and revenue by ``payment_month``. Undated payments are grouped under a null month."""
    agg_exprs = alias_columns(
        payments_count=count("*"),
        providers_count=count_distinct("provider_id"),
        days_count=count_distinct("payment_date"),
        revenue_total=sum_or_zero("total_amount"),
    )
    return stored_fact.groupBy("payment_month").agg(*agg_exprs)


def restatements(versions: Timeline) -> DataFrame:
    """Compare each month's payment count and revenue at month close with their current values."""
    month = col("period_month")
    is_current = col("is_current")
    is_valid_at_close = (truncate_to_month("valid_from") <= month) & (
        is_current | (truncate_to_month("valid_to") > month)
    )
    agg_exprs = alias_columns(
        payments_at_close=count_if(is_valid_at_close),
        payments_now=count_if(is_current),
        revenue_at_close=sum_or_zero("total_amount", is_valid_at_close),
        revenue_now=sum_or_zero("total_amount", is_current),
    )
    return (
        versions.intervals()
        .filter(isnotnull("payment_date"))
        .withColumn("period_month", truncate_to_month("payment_date"))
        .groupBy("period_month")
        .agg(*agg_exprs)
        .withColumn(
            "restated_amount", exact_sum(col("revenue_now"), -col("revenue_at_close"))
        )
    )


def build_revenue_bridge(daily_revenue: DataFrame, periods: Periods) -> DataFrame:
    """Break down each reporting month's revenue change by classifying provider-level movements.

    Revenue is new in a provider's first month with payments and returning after a gap. A change
    between consecutive months is expansion or contraction, and revenue is lost if the next month
    has no payments. Opening revenue plus these five movements equals closing revenue.
    """
    month = col("month")
    revenue = col("revenue")
    prev_revenue = col("revenue_before")
    monthly_revenue = daily_revenue.groupBy(
        "provider_id", truncate_to_month("payment_date").alias("month")
    ).agg(F.sum("revenue_total").alias("revenue"))
    provider_window = Window.partitionBy("provider_id").orderBy("month")
    prev_active_month = lag("month").over(provider_window)
    month_over_month = monthly_revenue.withColumns(
        {
            "is_first": prev_active_month.isNull(),
            "revenue_before": when(
                prev_active_month == add_months(month, -1),
                lag(revenue).over(provider_window),
            ),
            "continues": lead("month")
            .over(provider_window)
            .eqNullSafe(add_months(month, 1)),
        }
    )
    # Each provider-month counts as closing revenue for its own month and opening revenue for the next.
    exploded = month_over_month.withColumn(
        "period_month", explode(array(month, add_months(month, 1)))
    )
    is_closing = col("period_month") == month
    revenue_delta = exact_sum(revenue, -prev_revenue)
    movements = alias_columns(
        opening_revenue=sum_or_zero(revenue, ~is_closing),
        new_revenue=sum_or_zero(revenue, is_closing & col("is_first")),
        returning_revenue=sum_or_zero(
            revenue, is_closing & ~col("is_first") & prev_revenue.isNull()
        ),
        expansion_revenue=sum_or_zero(
            revenue_delta, is_closing & (revenue > prev_revenue)
        ),
        contraction_revenue=sum_or_zero(
            revenue_delta, is_closing & (revenue < prev_revenue)
        ),
        lost_revenue=sum_or_zero(-revenue, ~is_closing & ~col("continues")),
        closing_revenue=sum_or_zero(revenue, is_closing),
    )
    in_reporting_period = exploded.filter(
        col("period_month").between(periods.first_month, periods.last_month)
    )
    return in_reporting_period.groupBy("period_month").agg(*movements)
