"""Daily payment aggregates per provider.

Payments are heavily skewed: one provider may account for a third of all rows. These aggregates
remove the skew because their row count per provider is bounded by the date span rather than payment
volume. Joins and windows over provider and date range are built on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    unix_date,
)

from cyclemart.functions.columns import all_not_null, alias_columns
from cyclemart.functions.money import zero_if_null, sum_or_zero
from cyclemart.storage.table import Table

DAILY_MART = Table("fact_provider_daily_metrics")

DAILY_KEY = ("provider_id", "payment_date")

WINDOW_DAYS = (30, 60, 90)


def money_totals() -> dict[str, Column]:
    """Return aggregate expressions for payment revenue, cost and profit. Refund amounts keep their sign."""
    source_columns = {
        "revenue_total": "total_amount",
        "cost_total": "cost_amount",
        "profit_total": "profit_amount",
    }
    return {name: sum_or_zero(column) for name, column in source_columns.items()}


def daily_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments, orders, revenue, cost, profit and refunds by provider and payment date."""
    metrics = alias_columns(
        payments_count=count("*"),
        orders_count=count_distinct("order_id"),
        **money_totals(),
        refund_count=count_if("is_refund"),
        refund_amount=sum_or_zero("total_amount", col("is_refund")),
    )
    return payments.filter(all_not_null(*DAILY_KEY)).groupBy(*DAILY_KEY).agg(*metrics)


def daily_earnings(payments: DataFrame) -> DataFrame:
    """Compute the subset of ``daily_totals`` that most marts need: payment count, revenue and profit."""
    sums = alias_columns(
        revenue_total=sum_or_zero("total_amount"),
        profit_total=sum_or_zero("profit_amount"),
    )
    return (
        payments.filter(all_not_null(*DAILY_KEY))
        .groupBy(*DAILY_KEY)
        .agg(count("*").alias("payments_count"), *sums)
    )


def order_activity(payments: DataFrame) -> DataFrame:
    """Aggregate payments by provider, day and ``order_last_paid``, the order's previous payment date.

    A row is an order's first in a date range exactly when its previous payment date is null or before
    the range. This reduces the distinct order count of any range to a sum; see ``count_orders_since``.
    """
    totals = {"payments_count": count("*"), **money_totals()}
    daily_orders = (
        payments.filter(all_not_null(*DAILY_KEY))
        .groupBy(*DAILY_KEY, "order_id")
        .agg(*alias_columns(**totals))
    )
    previous_date = lag("payment_date").over(
        Window.partitionBy("provider_id", "order_id").orderBy("payment_date")
    )
    return (
        daily_orders.withColumn("order_last_paid", previous_date)
        .groupBy(*DAILY_KEY, "order_last_paid")
        .agg(
            *alias_columns(
                orders_count=count("order_id"), **{name: F.sum(name) for name in totals}
            )
        )
    )


def count_orders_since(start_column: str) -> Column:
    """Count distinct orders over ``order_activity`` rows already filtered to a range beginning at ``start_column``."""
    return sum_or_zero(
        "orders_count",
        isnull("order_last_paid") | (col("order_last_paid") < col(start_column)),
    )


def filter_known_providers(totals: DataFrame, provider_ids: DataFrame) -> DataFrame:
    """Keep the totals that the fact table attributes to a provider. Filtering after aggregation avoids join skew."""
    # Avoid a semi join: Spark may push it below the aggregation and then still fail to broadcast it.
    return totals.join(provider_ids, "provider_id")


def daily_metrics(daily: DataFrame, dim_provider: DataFrame) -> DataFrame:
    """Build the daily mart by enriching ``daily_totals`` with the provider's state."""
    with_state = daily.join(
        dim_provider.select("provider_id", "state"), "provider_id", "left"
    )
    return with_state.select(*DAILY_KEY, "state", *daily.drop(*DAILY_KEY).columns)


def trailing_windows(daily: DataFrame) -> DataFrame:
    """Compute each provider's rolling totals over the previous 30, 60 and 90 calendar days, excluding the current day."""
    provider_window = Window.partitionBy("provider_id").orderBy("day_number")
    rolling_totals = {
        f"{measure}_{days}d_{suffix}": zero_if_null(
            F.sum(f"{measure}_{suffix}").over(provider_window.rangeBetween(-days, -1))
        )
        for measure, suffix in (
            ("payments", "count"),
            ("revenue", "total"),
            ("profit", "total"),
        )
        for days in WINDOW_DAYS
    }
    return daily.withColumn("day_number", unix_date("payment_date")).select(
        *DAILY_KEY, *alias_columns(**rolling_totals)
    )
