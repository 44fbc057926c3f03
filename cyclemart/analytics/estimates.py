"""Approximate aggregates using mergeable sketches, which shuffle a few kilobytes per group instead of raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    posexplode,
    when,
)

from cyclemart.functions.columns import all_not_null, alias_columns
from cyclemart.functions.dates import truncate_to_month
from cyclemart.operators.joins import lookup_join
from cyclemart.storage.scratch import materialize

# Log2 of the HyperLogLog bucket count; gives a standard error of about 0.8%.
_LOG_BUCKETS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_counts(payments_df: DataFrame) -> DataFrame:
    """Count payments and estimate distinct providers and orders per month, per year and overall (``all``).

    Payments are scanned once. Longer periods are computed by merging the monthly sketches.
    """
    sketch_aggs = alias_columns(
        payments=count("*"),
        providers=hll_sketch_agg("provider_id", _LOG_BUCKETS),
        orders=hll_sketch_agg("order_id", _LOG_BUCKETS),
    )
    estimate_aggs = alias_columns(
        payments_count=F.sum("payments"),
        providers_estimate=hll_sketch_estimate(hll_union_agg("providers")),
        orders_estimate=hll_sketch_estimate(hll_union_agg("orders")),
    )
    monthly_df = (
        payments_df.filter(isnotnull("payment_date"))
        .groupBy(truncate_to_month("payment_date").alias("month"))
        .agg(*sketch_aggs)
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*estimate_aggs)
    )


def estimate_payment_quantiles(payments_df: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of non-refund payment amounts per month and payer type.

    Each quantile is an observed amount. The sketch stores doubles, so several amounts may cast to
    the value it returns; such ties are broken by exact rank.
    """
    group_cols = ["payment_month", "payer_type"]
    amounts_df = payments_df.filter(
        all_not_null("payment_date", "total_amount")
    ).filter("is_refund IS NOT TRUE")
    amounts_df = materialize(
        amounts_df.select(
            truncate_to_month("payment_date").alias("payment_month"),
            "payer_type",
            "total_amount",
        )
    )
    amount_double = col("total_amount").cast("double")
    probabilities = list(QUANTILES.values())
    sketch_aggs = alias_columns(
        payments_count=count("*"),
        picks=approx_percentile(amount_double, probabilities, _QUANTILE_ACCURACY),
    )
    with_quantiles_df = lookup_join(
        amounts_df,
        materialize(amounts_df.groupBy(*group_cols).agg(*sketch_aggs)),
        *group_cols,
        null_safe=True,
    )

    # Amounts below the approximate quantile are counted in a single row with a null amount, which sorts first.
    candidates_df = (
        with_quantiles_df.select("*", posexplode("picks").alias("place", "pick"))
        .filter(amount_double <= col("pick"))
        .withColumn("amount", when(amount_double == col("pick"), col("total_amount")))
        .groupBy(*group_cols, "payments_count", "place", "amount")
        .count()
        .withColumn(
            "rank",
            F.sum("count").over(
                Window.partitionBy(*group_cols, "place").orderBy("amount")
            ),
        )
    )

    def build_quantile_agg(index: int) -> Column:
        amount = when(col("place") == index, col("amount"))
        reaches_target_rank = col("rank") >= probabilities[index] * col(
            "payments_count"
        )
        return coalesce(F.min(when(reaches_target_rank, amount)), F.max(amount))

    quantile_aggs = [
        build_quantile_agg(index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    return candidates_df.groupBy(*group_cols, "payments_count").agg(*quantile_aggs)
