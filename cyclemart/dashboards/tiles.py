"""Overview and risk dashboard tiles, each precomputed for every combination of its filters.

A dashboard looks up the rows matching its current filter values; null in ``month_filter`` or
``state_filter`` means unfiltered. The three time series charts use only the state filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, asc_nulls_first, col, desc_nulls_last, row_number

from cyclemart.dashboards.explore import Pivot, explore, with_display_text
from cyclemart.dashboards.fields import dashboard_measures
from cyclemart.operators.ranking import with_row_number

CYCLE_LENGTHS = (3, 6, 9)

_FILTER_DIMENSIONS = ("month_filter", "state_filter")
_TIME_SERIES_DIMENSIONS = ("state_filter", "period_month")


def all_measures(mart: DataFrame) -> DataFrame:
    """Return all eighteen measures by year, state and cycle length."""
    return explore(
        mart,
        ["period_year", "state", "cycle_length_months"],
        list(dashboard_measures()),
    )


def overview_tiles(mart: DataFrame) -> DataFrame:
    """Return the eight overview KPIs, plus display text for churn rate and lost profit."""
    measures = [
        "new_subscriptions_count",
        "renewals_count",
        "reactivated_subscriptions_count",
        "frozen_subscriptions_count",
        "up_for_renewal_count",
        "expiring_this_month_count",
        "overall_churn_rate",
        "total_lost_profit",
    ]
    tiles = explore(mart, _FILTER_DIMENSIONS, measures)
    return with_display_text(
        tiles,
        churn_rate_text="overall_churn_rate",
        lost_profit_text="total_lost_profit",
    )


def churn_rate_over_time(mart: DataFrame) -> DataFrame:
    """Return the churn rate time series, ordered by month."""
    dimensions = [*_TIME_SERIES_DIMENSIONS, "month_text", "month_name", "period_year"]
    return explore(
        mart,
        dimensions,
        ["providers_count", "churned_providers_count", "overall_churn_rate"],
        sorts=_TIME_SERIES_DIMENSIONS,
    )


def churn_rate_by_cycle(mart: DataFrame) -> DataFrame:
    """Return monthly churn rates pivoted by cycle length, ordered by month."""
    pivoted = explore(
        mart,
        _TIME_SERIES_DIMENSIONS,
        ["overall_churn_rate"],
        pivot=Pivot("cycle_length_months", CYCLE_LENGTHS),
        sorts=_TIME_SERIES_DIMENSIONS,
    )
    return pivoted.toDF(
        *_TIME_SERIES_DIMENSIONS, *[f"churn_rate_{months}m" for months in CYCLE_LENGTHS]
    )


def lost_profit_over_time(mart: DataFrame) -> DataFrame:
    """Return the expected lost profit time series, ordered by month."""
    return explore(
        mart,
        _TIME_SERIES_DIMENSIONS,
        ["total_lost_profit"],
        sorts=_TIME_SERIES_DIMENSIONS,
    )


def risk_tiles(mart: DataFrame) -> DataFrame:
    """Return the two risk dashboard KPIs."""
    return explore(
        mart,
        _FILTER_DIMENSIONS,
        ["providers_in_grace_period_count", "expiring_this_month_count"],
    )


def probability_bands(mart: DataFrame) -> DataFrame:
    """Count rows per risk band and assign a sort position by band name, with unscored rows first."""
    band_counts = explore(
        mart, [*_FILTER_DIMENSIONS, "churn_probability_band"], ["providers_by_band"]
    )
    band_window = Window.partitionBy(*_FILTER_DIMENSIONS).orderBy(
        asc_nulls_first("churn_probability_band")
    )
    return band_counts.withColumn(
        "sort_position", row_number().over(band_window).cast("bigint")
    )


def high_risk_by_cycle(mart: DataFrame) -> DataFrame:
    """Return high-risk provider counts and their expected lost profit, ordered by cycle length."""
    dimensions = [*_FILTER_DIMENSIONS, "cycle_length_months"]
    return explore(
        mart,
        dimensions,
        ["high_risk_providers_count", "high_risk_lost_profit_by_cycle"],
        sorts=dimensions,
    )


def at_risk_providers(mart: DataFrame) -> DataFrame:
    """Rank each month's churned and at-risk providers by descending churn probability."""
    providers = mart.filter(col("churn_label").isin("CHURNED", "AT_RISK")).select(
        "period_month",
        "provider_id",
        "provider_name",
        "state",
        "program_name",
        "cycle_length_months",
        "subscription_status",
        "churn_label",
        "churn_probability",
        "lost_profit_expected",
    )
    order_by = [desc_nulls_last("churn_probability"), asc("provider_id")]
    return with_row_number(providers, ["period_month"], order_by, "sort_position")
