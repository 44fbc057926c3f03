"""Dashboard tile queries over a directory of source tables.

Each query builds the mart from source. To serve a dashboard, pass the stored mart to ``tiles`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclemart.dashboards import tiles
from cyclemart.dashboards.explore import Between, Pivot, explore
from cyclemart.plans.lineage import Models

# Default query for explore_ad_hoc: profit at risk among providers that have not churned.
SAMPLE_EXPLORE_QUERY = {
    "dimensions": ["period_year", "state"],
    "measures": ["providers_count", "avg_churn_probability", "total_lost_profit"],
    "filters": {
        "churn_label": ["ACTIVE", "AT_RISK"],
        "providers_count": Between(low=1),
    },
    "pivot": Pivot("cycle_length_months", tiles.CYCLE_LENGTHS),
    "sorts": ["-period_year", "state"],
}


def _build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.over(spark, data_dir).subscription_mart


def kpi_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eighteen dashboard measures by year, state and cycle length."""
    return tiles.all_measures(_build_mart(spark, data_dir))


def kpi_overview_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight overview KPIs for every combination of the month and state filters."""
    return tiles.overview_tiles(_build_mart(spark, data_dir))


def kpi_churn_rate_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly churn rate, overall and by state."""
    return tiles.churn_rate_over_time(_build_mart(spark, data_dir))


def kpi_churn_rate_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly churn rates pivoted by cycle length (3, 6 and 9 months)."""
    return tiles.churn_rate_by_cycle(_build_mart(spark, data_dir))


def kpi_lost_profit_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected lost profit per month, overall and by state."""
    return tiles.lost_profit_over_time(_build_mart(spark, data_dir))


def kpi_risk_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two risk dashboard KPIs for every combination of the month and state filters."""
    return tiles.risk_tiles(_build_mart(spark, data_dir))


def kpi_probability_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers per risk band for every combination of the month and state filters."""
    return tiles.probability_bands(_build_mart(spark, data_dir))


def kpi_high_risk_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected lost profit from high-risk providers by cycle length, for every filter combination."""
    return tiles.high_risk_by_cycle(_build_mart(spark, data_dir))


def kpi_at_risk_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's churned and at-risk providers by descending churn probability, for the retention team."""
    return tiles.at_risk_providers(_build_mart(spark, data_dir))


def explore_ad_hoc(spark: SparkSession, data_dir: str, **question: object) -> DataFrame:
    """Run ``explore`` with the keyword arguments in ``question``, defaulting to ``SAMPLE_EXPLORE_QUERY``."""
    return explore(_build_mart(spark, data_dir), **(question or SAMPLE_EXPLORE_QUERY))
