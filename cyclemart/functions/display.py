"""Risk bands and number formatting for the dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, when

from cyclemart.functions.columns import ColumnOrName, as_column

HIGH_RISK_BAND = ">60%"


def risk_band(probability: ColumnOrName) -> Column:
    """Bucket a churn probability into a risk band, preserving nulls. Exactly 60% is not high risk."""
    probability = as_column(probability)
    return (
        when(probability < 0.15, "<15%")
        .when(probability < 0.35, "15–35%")
        .when(probability <= 0.60, "35–60%")
        .when(probability > 0.60, HIGH_RISK_BAND)
    )


def _round_decimal(value: Column, scale: int) -> Column:
    # Cast to decimal first so that floating-point summation order does not affect how ties are rounded.
    return F.round(value.cast("decimal(38,6)"), scale)


def as_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as a percentage, e.g. ``7.5%``."""
    return concat(_round_decimal(100 * as_column(fraction), 1).cast("string"), lit("%"))


def as_dollars(amount: ColumnOrName) -> Column:
    """Format an amount as dollars, e.g. ``$1,234.50`` or ``-$3.00``."""
    rounded = _round_decimal(as_column(amount), 2)
    return concat(
        when(rounded < 0, "-$").otherwise("$"), format_number(F.abs(rounded), 2)
    )
