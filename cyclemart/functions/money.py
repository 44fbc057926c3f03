"""Exact arithmetic on dollar amounts."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    log1p,
    signum,
    try_add,
    try_divide,
    when,
)

from cyclemart.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,9)"


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    return zero_if_null(
        F.sum(value if where is None else when(where, as_column(value)))
    )


def exact_sum(*terms: Column) -> Column:
    """Add amounts row-wise, preserving all nine decimal places; return null on overflow.

    At maximum precision Spark reduces the scale to make room for a carry. Downcasting the
    operands first avoids this; only amounts too large to downcast fall back to lossy addition.
    """
    lossless_sum = reduce(
        operator.add, [term.try_cast(f"decimal({39 - len(terms)},9)") for term in terms]
    )
    return coalesce(lossless_sum, reduce(try_add, terms).try_cast(MONEY_TYPE))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def divide_amount(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an amount by a count to nine decimal places, returning null if the count is 0."""
    return try_divide(amount, count).cast(MONEY_TYPE)


def signed_log(value: ColumnOrName) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)``, a log transform that supports zero and negative values."""
    number = as_column(value).cast("double")
    return signum(number) * log1p(F.abs(number))
