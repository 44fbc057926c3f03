"""Sums over date ranges without a range join."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    isnotnull,
    lead,
    posexplode,
    when,
)

from cyclemart.functions.money import exact_sum, zero_if_null
from cyclemart.operators.joins import union_all


class RangeSum(NamedTuple):
    """A sum of ``measure`` from ``start`` (inclusive, or unbounded if None) to ``end`` (exclusive).

    The bounds must name non-null date columns, and ``start`` must not be after ``end``.
    """

    measure: str
    start: str | None
    end: str


def with_range_sums(
    df: DataFrame,
    daily_totals: DataFrame,
    key: str,
    date_col: str,
    identity: Sequence[str] | None = None,
    **sums: RangeSum,
) -> DataFrame:
    """Add the range ``sums`` to ``df``, computed from ``daily_totals``, which has one row per ``key`` and ``date_col``.

    Each row is exploded into one boundary row per bound, which reads the key's running total at that
    date; a range sum is the difference of two running totals. This takes one shuffle and linear work,
    whereas a join would pair every row with every day. ``daily_totals`` is pre-aggregated, so a key's
    window is bounded by the date range. The ``identity`` columns (default: all) uniquely identify a
    row within its key; the other columns are kept only on the first boundary row.
    """
    bounds = list(
        dict.fromkeys(
            bound for spec in sums.values() for bound in (spec.start, spec.end) if bound
        )
    )
    measures = list(dict.fromkeys(spec.measure for spec in sums.values()))
    identity, is_first_bound = identity or df.columns, col("_bound") == 0

    payload_cols = {
        name: when(is_first_bound, col(name))
        for name in df.columns
        if name not in (key, *identity)
    }
    boundary_rows = df.select(
        "*", posexplode(array(*bounds)).alias("_bound", date_col)
    ).withColumns(payload_cols)
    bounds_first_window = Window.partitionBy(key).orderBy(
        date_col, asc_nulls_last("_bound")
    )
    cumulative_window = bounds_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = (
        union_all([boundary_rows, daily_totals.select(key, date_col, *measures)])
        .withColumns(
            {
                measure: zero_if_null(F.sum(measure).over(cumulative_window))
                for measure in measures
            }
        )
        .filter(isnotnull("_bound"))
    )

    def get_total_at(spec: RangeSum, bound: str) -> Column:
        return lead(spec.measure, bounds.index(bound)).over(
            Window.partitionBy(key).orderBy(*identity, "_bound")
        )

    def sum_range(spec: RangeSum) -> Column:
        return (
            exact_sum(get_total_at(spec, spec.end), -get_total_at(spec, spec.start))
            if spec.start
            else get_total_at(spec, spec.end)
        )

    with_sums = running_totals.withColumns(
        {name: sum_range(spec) for name, spec in sums.items()}
    )
    return with_sums.filter(is_first_bound).select(*df.columns, *sums)
