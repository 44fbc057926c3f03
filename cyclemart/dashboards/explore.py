"""Ad-hoc queries over the subscription mart with dimensions, measures, filters, pivoting and sorting."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    desc,
    explode,
    lit,
    when,
)

from cyclemart.dashboards import fields


@dataclass(frozen=True)
class Between:
    """An inclusive range filter. A bound of None leaves that side unbounded."""

    low: Any = None
    high: Any = None


@dataclass(frozen=True)
class Pivot:
    """Pivot a dimension's ``values`` into ``<measure>_<value>`` columns, null where a value has no rows."""

    dimension: str
    values: Sequence[Any]


def explore(
    mart_df: DataFrame,
    dimensions: Sequence[str] = (),
    measures: Sequence[str] = (),
    *,
    filters: Mapping[str, Any] | None = None,
    pivot: Pivot | None = None,
    sorts: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures``, returning one row per combination of ``dimensions``.

    ``filters`` maps a field to a value, None, a list of those, or a ``Between``. Dimension filters
    apply before aggregation and measure filters after it. ``sorts`` lists result columns,
    with a leading ``-`` for descending order.

    ``month_filter`` and ``state_filter`` are also available as dimensions. They return results for
    every value of that dashboard filter at once, with null representing the unfiltered view.
    """
    filters = filters or {}
    group_cols = [*dimensions, *([pivot.dimension] if pivot else [])]
    _validate_names(
        "dimension", group_cols, [*fields.dimensions(), *fields.DASHBOARD_FILTERS]
    )
    _validate_names("measure", measures, fields.measures())
    _validate_names("filter", filters, [*fields.dimensions(), *fields.measures()])
    if not measures and (pivot or not dimensions):
        raise ValueError("choose at least one measure, or dimensions without a pivot")
    if len({*group_cols, *measures}) < len(group_cols) + len(measures):
        raise ValueError("a field is chosen twice")

    measure_filters = {
        name: filter_value
        for name, filter_value in filters.items()
        if name in fields.measures()
    }
    filtered_df = _filter_mart(
        mart_df,
        group_cols,
        {name: filters[name] for name in filters if name not in measure_filters},
    )
    result_df = _aggregate_measures(filtered_df, group_cols, measures, measure_filters)
    if pivot:
        result_df = _pivot_measures(result_df, dimensions, measures, pivot)

    _validate_names(
        "sort column", [name.removeprefix("-") for name in sorts], result_df.columns
    )
    return result_df.orderBy(*map(_parse_sort_order, sorts)) if sorts else result_df


def with_display_text(df: DataFrame, **shown: str) -> DataFrame:
    """Add one column per keyword argument, formatting the given field as a percentage or in dollars."""
    _validate_names("formatted field", shown.values(), fields.FORMATS)
    return df.withColumns(
        {name: fields.FORMATS[field](field) for name, field in shown.items()}
    )


def _validate_names(
    kind: str, names: Iterable[str], valid_names: Collection[str]
) -> None:
    if unknown := [name for name in names if name not in valid_names]:
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; choose from {', '.join(valid_names)}"
        )


def _filter_mart(
    mart_df: DataFrame, group_cols: Sequence[str], filters: Mapping[str, Any]
) -> DataFrame:
    """Apply ``filters`` and add the ``group_cols`` dimensions, exploding to one row per matching dashboard filter value."""
    for name, filter_value in filters.items():
        mart_df = mart_df.filter(
            _build_filter_condition(fields.dimensions()[name], filter_value)
        )
    for name in group_cols:
        if name in fields.DASHBOARD_FILTERS:
            matching_values = array_distinct(
                array(lit(None), fields.DASHBOARD_FILTERS[name])
            )
            mart_df = mart_df.withColumn(name, explode(matching_values))
        elif name not in mart_df.columns:
            mart_df = mart_df.withColumn(name, fields.dimensions()[name])
    return mart_df


def _aggregate_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    filters: Mapping[str, Any],
) -> DataFrame:
    if not measures and not filters:
        return df.select(*group_cols).distinct()
    result_df = df.groupBy(*group_cols).agg(
        *[fields.measures()[name].alias(name) for name in sorted({*measures, *filters})]
    )
    for name, filter_value in filters.items():
        result_df = result_df.filter(_build_filter_condition(col(name), filter_value))
    return result_df.select(*group_cols, *measures)


def _build_filter_condition(field: Column, filter_value: Any) -> Column:
    if isinstance(filter_value, Between):
        meets_lower_bound = (
            field.isNotNull() if filter_value.low is None else field >= filter_value.low
        )
        return (
            meets_lower_bound
            if filter_value.high is None
            else meets_lower_bound & (field <= filter_value.high)
        )
    values = (
        list(filter_value)
        if isinstance(filter_value, (list, tuple, set))
        else [filter_value]
    )
    is_in_values = field.isin([value for value in values if value is not None])
    return is_in_values | field.isNull() if None in values else is_in_values


def _pivot_measures(
    df: DataFrame, dimensions: Sequence[str], measures: Sequence[str], pivot: Pivot
) -> DataFrame:
    pivot_aggs = [
        F.max(when(col(pivot.dimension).eqNullSafe(value), col(measure))).alias(
            f"{measure}_{value}"
        )
        for measure in measures
        for value in pivot.values
    ]
    return df.groupBy(*dimensions).agg(*pivot_aggs)


def _parse_sort_order(sort: str) -> Column:
    return desc(f"`{sort[1:]}`") if sort.startswith("-") else asc(f"`{sort}`")
