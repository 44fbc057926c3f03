"""Helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    isnotnull,
    lit,
    stack,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, map(as_column, conditions))


def all_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(operator.and_, map(as_column, conditions))


def all_not_null(*names: str) -> Column:
    """Return true if none of the named columns is null."""
    return all_of(map(isnotnull, names))


def ascending_nulls_last(names: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in names]


def pushdown_barrier(value: ColumnOrName) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, which would re-evaluate the expression."""
    return explode(array(value))


def stack_columns(
    columns_by_label: Mapping[str, Sequence[ColumnOrName]], *names: str
) -> Column:
    """Unpivot ``columns_by_label`` into one row per entry, with its label and values aliased as ``names``."""
    values = [
        value for label, row in columns_by_label.items() for value in (lit(label), *row)
    ]
    return stack(lit(len(columns_by_label)), *values).alias(*names)
