"""Skew-aware operators over the time-ordered versions of a key.

Non-skewed keys use a plain window: one shuffle and one sort, which every later step reuses. That
would put all versions of a hot key in one task, so hot keys are partitioned into one-second buckets
instead. Only each bucket's boundary rows move on to hourly buckets, and only their boundary rows to a
per-key window. Window sizes are therefore bounded by time resolution and range, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    equal_null,
    hour,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    minute,
    pmod,
    second,
    struct,
    to_date,
    unix_date,
    when,
)

from cyclemart.functions.columns import all_of, all_not_null, alias_columns
from cyclemart.functions.dates import timestamp_ntz_literal
from cyclemart.operators.joins import join_null_safe, salt_bucket_count, union_all
from cyclemart.operators.ranking import first_per_key
from cyclemart.operators.skew import find_hot_keys, isin_null_safe

# Sentinel valid_to for current versions.
OPEN_END = datetime(9999, 12, 31)


def _epoch_hours(time_col: str) -> Column:
    return unix_date(to_date(time_col)) * 24 + hour(time_col)


def _epoch_seconds(time_col: str) -> Column:
    return (
        _epoch_hours(time_col).cast("bigint") * 3600
        + minute(time_col) * 60
        + second(time_col)
    )


def differs_from_previous(tracked_cols: Sequence[str]) -> Column:
    """Flag each key's first row and rows where any of ``tracked_cols`` changed. Requires ``Timeline.with_previous``."""
    return isnull("previous") | ~all_of(
        equal_null(name, f"previous.{name}") for name in tracked_cols
    )


def _with_hot_key_aggregates(
    hot_df: DataFrame, key: str, aggregates: dict[str, Column]
) -> DataFrame:
    # Safe to broadcast: there are fewer hot keys than shuffle partitions.
    return (
        join_null_safe(
            hot_df,
            broadcast(hot_df.groupBy(key).agg(*alias_columns(**aggregates))),
            [key],
        )
        if aggregates
        else hot_df
    )


@dataclass(frozen=True)
class Timeline:
    """Version history with one row per ``key`` and ``time``. Any hot-key rows are kept in a separate DataFrame."""

    key: str
    time: str
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        time_col: str,
        dedup_order: Sequence[Column] = (),
        hot_keys: Sequence[Any] | None = None,
        **aggregates: Column,
    ) -> Timeline:
        """Build a timeline from ``df``, detecting hot keys unless ``hot_keys`` is provided.

        With ``dedup_order``, rows are deduplicated on key and time, keeping the first in that order,
        and null timestamps are dropped. Without it, the input must have no duplicates or null timestamps.
        ``aggregates`` are added as in ``with_totals``, but are computed before any rows are dropped.
        """
        hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
        ordinary_df, hot_df = df, None
        if hot_keys:
            is_hot = isin_null_safe(key, hot_keys)
            ordinary_df = df.filter(~is_hot)
            hot_df = df.filter(is_hot)
        if not dedup_order:
            return cls(key, time_col, ordinary_df, hot_df).with_totals(**aggregates)

        dedup_window = Window.partitionBy(key).orderBy(time_col, *dedup_order)
        key_window = dedup_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {
            name: aggregate.over(key_window) for name, aggregate in aggregates.items()
        }
        # Null timestamps sort first, so they match their null lag and are dropped with the duplicates.
        window_cols["_lost"] = equal_null(time_col, lag(time_col).over(dedup_window))
        ordinary_df = (
            ordinary_df.withColumns(window_cols).filter("NOT _lost").drop("_lost")
        )
        if hot_df is not None:
            hot_df = first_per_key(
                _with_hot_key_aggregates(hot_df, key, aggregates).filter(
                    isnotnull(time_col)
                ),
                [key, time_col],
                dedup_order,
            )
        return cls(key, time_col, ordinary_df, hot_df)

    @property
    def rows(self) -> DataFrame:
        """All rows as a single DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a row-wise ``func``, such as a filter or projection. It must not modify the key or time columns."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def with_previous(
        self, lag_cols: Sequence[str], within: Sequence[str] = ()
    ) -> Timeline:
        """Add a ``previous`` struct with the preceding row's ``lag_cols``, or null for the first row.

        ``within`` lists columns to partition by in addition to the key.
        """
        return self._with_neighbour("previous", lag(struct(*lag_cols)), within)

    def with_totals(self, **aggregates: Column) -> Timeline:
        """Add per-key ``aggregates`` to every row."""
        key_window = Window.partitionBy(self.key)
        ordinary_df = self.ordinary.withColumns(
            {name: aggregate.over(key_window) for name, aggregate in aggregates.items()}
        )
        hot_df = (
            None
            if self.hot is None
            else _with_hot_key_aggregates(self.hot, self.key, aggregates)
        )
        return replace(self, ordinary=ordinary_df, hot=hot_df)

    def changes(self, tracked_cols: Sequence[str]) -> Timeline:
        """Keep each key's first row and rows where any of ``tracked_cols`` differs from the previous row."""
        is_change = differs_from_previous(tracked_cols)
        return self.with_previous(tracked_cols).transform(
            lambda df: df.filter(is_change).drop("previous")
        )

    def intervals(self) -> DataFrame:
        """Return SCD Type 2 rows, each valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

        Each key's latest row is flagged ``is_current`` and is valid until ``OPEN_END``.
        """
        with_valid_to = self._with_neighbour("valid_to", lead(self.time)).rows
        validity_cols = {
            "valid_to": coalesce("valid_to", timestamp_ntz_literal(OPEN_END)),
            "is_current": isnull("valid_to"),
        }
        return with_valid_to.withColumnRenamed(self.time, "valid_from").withColumns(
            validity_cols
        )

    def _with_neighbour(
        self, output_col: str, offset_expr: Column, within: Sequence[str] = ()
    ) -> Timeline:
        """Add ``offset_expr`` as ``output_col``. It must be a one-row ``lag`` or ``lead`` of a non-null value."""
        partition_cols = [self.key, *within]
        ordinary_df = self.ordinary.withColumn(
            output_col,
            offset_expr.over(Window.partitionBy(*partition_cols).orderBy(self.time)),
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary_df)

        bucket_window = Window.partitionBy(
            *partition_cols, "_is_edge", "_slice"
        ).orderBy(self.time)
        neighbour_value = coalesce(output_col, offset_expr.over(bucket_window))
        is_first_or_last = (
            lag(self.time).over(bucket_window).isNull()
            | lead(self.time).over(bucket_window).isNull()
        )
        is_boundary = col("_is_edge") & is_first_or_last
        hot_df = self.hot.withColumns(
            {
                output_col: lit(None),
                "_is_edge": lit(True),
                "_slice": _epoch_seconds(self.time),
            }
        )
        # Promote each bucket's first and last row to a coarser bucket to resolve their missing neighbours.
        for coarser_bucket in (_epoch_hours(self.time), lit(0)):
            new_bucket = when(is_boundary, coarser_bucket).otherwise(col("_slice"))
            hot_df = hot_df.withColumns(
                {
                    output_col: neighbour_value,
                    "_is_edge": is_boundary,
                    "_slice": new_bucket,
                }
            )
        return replace(
            self,
            ordinary=ordinary_df,
            hot=hot_df.withColumn(output_col, neighbour_value).drop(
                "_is_edge", "_slice"
            ),
        )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time_col: str,
    state_time_col: str,
    hot_keys: Sequence[Any],
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time. Unmatched events get nulls.

    Uses a union and sort instead of a range join, so the work is linear in both inputs.
    ``hot_keys`` are bucketed by hour, and each bucket is seeded with the state in effect at its start.
    All events in an hour may share one timestamp, so they are also salted, with the hour's states
    replicated to every salt. Events may have duplicates, null keys or null timestamps; states must not.
    """
    is_hot = isin_null_safe(key, hot_keys)
    time_bucket = when(is_hot, _epoch_hours("_time")).otherwise(0)
    can_match = all_not_null(key, "_time")
    event_rows = events.withColumn("_time", col(event_time_col))
    event_rows = event_rows.withColumn(
        "_lane", when(can_match, time_bucket).otherwise(F.hash(*events.columns))
    )
    state_struct = struct(*[name for name in states.columns if name != key])
    state_rows = states.select(
        key, *alias_columns(_time=col(state_time_col), _state=state_struct)
    ).withColumn("_lane", time_bucket)
    salt = pmod(F.hash(*events.columns), lit(salt_bucket_count(events)))
    event_rows = event_rows.withColumn(
        "_salt", when(is_hot, salt) if hot_keys else lit(None).cast("int")
    )

    if hot_keys:
        used_salts = (
            event_rows.filter(is_hot & can_match)
            .select(key, "_lane", "_salt")
            .distinct()
        )
        prior_buckets_window = (
            Window.partitionBy(key)
            .orderBy("_lane")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        initial_states = (
            union_all([used_salts, state_rows.filter(is_hot)])
            .groupBy(key, "_lane")
            .agg(max_by("_state", "_time").alias("_closing"))
            .select(
                key,
                "_lane",
                last("_closing", ignorenulls=True)
                .over(prior_buckets_window)
                .alias("_state"),
            )
            .filter(isnotnull("_state"))
        )
        hot_states = union_all(
            [
                state_rows.filter(is_hot),
                initial_states.withColumn("_time", col("_state")[state_time_col]),
            ]
        )
        state_rows = union_all(
            [state_rows.filter(~is_hot), hot_states.join(used_salts, [key, "_lane"])]
        )

    combined = union_all([event_rows, state_rows])
    states_first_window = Window.partitionBy(key, "_lane", "_salt").orderBy(
        asc_nulls_first("_time"), isnull("_state")
    )
    running_window = states_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = combined.withColumn(
        "_found", last("_state", ignorenulls=True).over(running_window)
    )
    return forward_filled.filter(isnull("_state")).select(*events.columns, "_found.*")
