"""Date arithmetic. Timestamps are in UTC and stored as ``timestamp_ntz``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, to_date, trunc

from cyclemart.functions.columns import ColumnOrName


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would interpret it in the system time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so all tasks and retries of a job write the same timestamp."""
    return timestamp_ntz_literal(datetime.now(timezone.utc))


def truncate_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start).cast("bigint")


def within_days(
    date_col: ColumnOrName, days: int, snapshot: ColumnOrName = "snapshot_date"
) -> Column:
    """Return true if ``date_col`` is at most ``days`` days before the snapshot date."""
    return datediff(snapshot, date_col) <= days
