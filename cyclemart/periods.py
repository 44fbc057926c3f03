"""Reporting periods and snapshot dates for reports and features."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

# A provider is labelled as churned if it is churned at any of this many monthly closes after a snapshot.
CHURN_HORIZON_MONTHS = 3

# Spark config keys (YYYY-MM values) that override the default month range of the named queries.
MONTH_SETTINGS = {
    "first_month": "cyclemart.firstMonth",
    "last_month": "cyclemart.lastMonth",
}


def parse_month(text: str) -> date:
    """Parse a YYYY-MM string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Periods:
    """The reporting months, each identified by its first day, and the snapshot dates derived from them.

    A month closes at 00:00 on the first day of the next one. Nothing depends on the system clock,
    so reruns are deterministic.
    """

    first_month: date = date(2024, 1, 1)
    last_month: date = date(2025, 11, 1)
    training_quarters: int = 6

    def __post_init__(self) -> None:
        if self.first_month.day != 1 or self.last_month.day != 1:
            raise ValueError("months are given by their first day")
        if self.last_month < self.first_month:
            raise ValueError("last_month lies before first_month")

    @classmethod
    def of_session(cls, spark: SparkSession) -> Periods:
        """Build the periods from the ``MONTH_SETTINGS`` keys in the session config."""
        overrides = {
            name: spark.conf.get(config_key, None)
            for name, config_key in MONTH_SETTINGS.items()
        }
        return cls(
            **{name: parse_month(value) for name, value in overrides.items() if value}
        )

    @property
    def closes(self) -> list[date]:
        """The close date of every reporting month, in ascending order."""
        close_dates = [month_start(self.first_month, 1)]
        while close_dates[-1] < self.last_close:
            close_dates.append(month_start(close_dates[-1], 1))
        return close_dates

    @property
    def last_close(self) -> date:
        """The close date of the last reporting month."""
        return month_start(self.last_month, 1)

    @property
    def feature_snapshot(self) -> date:
        """The latest close date whose churn outcome is fully observed."""
        return month_start(self.last_close, -CHURN_HORIZON_MONTHS)

    @property
    def training_snapshots(self) -> list[date]:
        """Quarterly close dates through ``feature_snapshot``, in ascending order."""
        return [
            month_start(self.feature_snapshot, -3 * quarters_ago)
            for quarters_ago in reversed(range(self.training_quarters))
        ]
