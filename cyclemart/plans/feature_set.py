"""Builds the feature groups from their upstream models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cyclemart.features import cycles, engagement, payments, training_table
from cyclemart.functions.dates import within_days
from cyclemart.marts import payment_fact, subscriptions
from cyclemart.marts.activity import WINDOW_DAYS
from cyclemart.plans.lineage import Models
from cyclemart.staging.engagement import clean_activities, clean_calls
from cyclemart.storage.concurrency import run_concurrently
from cyclemart.storage.scratch import materialize


class FeatureSet:
    """Features computed from ``models`` as of each date in ``snapshots`` (default: the feature snapshot)."""

    def __init__(self, models: Models, snapshots: Sequence[date] | None = None) -> None:
        self.models = models
        self.snapshots = snapshots or [models.periods.feature_snapshot]

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> FeatureSet:
        """Build a feature set as of the feature snapshot from the source tables in ``data_dir``."""
        return cls(Models.over(spark, data_dir))

    def known_payments(self, columns: Sequence[str] = payments.INPUTS) -> DataFrame:
        """Return the payments as of each snapshot."""
        return payment_fact.payments_as_of(
            self.models.typed_payments, self.snapshots, columns
        )

    def status(self) -> DataFrame:
        """Return each CRM provider's current cycle and status as of each snapshot."""
        return subscriptions.status_as_of(
            self.models.subscription_states, self.snapshots
        )

    def status_with_history(self) -> DataFrame:
        """Return ``status`` enriched with the provider's cycle history."""
        snapshot_cycles = subscriptions.cycles_as_of(
            self.models.subscription_states, self.snapshots
        )
        return cycles.current_cycles_with_history(snapshot_cycles)

    def crm(self) -> DataFrame:
        """Return the CRM activity features."""
        return engagement.crm_features(
            clean_activities(self.models.source("crm_activities")), self.snapshots
        )

    def calls(self) -> DataFrame:
        """Return the call center features."""
        return engagement.call_features(
            clean_calls(self.models.source("call_center_calls")), self.snapshots
        )

    def key_features(self, *extra_columns: str) -> DataFrame:
        """Return the key features for non-churned providers without computing the full table.

        ``extra_columns`` may include the label and other features from the same groups as the key features.
        """
        labelled = training_table.labelled_cases(
            self.models.monthly_outcomes, self.models.subscribers, self.snapshots
        )
        recent_payments = self.known_payments().filter(
            within_days("payment_date", max(WINDOW_DAYS))
        )
        window_features = payments.recent_window_features(recent_payments)
        cycle_features = cycles.with_current_cycle_features(labelled)
        features = training_table.with_feature_groups(
            cycle_features, self.crm(), self.calls(), window_features
        )
        return features.select(
            *payments.KEY, *training_table.KEY_FEATURES, *extra_columns
        )

    def wide_table(self, *extra_columns: str) -> DataFrame:
        """Return all features for every conformed provider with a cycle, including churned providers.

        ``extra_columns`` may include columns of ``status``. The three inputs shared by the feature
        groups are materialized first.
        """
        payments_df = self.known_payments().drop("payment_datetime")
        identity_cols = ("crm_provider_id", *training_table.COLUMN_GROUPS["identity"])
        payments_df, current_cycles, subscribers = run_concurrently(
            payments_df.sparkSession,
            partial(materialize, payments_df),
            lambda: materialize(self.status_with_history()),
            lambda: materialize(self.models.subscribers.select(*identity_cols)),
        )
        cycle_features = cycles.with_previous_cycle_profit(
            cycles.with_current_cycle_features(current_cycles), subscribers, payments_df
        )
        features = training_table.with_feature_groups(
            cycle_features.join(subscribers, "crm_provider_id"),
            self.crm(),
            self.calls(),
            payments.history_features(payments_df),
            payments.cycle_features(
                payments_df, current_cycles.join(subscribers, "crm_provider_id")
            ),
            payments.order_gap_features(payments_df),
        )
        return features.select(*training_table.COLUMNS, *extra_columns)
