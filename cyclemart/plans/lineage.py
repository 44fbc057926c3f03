"""The model dependency graph, with each model defined as a lazy DataFrame."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cyclemart.marts import (
    activity,
    churn,
    dimensions,
    engagement,
    payment_fact,
    subscriptions,
)
from cyclemart.operators.timeline import Timeline
from cyclemart.periods import Periods
from cyclemart.sources.tables import Sources, folder_sources
from cyclemart.staging import conformance, crm, payments, providers
from cyclemart.vault import stage
from cyclemart.vault.model import SUBSCRIPTION_STATE


class Models:
    """All models from staging to marts, built on ``source``, which looks up source tables by name.

    Models are evaluated lazily, so Spark builds a single plan all the way from the sources.
    DataFrames passed in ``overrides`` replace the models of the same name.
    """

    def __init__(
        self, source: Sources, periods: Periods = Periods(), **overrides: DataFrame
    ) -> None:
        if unknown := [
            name
            for name in overrides
            if not isinstance(getattr(Models, name, None), cached_property)
        ]:
            raise ValueError(f"unknown models: {', '.join(unknown)}")
        self.source = source
        self.periods = periods
        self._stored = overrides
        vars(self).update(overrides)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> Models:
        """Build the models from the source tables in ``data_dir``."""
        return cls(folder_sources(spark, data_dir), Periods.of_session(spark))

    def reading(self, **overrides: DataFrame) -> Models:
        """Return a copy with ``overrides`` merged into the existing model overrides."""
        return Models(self.source, self.periods, **(self._stored | overrides))

    # Payments

    @cached_property
    def typed_payments(self) -> DataFrame:
        return payments.cast_payments(self.source("payments_raw"))

    @cached_property
    def staged_payments(self) -> DataFrame:
        return payments.deduplicate_versions(self.typed_payments)

    @cached_property
    def vault_stage(self) -> DataFrame:
        return stage.with_payment_hashes(
            self.payment_versions(*payments.PAYMENT_COLUMNS).rows
        )

    def payment_versions(self, *columns: str) -> Timeline:
        """Return a timeline of all payment versions with the given ``columns``."""
        return payments.version_timeline(self.typed_payments, columns)

    def current_payments(self, *columns: str) -> DataFrame:
        """Return the date, time and ``columns`` of each payment's latest version."""
        return payment_fact.with_payment_day(
            payments.current_versions(self.typed_payments, ["payment_date", *columns])
        )

    # Providers

    @cached_property
    def staged_providers(self) -> DataFrame:
        return providers.stage_providers(self.source("providers_raw"))

    @cached_property
    def current_providers(self) -> DataFrame:
        return providers.current_providers(self.staged_providers)

    @cached_property
    def provider_ids(self) -> DataFrame:
        return providers.known_provider_ids(self.staged_providers)

    @cached_property
    def crm_records(self) -> DataFrame:
        return crm.clean_crm_providers(self.source("crm_providers"))

    @cached_property
    def staged_crm_providers(self) -> DataFrame:
        return crm.stage_crm_providers(self.source("crm_providers"))

    @cached_property
    def current_crm_providers(self) -> DataFrame:
        return crm.current_crm_providers(self.crm_records)

    @cached_property
    def conformed_providers(self) -> DataFrame:
        return conformance.conform_providers(
            self.current_providers, self.current_crm_providers
        )

    # Subscriptions

    @cached_property
    def programs(self) -> DataFrame:
        return crm.stage_programs(self.source("crm_order_types"))

    @cached_property
    def subscription_versions(self) -> Timeline:
        return crm.subscription_timeline(self.source("crm_providers"), self.programs)

    @cached_property
    def subscription_states(self) -> DataFrame:
        return self.subscription_versions.rows.filter("has_cycle").withColumnRenamed(
            "updated_at", "ldts"
        )

    @cached_property
    def subscription_changes(self) -> Timeline:
        return self.subscription_versions.transform(
            lambda df: df.filter("has_cycle")
        ).changes(SUBSCRIPTION_STATE)

    @cached_property
    def cycles(self) -> DataFrame:
        return subscriptions.cycles(self.subscription_states)

    @cached_property
    def monthly_status(self) -> DataFrame:
        return subscriptions.status_as_of(self.subscription_states, self.periods.closes)

    @cached_property
    def monthly_outcomes(self) -> DataFrame:
        return subscriptions.with_churn_outcome(self.monthly_status)

    @cached_property
    def monthly_scores(self) -> DataFrame:
        return subscriptions.scores_as_of(
            self.source("churn_scores"), self.periods.closes
        )

    # Marts

    @cached_property
    def dim_provider(self) -> DataFrame:
        return dimensions.provider_dimension(
            self.conformed_providers, self.current_providers
        )

    @cached_property
    def subscribers(self) -> DataFrame:
        pharmacy_providers = providers.current_providers(
            self.staged_providers, providers.IDENTITY_COLUMNS
        )
        crm_providers = crm.current_crm_providers(
            self.crm_records, providers.IDENTITY_COLUMNS
        )
        return dimensions.subscribers(
            conformance.conform_providers(pharmacy_providers, crm_providers)
        )

    @cached_property
    def dim_program(self) -> DataFrame:
        return dimensions.program_dimension(self.programs, self.subscription_states)

    @cached_property
    def fact(self) -> DataFrame:
        return payment_fact.build_fact(self.typed_payments, self.provider_ids)

    @cached_property
    def daily_totals(self) -> DataFrame:
        current_payments = self.current_payments(
            "provider_id", "order_id", *payments.AMOUNT_COLUMNS, "is_refund"
        )
        return activity.filter_known_providers(
            activity.daily_totals(current_payments), self.provider_ids
        )

    @cached_property
    def daily_earnings(self) -> DataFrame:
        current_payments = self.current_payments(
            "provider_id", "total_amount", "profit_amount"
        )
        return activity.filter_known_providers(
            activity.daily_earnings(current_payments), self.provider_ids
        )

    @cached_property
    def daily_metrics(self) -> DataFrame:
        return activity.daily_metrics(self.daily_totals, self.dim_provider)

    @cached_property
    def daily_engagement(self) -> DataFrame:
        contacts = engagement.union_contacts(
            self.source("crm_activities"), self.source("call_center_calls")
        ).distinct()
        return engagement.daily_engagement(
            self.daily_totals, engagement.contact_totals(contacts), self.dim_provider
        )

    @cached_property
    def subscription_mart(self) -> DataFrame:
        return churn.subscription_mart(
            monthly_status=subscriptions.status_with_start_event(
                self.subscription_states, self.periods.closes
            ),
            monthly_scores=self.monthly_scores,
            subscribers=self.subscribers,
            programs=self.programs,
            daily=self.daily_earnings,
        )

    @cached_property
    def churn_monthly(self) -> DataFrame:
        return churn.churn_monthly(self.subscription_mart, self.daily_earnings)

    @cached_property
    def risk_snapshot(self) -> DataFrame:
        return churn.risk_snapshot(
            self.subscription_mart, self.daily_earnings, self.periods.last_close
        )
