"""Stage CRM provider extracts and programs.

The CRM sends a full provider record after every change, so a provider's rows form its change history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, coalesce, col, desc, lit, upper, when

from cyclemart.functions.columns import (
    all_not_null,
    ascending_nulls_last,
    alias_columns,
)
from cyclemart.functions.money import zero_if_null
from cyclemart.functions.text import trimmed
from cyclemart.operators.joins import lookup_join
from cyclemart.operators.ranking import first_per_key
from cyclemart.operators.skew import find_hot_keys
from cyclemart.operators.timeline import Timeline
from cyclemart.staging.providers import COMMON_PROFILE_COLUMNS, profile_cleaning

VERSION_KEY = ("crm_provider_id", "updated_at")
PROGRAM_TERMS = ("cycle_length_months", "grace_period_days")

_SUBSCRIPTION_COLUMNS = (
    "program_id",
    "cycle_start_date",
    "cycle_end_date",
    "subscription_status",
    "is_frozen",
    "frozen_from_date",
    "frozen_to_date",
)

# Deduplication keeps the first row per version, sorted ascending by these columns. Subscription columns
# come first so that subscription history can be resolved without reading or hashing the profile.
_RECORD_COLUMNS = (*_SUBSCRIPTION_COLUMNS, *COMMON_PROFILE_COLUMNS, "created_at")


def clean_crm_providers(raw_df: DataFrame) -> DataFrame:
    """Clean all rows, pseudonymize contact details and normalize the status PAUSED to its synonym FROZEN."""
    status = upper(trimmed("current_subscription_status"))
    subscription_exprs = {
        "program_id": col("current_order_id"),
        "cycle_start_date": col("current_cycle_start_date"),
        "cycle_end_date": col("current_cycle_end_date"),
        "subscription_status": when(status == "PAUSED", "FROZEN").otherwise(status),
    }
    return raw_df.withColumns(subscription_exprs | profile_cleaning()).select(
        *VERSION_KEY, *_RECORD_COLUMNS
    )


def dedup_order() -> list[Column]:
    """Return the sort order for deduplicating ``clean_crm_providers`` rows that share a version key."""
    return ascending_nulls_last(_RECORD_COLUMNS)


def stage_crm_providers(raw_df: DataFrame) -> DataFrame:
    """Clean CRM providers and deduplicate to one row per record version."""
    return first_per_key(clean_crm_providers(raw_df), VERSION_KEY, dedup_order())


def current_crm_providers(
    cleaned_df: DataFrame, profile: Sequence[str] = COMMON_PROFILE_COLUMNS
) -> DataFrame:
    """Return each provider's latest profile. ``profile`` must be ``COMMON_PROFILE_COLUMNS`` or a prefix of it."""
    order_by = [
        desc("updated_at"),
        *ascending_nulls_last([*_SUBSCRIPTION_COLUMNS, *profile]),
    ]
    return first_per_key(cleaned_df, ["crm_provider_id"], order_by).select(
        "crm_provider_id", *profile
    )


def stage_programs(raw_df: DataFrame) -> DataFrame:
    """Stage programs (order types in the CRM), trimming names and casting terms to bigint."""
    trimmed_columns = {
        name: trimmed(name)
        for name in ("order_type", "program_name", "program_category")
    }
    return raw_df.withColumns(
        trimmed_columns | {name: col(name).cast("bigint") for name in PROGRAM_TERMS}
    )


def recorded_subscriptions(raw_df: DataFrame) -> DataFrame:
    """Return the version key and subscription columns of every CRM row, without filling in missing values."""
    return clean_crm_providers(raw_df).select(*VERSION_KEY, *_SUBSCRIPTION_COLUMNS)


def with_terms(subscriptions_df: DataFrame, programs_df: DataFrame) -> DataFrame:
    """Enrich ``recorded_subscriptions`` with program terms and a ``has_cycle`` flag (both cycle dates are set).

    A missing cycle end date is derived from the program's cycle length; the original value is kept in
    ``recorded_end_date``. Unknown programs get a null cycle length and a grace period of zero days.
    """
    terms_df = programs_df.select(
        *alias_columns(program_id=col("order_type_id"), is_known_program=lit(True)),
        *PROGRAM_TERMS,
    )
    planned_end_date = add_months(
        "cycle_start_date", col("cycle_length_months").cast("int")
    )
    derived_columns = {
        "recorded_end_date": col("cycle_end_date"),
        "cycle_end_date": coalesce("cycle_end_date", planned_end_date),
        "grace_period_days": zero_if_null("grace_period_days"),
    }
    return (
        lookup_join(subscriptions_df, terms_df, "program_id")
        .withColumns(derived_columns)
        .withColumn("has_cycle", all_not_null("cycle_start_date", "cycle_end_date"))
    )


def subscription_rival_order() -> list[Column]:
    """Return the sort order for deduplicating ``with_terms`` rows consistently with ``stage_crm_providers``."""
    return ascending_nulls_last(
        "recorded_end_date" if name == "cycle_end_date" else name
        for name in _SUBSCRIPTION_COLUMNS
    )


def subscription_timeline(raw_df: DataFrame, programs_df: DataFrame) -> Timeline:
    """Build a timeline of subscriptions and their program terms, with one row per record version."""
    subscriptions_df = with_terms(recorded_subscriptions(raw_df), programs_df)
    hot_keys = find_hot_keys(raw_df, "crm_provider_id")
    return Timeline.of(
        subscriptions_df, *VERSION_KEY, subscription_rival_order(), hot_keys
    )
