"""Stage providers from the pharmacy system. Outputs never contain plaintext emails or phone numbers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc_nulls_last, isnotnull, when

from cyclemart.functions.columns import any_of, ascending_nulls_last
from cyclemart.functions.parsing import is_readable_time, parse_flag, parse_time
from cyclemart.functions.text import email_pseudonym, has_text, phone_pseudonym, trimmed
from cyclemart.operators.ranking import first_per_key
from cyclemart.operators.timeline import Timeline

VERSION_KEY = ("provider_id", "updated_at")

_TIME_COLUMNS = ("created_at", "updated_at")

# Each tuple extends the previous one. The common profile columns are shared with the CRM.
IDENTITY_COLUMNS = ("npi", "first_name", "last_name", "city", "state")
COMMON_PROFILE_COLUMNS = (*IDENTITY_COLUMNS, "email_sha256", "phone_sha256")
PROFILE_COLUMNS = (*COMMON_PROFILE_COLUMNS, "is_active")


@cache
def profile_cleaning() -> dict[str, Column]:
    """Return the expressions that derive ``COMMON_PROFILE_COLUMNS`` from raw columns.

    Pharmacy and CRM profiles use the same cleaning rules so that they can be compared.
    """
    contact_hashes = {
        "email_sha256": email_pseudonym("email"),
        "phone_sha256": phone_pseudonym("phone"),
    }
    return {name: trimmed(name) for name in IDENTITY_COLUMNS} | contact_hashes


@cache
def _type_conversions() -> dict[str, Column]:
    return {name: parse_time(name) for name in _TIME_COLUMNS} | {
        "is_active": parse_flag("is_active")
    }


def _is_malformed_time(time: str) -> Column:
    return isnotnull(time) & ~is_readable_time(time)


def rival_order(profile: Sequence[str] = PROFILE_COLUMNS) -> list[Column]:
    """Return the sort order for duplicates of a version: latest ``created_at``, then lowest ``profile`` values."""
    return [desc_nulls_last("created_at"), *ascending_nulls_last(profile)]


def has_version_key() -> Column:
    """Return a predicate matching rows with a non-blank ``provider_id`` and a non-null ``updated_at``."""
    return has_text("provider_id") & isnotnull("updated_at")


def stage_providers(raw_df: DataFrame) -> DataFrame:
    """Clean and cast provider rows, dropping those with malformed timestamps (see ``rejected_providers``)."""
    valid_df = raw_df.filter(~any_of(map(_is_malformed_time, _TIME_COLUMNS)))
    return valid_df.withColumns(profile_cleaning() | _type_conversions()).select(
        "provider_id", *PROFILE_COLUMNS, *_TIME_COLUMNS
    )


def rejected_providers(raw_df: DataFrame, *, keyless_too: bool = False) -> DataFrame:
    """Return rows with a non-null but unparseable timestamp, adding ``error`` and omitting contact details.

    If ``keyless_too`` is set, also return rows missing ``provider_id`` or ``updated_at``. These pass
    staging but cannot be loaded into the vault.
    """
    errors = [
        when(_is_malformed_time(name), f"{name} is unreadable")
        for name in _TIME_COLUMNS
    ]
    if keyless_too:
        errors.append(when(~has_version_key(), "provider_id or updated_at is missing"))
    checked_df = raw_df.select(
        "provider_id",
        "npi",
        *_TIME_COLUMNS,
        "gcs_uri",
        coalesce(*errors).alias("error"),
    )
    return checked_df.filter(isnotnull("error"))


def version_timeline(staged_df: DataFrame) -> Timeline:
    """Build a timeline with one row per provider and update timestamp."""
    return Timeline.of(
        staged_df.filter(has_text("provider_id")), *VERSION_KEY, rival_order()
    )


def current_providers(
    staged_df: DataFrame, profile: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Return each provider's latest ``profile``. Selecting only ``IDENTITY_COLUMNS`` avoids hashing contact details."""
    order_by = [desc_nulls_last("updated_at"), *rival_order(profile)]
    latest_df = first_per_key(
        staged_df.filter(has_text("provider_id")), ["provider_id"], order_by
    )
    return latest_df.filter(isnotnull("updated_at")).select("provider_id", *profile)


def known_provider_ids(staged_df: DataFrame) -> DataFrame:
    """Return the distinct IDs with a valid version in the provider feed. Payments are attributed only to these."""
    providers_df = staged_df.groupBy("provider_id").agg(
        F.min("updated_at").alias("updated_at")
    )
    return providers_df.filter(has_version_key()).select("provider_id")
