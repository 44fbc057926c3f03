"""Data Vault staging layer: payment versions with hashes and load metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cyclemart.staging.payments import PAYMENT_COLUMNS
from cyclemart.vault.model import BUSINESS_KEYS, PAYLOADS, PAYMENT_SOURCE, vault_column


def with_payment_hashes(versions_df: DataFrame) -> DataFrame:
    """Add load date, record source, hash keys and hashdiffs to payment versions.

    This is the analyst-facing staging view. The loaders compute the same columns as their last
    step, so only rows that get written are hashed and the hashes stay out of the large shuffle.
    """
    hash_cols = [
        name
        for name, inputs in (BUSINESS_KEYS | PAYLOADS).items()
        if set(inputs) <= set(PAYMENT_COLUMNS)
    ]
    vault_cols = [
        vault_column(name, PAYMENT_SOURCE) for name in ("ldts", "rsrc", *hash_cols)
    ]
    return versions_df.select(*PAYMENT_COLUMNS, *vault_cols)
