"""Match pharmacy providers to CRM providers on NPI, their only shared identifier.

``pharmacy_df`` and ``crm_df`` hold current profiles. Columns must be ordered as the system's ID,
``npi``, then any other fields. The CRM's profile fields must be a subset of the pharmacy system's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, struct

from cyclemart.functions.columns import alias_columns, stack_columns
from cyclemart.operators.joins import union_all


def _profile_fields(profiles_df: DataFrame) -> list[str]:
    return profiles_df.columns[2:]


def _pair_by_npi(pharmacy_df: DataFrame, crm_df: DataFrame) -> DataFrame:
    """Return ``source`` and ``crm`` structs per NPI, holding each system's lowest-ID record or null if absent."""
    records_df = union_all(
        [
            pharmacy_df.select("npi", struct("*").alias("source")),
            crm_df.select("npi", struct("*").alias("crm")),
        ]
    )
    return (
        records_df.filter(isnotnull("npi"))
        .groupBy("npi")
        .agg(*alias_columns(source=F.min("source"), crm=F.min("crm")))
    )


def conform_providers(pharmacy_df: DataFrame, crm_df: DataFrame) -> DataFrame:
    """Merge providers into one record per NPI, giving precedence to non-null CRM values.

    Providers found only in the CRM are assigned the ID ``crm:<crm_provider_id>``.
    """
    merged_columns = [
        (
            coalesce(f"crm.{field}", f"source.{field}").alias(field)
            if field in crm_df.columns
            else f"source.{field}"
        )
        for field in _profile_fields(pharmacy_df)
    ]
    return _pair_by_npi(pharmacy_df, crm_df).select(
        "npi",
        coalesce(
            "source.provider_id", concat(lit("crm:"), "crm.crm_provider_id")
        ).alias("provider_id"),
        "crm.crm_provider_id",
        *merged_columns,
        *alias_columns(in_source=isnotnull("source"), in_crm=isnotnull("crm")),
    )


def conformance_conflicts(pharmacy_df: DataFrame, crm_df: DataFrame) -> DataFrame:
    """Return one row per NPI and field where the matched records have different non-null values."""
    column_pairs = {
        field: [f"source.{field}", f"crm.{field}"] for field in _profile_fields(crm_df)
    }
    return (
        _pair_by_npi(pharmacy_df, crm_df)
        .select(
            "*", stack_columns(column_pairs, "field_name", "source_value", "crm_value")
        )
        .filter(col("source_value") != col("crm_value"))
        .select(
            "npi",
            "field_name",
            "source.provider_id",
            "crm.crm_provider_id",
            "source_value",
            "crm_value",
        )
    )
