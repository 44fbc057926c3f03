"""The provider and program dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc_nulls_last

from cyclemart.functions.columns import alias_columns
from cyclemart.functions.text import full_name
from cyclemart.operators.joins import union_all
from cyclemart.operators.ranking import first_per_key
from cyclemart.staging.crm import PROGRAM_TERMS
from cyclemart.staging.providers import PROFILE_COLUMNS
from cyclemart.storage.table import Table

DIM_PROVIDER = Table("dim_provider")
DIM_PROGRAM = Table("dim_program_cycle")


def _as_dimension(profiles: DataFrame) -> DataFrame:
    provider_name = full_name("first_name", "last_name").alias("provider_name")
    profile_cols = [name for name in PROFILE_COLUMNS if name in profiles.columns]
    return profiles.select(
        "provider_id", "crm_provider_id", provider_name, *profile_cols
    )


def _deduplicate_by_provider_id(candidates: DataFrame) -> DataFrame:
    """Keep one row per ``provider_id``, preferring the pharmacy record if its id collides with a CRM-only provider's."""
    return first_per_key(candidates, ["provider_id"], [desc_nulls_last("in_source")])


def provider_dimension(conformed: DataFrame, pharmacy_profiles: DataFrame) -> DataFrame:
    """Build one row per provider from its conformed record, falling back to its current pharmacy profile.

    A pharmacy id has no conformed record if it lacks an NPI or shares its NPI with a lower id.
    """
    return _as_dimension(
        _deduplicate_by_provider_id(union_all([conformed, pharmacy_profiles]))
    )


def subscribers(conformed: DataFrame) -> DataFrame:
    """Return the provider dimension rows that have a CRM id, without building the full dimension."""
    return _as_dimension(_deduplicate_by_provider_id(conformed).filter("in_crm"))


def program_dimension(programs: DataFrame, states: DataFrame) -> DataFrame:
    """Build one row per program with its terms and usage metrics aggregated from subscription ``states``."""
    cycles = states.groupBy("crm_provider_id", "program_id", "cycle_start_date").agg(
        F.max("ldts").alias("ldts")
    )
    subscriptions = cycles.groupBy("crm_provider_id", "program_id").agg(
        *alias_columns(
            cycles=count("*"), first_start=F.min("cycle_start_date"), ldts=F.max("ldts")
        )
    )
    is_current = col("ldts") == F.max("ldts").over(
        Window.partitionBy("crm_provider_id")
    )
    count_exprs = {
        "providers_ever": count("*"),
        "providers_current": count_if("is_current"),
        "cycles_count": F.sum("cycles"),
    }
    usage = (
        subscriptions.withColumn("is_current", is_current)
        .groupBy("program_id")
        .agg(*alias_columns(**count_exprs, first_cycle_start_date=F.min("first_start")))
    )
    terms = programs.withColumnRenamed("order_type_id", "program_id").select(
        "program_id",
        "order_type",
        "program_name",
        "program_category",
        *PROGRAM_TERMS,
        "is_auto_renew",
        "is_active",
    )
    return terms.join(usage, "program_id", "left").fillna(0, list(count_exprs))
