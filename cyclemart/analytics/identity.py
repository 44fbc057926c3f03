"""Entity resolution: cluster records that likely refer to the same provider, for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.functions.text import EMPTY_PHONE_HASH
from cyclemart.operators.components import connected_components
from cyclemart.operators.joins import lookup_join
from cyclemart.storage.scratch import materialize


def _select_identity_records(
    profiles_df: DataFrame, source_system: str, id_col: str
) -> DataFrame:
    match_keys = {
        "npi": "npi",
        "email": "email_sha256",
        "phone": nullif("phone_sha256", lit(EMPTY_PHONE_HASH)),
    }
    record_cols = alias_columns(
        source_system=lit(source_system),
        record_id=col(id_col),
        node=concat(lit(f"{source_system}:"), id_col),
        ties=array_compact(
            array(
                *[
                    concat(lit(f"{key_type}:"), value)
                    for key_type, value in match_keys.items()
                ]
            )
        ),
    )
    return profiles_df.select(*record_cols)


def build_identity_clusters(pharmacy_df: DataFrame, crm_df: DataFrame) -> DataFrame:
    """Cluster current pharmacy and CRM records that are transitively linked by a shared NPI, email or phone.

    The cluster id is the smallest ``<source_system>:<record_id>`` among its members.
    """
    records_df = materialize(
        _select_identity_records(pharmacy_df, "pharmacy", "provider_id").union(
            _select_identity_records(crm_df, "crm", "crm_provider_id")
        )
    )
    components_df = connected_components(
        records_df.select("node", explode("ties").alias("tie"))
    )
    labelled_df = records_df.drop("ties").join(components_df, "node", "left")
    members_df = materialize(
        labelled_df.withColumn("component", coalesce("component", "node"))
    )
    clusters_df = members_df.groupBy("component").agg(
        *alias_columns(cluster_id=F.min("node"), cluster_size=count("*"))
    )
    return lookup_join(members_df, clusters_df, "component").select(
        "source_system", "record_id", "cluster_id", "cluster_size"
    )
