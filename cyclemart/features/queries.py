"""Feature group and training table queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from cyclemart.plans.feature_set import FeatureSet
from cyclemart.plans.lineage import Models
from cyclemart.storage.warehouse import Warehouse


def feat_crm_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact, open task and renewal discussion features for each CRM provider."""
    return FeatureSet.over(spark, data_dir).crm().drop("snapshot_date")


def feat_call_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call volume, duration, complaint and retention call features for each CRM provider."""
    return FeatureSet.over(spark, data_dir).calls().drop("snapshot_date")
