"""Churn jobs: train on past snapshots, score a snapshot with the saved model, and rank the features.

Scoring uses only the key features: on holdout snapshots they predict as well as the full training
table, at a fraction of the cost. Feature ranking trains a separate model on the full table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cyclemart.analytics import churn_model
from cyclemart.analytics.churn_model import ALL_INPUTS, KEY_INPUTS, ModelInput
from cyclemart.features import cycles, payments
from cyclemart.features.training_table import LABEL
from cyclemart.marts.churn import expected_loss
from cyclemart.plans.feature_set import FeatureSet
from cyclemart.plans.lineage import Models
from cyclemart.storage.concurrency import run_concurrently
from cyclemart.storage.scratch import materialize
from cyclemart.storage.table import Table
from cyclemart.storage.warehouse import Warehouse

CHURN_SCORES = Table("churn_model_scores")
CHURN_FORECAST = Table("churn_forecast")


def train_churn_model(
    labelled: DataFrame, inputs: Sequence[ModelInput], holdout_date: date
) -> tuple[LogisticRegressionModel, DataFrame]:
    """Train on the snapshots before ``holdout_date`` and return the model and the encoded holdout set.

    Snapshots are one churn horizon apart, so all training labels are known by that date, avoiding label leakage.
    """
    encoded = materialize(churn_model.encode(labelled, inputs, *payments.KEY, LABEL))
    is_train = col("snapshot_date") < holdout_date
    return churn_model.train_model(encoded.filter(is_train), inputs), encoded.filter(
        ~is_train
    )


def train_and_test(warehouse: Warehouse, models: Models) -> DataFrame:
    """Train and save the model, and write its scores for the feature snapshot alongside the true labels."""
    labelled = FeatureSet(models, models.periods.training_snapshots).key_features(LABEL)
    model, holdout_df = train_churn_model(
        labelled, KEY_INPUTS, models.periods.feature_snapshot
    )
    predictions = churn_model.score(model, holdout_df)
    scores = predictions.select(
        "provider_id", "churn_probability", "churn_probability_band", LABEL
    )
    with warehouse.load() as load:
        write_tasks = (
            partial(churn_model.save_model, load, model),
            partial(load.replace, CHURN_SCORES, scores),
        )
        run_concurrently(load.spark, *write_tasks)
    warehouse.database.shorten(CHURN_SCORES.name)
    return warehouse.read(CHURN_SCORES)


def forecast_churn(warehouse: Warehouse, models: Models) -> DataFrame:
    """Score non-churned providers as of the last close with the saved model, and write the scores.

    ``profit_at_risk`` is the last 90 days' profit, if positive, weighted by the churn probability.
    """
    model = churn_model.load_latest_model(warehouse)
    features = FeatureSet(models, [models.periods.last_close]).key_features(
        "profit_90d_total"
    )
    encoded = churn_model.encode(
        features, KEY_INPUTS, *payments.KEY, "days_to_cycle_end", "profit_90d_total"
    )
    scores = churn_model.score(model, encoded).withColumn(
        "profit_at_risk", expected_loss("profit_90d_total")
    )
    return warehouse.save_table(CHURN_FORECAST, scores)


def rank_features(models: Models) -> DataFrame:
    """Rank all training table features by their effect on predicted churn at the feature snapshot."""
    features = FeatureSet(models, models.periods.training_snapshots).wide_table(
        *cycles.KEY
    )
    labels = models.monthly_outcomes.filter(col("churn_label") != "CHURNED").select(
        *cycles.KEY, LABEL
    )
    model, holdout_df = train_churn_model(
        features.join(labels, list(cycles.KEY)),
        ALL_INPUTS,
        models.periods.feature_snapshot,
    )
    return churn_model.explain(model, holdout_df, ALL_INPUTS)
