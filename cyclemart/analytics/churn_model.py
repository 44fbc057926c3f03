"""Training, scoring and feature attribution for the churn model, based on the training table.

The model is an L2-regularized logistic regression. It trains in a few passes at any data size,
produces calibrated probabilities, and its log-odds decompose exactly into per-feature contributions.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    col,
    desc,
    exp,
    expr,
    get,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    zip_with,
)

from cyclemart.features.training_table import COLUMN_GROUPS, KEY_FEATURES, LABEL
from cyclemart.functions.columns import alias_columns
from cyclemart.functions.display import risk_band
from cyclemart.functions.money import zero_if_null, signed_log
from cyclemart.operators.joins import union_all
from cyclemart.periods import CHURN_HORIZON_MONTHS
from cyclemart.storage.warehouse import Load, WarehouseSnapshot

_SAVED_MODEL = "churn model"

_COLUMN_TO_GROUP = {
    name: group for group, names in COLUMN_GROUPS.items() for name in names
}

# Identifiers and calendar dates do not generalize to later snapshots; day counts replace the dates.
_NUMERIC_FEATURES = tuple(
    name
    for name, group in _COLUMN_TO_GROUP.items()
    if group != "identity" and not name.endswith(("_id", "_date", "_month", "_status"))
)


class ModelInput(NamedTuple):
    """A model input's SQL expression and the training table column it is attributed to."""

    feature: str
    sql: str


# Most churn comes from lapsed cycles, so the main signal is whether a cycle can lapse within the horizon.
_HORIZON_DAYS = (
    f"datediff(add_months(snapshot_date, {CHURN_HORIZON_MONTHS}), snapshot_date)"
)

ALL_INPUTS = (
    *(ModelInput(name, name) for name in _NUMERIC_FEATURES),
    ModelInput(
        "days_to_cycle_end", f"days_to_cycle_end + grace_period_days < {_HORIZON_DAYS}"
    ),
    ModelInput("days_to_cycle_end", f"days_to_cycle_end < {_HORIZON_DAYS}"),
    ModelInput("days_to_cycle_end", "days_to_cycle_end < 0"),
    ModelInput("current_subscription_status", "current_subscription_status = 'FROZEN'"),
)
KEY_INPUTS = tuple(
    model_input for model_input in ALL_INPUTS if model_input.feature in KEY_FEATURES
)


def encode(
    df: DataFrame, inputs: Sequence[ModelInput], *passthrough_cols: str
) -> DataFrame:
    """Encode training table rows as ``passthrough_cols`` plus a log-scaled ``inputs`` array, filling nulls with 0."""
    values = array(*[expr(f"double({model_input.sql})") for model_input in inputs])
    return df.select(
        *passthrough_cols,
        transform(values, lambda value: zero_if_null(signed_log(value))).alias(
            "inputs"
        ),
    )


def train_model(
    train_df: DataFrame, inputs: Sequence[ModelInput]
) -> LogisticRegressionModel:
    """Fit the churn model on the encoded rows in ``train_df``.

    One synthetic example per class, with near-zero weight, acts as a prior. This lets training succeed
    on single-class or empty data; with empty data, the model always predicts 0.5.
    """
    zero_inputs = array_repeat(lit(0.0), len(inputs))
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        zero_inputs, "id", lit(0.001)
    )
    examples_df = train_df.select(
        "inputs", *alias_columns(label=col(LABEL).cast("bigint"), weight=lit(1.0))
    ).union(prior_df)
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.03, maxIter=40, tol=1e-3
    )
    return estimator.fit(examples_df.withColumn("features", array_to_vector("inputs")))


def save_model(load: Load, model: LogisticRegressionModel) -> None:
    """Save ``model`` to the warehouse. It becomes the current model when the load is published."""
    model.save(f"{load.root}/churn_models/{load.id}")
    load.set_bookmark(_SAVED_MODEL, load.id)


def load_latest_model(snapshot: WarehouseSnapshot) -> LogisticRegressionModel:
    """Load the most recently saved model."""
    if not snapshot.bookmark(_SAVED_MODEL):
        raise LookupError(f"{snapshot.root} has no churn model")
    return LogisticRegressionModel.load(
        f"{snapshot.root}/churn_models/{snapshot.bookmark(_SAVED_MODEL)}"
    )


def _apply_coefficients(values: Column, model: LogisticRegressionModel) -> Column:
    return zip_with(
        values,
        lit(model.coefficients.toArray().tolist()),
        lambda value, weight: value * weight,
    )


def score(model: LogisticRegressionModel, encoded_df: DataFrame) -> DataFrame:
    """Score encoded rows, replacing ``inputs`` with ``churn_probability`` and its risk band.

    The model is applied as a column expression to avoid serializing the model object to the executors.
    """
    terms = _apply_coefficients(col("inputs"), model)
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    scored_df = encoded_df.withColumn(
        "churn_probability", 1 / (1 + exp(-log_odds))
    ).drop("inputs")
    return scored_df.withColumn(
        "churn_probability_band", risk_band("churn_probability")
    )


def explain(
    model: LogisticRegressionModel, encoded_df: DataFrame, inputs: Sequence[ModelInput]
) -> DataFrame:
    """Rank features by their importance for the encoded rows, per provider and overall.

    ``contribution`` is what a feature adds to a provider's log-odds of churn, relative to the mean
    over ``encoded_df``, and ``importance`` is its absolute value. Rows with a null
    ``provider_id`` hold the overall ranking, by mean importance.
    """
    means = dict(
        encoded_df.select(posexplode("inputs"))
        .groupBy("pos")
        .avg("col")
        .take(len(inputs))
    )
    baseline = lit([means.get(index, 0.0) for index in range(len(inputs))])
    terms = _apply_coefficients(
        zip_with("inputs", baseline, lambda value, mean: value - mean), model
    )

    terms_by_feature = defaultdict(list)
    for index, model_input in enumerate(inputs):
        terms_by_feature[model_input.feature].append(get("terms", index))
    contributions = zip_with(
        lit(list(terms_by_feature)),
        array(
            *[
                reduce(operator.add, feature_terms)
                for feature_terms in terms_by_feature.values()
            ]
        ),
        lambda feature, value: struct(
            *alias_columns(importance=F.abs(value), feature=feature, contribution=value)
        ),
    )
    # Each provider's contributions fit in a small array, so sort within the row to avoid a shuffle.
    per_provider_df = (
        encoded_df.withColumn("terms", terms)
        .select(
            "provider_id",
            posexplode(sort_array(contributions, asc=False)).alias("place", "share"),
        )
        .select("provider_id", (col("place") + 1).alias("rank"), "share.*")
    )
    importance_window = Window.partitionBy("provider_id").orderBy(
        desc("importance"), desc("feature")
    )
    overall_df = (
        per_provider_df.groupBy(
            lit(None).cast("string").alias("provider_id"), "feature"
        )
        .agg(avg("importance").alias("importance"))
        .withColumn("rank", row_number().over(importance_window))
    )
    feature_to_group = map_from_arrays(
        lit(list(_COLUMN_TO_GROUP)), lit(list(_COLUMN_TO_GROUP.values()))
    )
    return union_all([per_provider_df, overall_df]).select(
        "provider_id",
        "rank",
        "feature",
        feature_to_group[col("feature")].alias("topic"),
        "importance",
        "contribution",
    )
