"""Provider segmentation by activity, revenue, cost to serve and profit."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    stddev_pop,
    when,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.functions.money import signed_log
from cyclemart.marts.activity import money_totals
from cyclemart.storage.concurrency import run_concurrently
from cyclemart.storage.scratch import materialize

MEASURES = ("payments_count", "revenue_total", "cost_total", "profit_total")


def compute_provider_totals(payments_df: DataFrame) -> DataFrame:
    """Aggregate payments into the ``MEASURES`` for each provider."""
    return payments_df.groupBy("provider_id").agg(
        *alias_columns(payments_count=count("*"), **money_totals())
    )


def _standardize_measures(totals_df: DataFrame) -> list[Column]:
    """Standardize the non-constant measures on a signed log scale, as they are heavy-tailed and may be negative."""
    log_cols = [signed_log(measure) for measure in MEASURES]
    means = array(*map(avg, log_cols))
    stddevs = array(
        *[when(F.min(value) < F.max(value), stddev_pop(value)) for value in log_cols]
    )
    column_stats = zip(log_cols, *totals_df.select(means, stddevs).first())
    return [(value - mean) / stddev for value, mean, stddev in column_stats if stddev]


def with_segment(
    totals_df: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a ``segment`` column using k-means on the ``MEASURES``, numbered from 1 for the smallest providers.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    """
    totals_df = materialize(totals_df)
    feature_cols = _standardize_measures(totals_df)
    if not feature_cols:
        return totals_df.withColumn("segment", lit(1))

    features_df = totals_df.select(
        array_to_vector(array(*feature_cols)).alias("features")
    )
    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed, tol=0.02).fit, features_df)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(totals_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )

    centroids = sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )
    distances = array(
        *[
            sum((value - coord) ** 2 for value, coord in zip(feature_cols, centroid))
            for centroid in centroids
        ]
    )
    nearest_cluster = array_position("distances", array_min("distances")).cast("int")
    return totals_df.withColumn("distances", distances).select(
        *totals_df.columns, nearest_cluster.alias("segment")
    )
