"""Test point-in-time correctness: features use only data available before their snapshot date."""

import statistics

import pytest
from cyclemart.periods import Periods
from cyclemart.plans.feature_set import FeatureSet
from cyclemart.plans.lineage import Models
from tests.builders import at, on, provider, sources
from tests.support import assert_same_rows


def make_feature_set(spark, **tables):
    return FeatureSet(Models(sources(spark, providers_raw=[provider()], **tables)))


def test_snapshot_dates_are_derived_from_reporting_months():
    periods = Periods(on("2024-11-01"), on("2025-05-01"), training_quarters=2)
    assert (periods.closes[0], periods.closes[-1], len(periods.closes)) == (
        on("2024-12-01"),
        on("2025-06-01"),
        7,
    )
    assert periods.training_snapshots == [on("2024-12-01"), on("2025-03-01")]
    with pytest.raises(ValueError, match="first day"):
        Periods(on("2024-11-02"))


def test_backfill_matches_single_snapshot_run(spark, awkward_dir):
    models = Models.over(spark, awkward_dir)
    backfill_df = FeatureSet(models, models.periods.training_snapshots).wide_table(
        "snapshot_date"
    )
    single_snapshot_df = FeatureSet(models, [on("2025-06-01")]).wide_table()
    assert_same_rows(
        backfill_df.filter("snapshot_date = '2025-06-01'"), single_snapshot_df
    )
