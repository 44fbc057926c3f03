"""Test trained models against held-out outcomes and approximate results against exact ones."""

from decimal import Decimal

import numpy as np
import pytest

from cyclemart.analytics import estimates, queries, segments
from cyclemart.sql_definitions import sql_for
from tests.builders import crm_row, make_df, on, provider, write_tables
from tests.support import assert_rows, connect, single_row


def query_exact_result(data_dir, query_template, model):
    with connect(data_dir) as conn:
        return conn.sql(query_template.format(f"({sql_for(model)})")).fetchall()


def area_under_curve(scores, labels):
    churned_scores = scores[labels][:, None]
    retained_scores = scores[~labels][None, :]
    return (churned_scores > retained_scores).mean() + (
        churned_scores == retained_scores
    ).mean() / 2


def within_cluster_sse(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def best_clustering_cost(points, num_restarts=50):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(50):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        costs.append(within_cluster_sse(points, labels))
    return min(costs)


def test_saved_model_predicts_50_percent_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, crm_providers=[crm_row("2025-08-01", "2025-08-01", "2026-02-01")]
    )
    forecast = single_row(queries.churn_forecast(spark, data_dir))
    assert (forecast["provider_id"], forecast["snapshot_date"]) == (
        "crm:C1",
        on("2025-12-01"),
    )
    assert (
        forecast["churn_probability"] == pytest.approx(0.5)
        and forecast["profit_at_risk"] == 0
    )


def test_forecast_predicts_higher_churn_near_cycle_end(spark, medium_dir):
    forecast = queries.churn_forecast(spark, medium_dir).toPandas()
    near_end_probs, far_from_end_probs = (
        forecast.query(f"days_to_cycle_end {condition}")["churn_probability"]
        for condition in ("< 30", "> 120")
    )
    assert near_end_probs.mean() > 2 * far_from_end_probs.mean()
    expected_at_risk = forecast["churn_probability"] * forecast[
        "profit_90d_total"
    ].astype(float).clip(lower=0)
    assert (
        np.allclose(forecast["profit_at_risk"], expected_at_risk)
        and expected_at_risk.sum() > 0
    )


def test_quantiles_rank_amounts_that_differ_beyond_double_precision(spark):
    amounts = [
        Decimal(20_000_000_000) + Decimal(step).scaleb(-9) for step in range(1, 1001)
    ]
    schema = "payment_date date, payer_type string, total_amount decimal(38,9), is_refund boolean"
    payments_df = make_df(
        spark, schema, [(on("2025-01-01"), None, amount, None) for amount in amounts]
    )
    quantiles = single_row(estimates.estimate_payment_quantiles(payments_df))
    assert [amounts.index(quantiles[name]) + 1 for name in estimates.QUANTILES] == [
        500,
        900,
        990,
    ]


@pytest.mark.parametrize("providers", [0, 1, 3])
def test_identical_providers_get_same_segment(spark, providers):
    totals_df = make_df(
        spark,
        ", ".join(f"{name} int" for name in segments.MEASURES),
        [(1, 0, 5, -5)] * providers,
    )
    assert_rows(segments.with_segment(totals_df).select("segment"), [(1,)] * providers)


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("123456789012.123456789")
    schema = "payment_date date, payer_type string, total_amount decimal(38,9), is_refund boolean"
    quantiles_df = estimates.estimate_payment_quantiles(
        make_df(spark, schema, [(on("2025-01-05"), None, amount, None)])
    )
    assert_rows(quantiles_df, [(on("2025-01-01"), None, 1, amount, amount, amount)])


def test_identity_clusters_link_across_systems_and_ignore_phones_without_digits(
    spark, tmp_path
):
    # The phone numbers and email address are synthetic.
    pharmacy_rows = [
        provider("D1", npi="1", phone="555-0100"),
        provider("D2", npi="2", email="ada@x.example", phone="none"),
        provider("D3", npi="3", phone="none"),
    ]
    crm_rows = [
        crm_row("2024-01-01", None, npi=None, phone="(555) 0100", email="ADA@x.example")
    ]
    data_dir = write_tables(
        tmp_path, providers_raw=pharmacy_rows, crm_providers=crm_rows
    )
    clusters_df = queries.provider_identity_clusters(spark, data_dir)
    expected = [
        ("C1", "crm:C1", 3),
        ("D1", "crm:C1", 3),
        ("D2", "crm:C1", 3),
        ("D3", "pharmacy:D3", 1),
    ]
    assert_rows(clusters_df.drop("source_system"), expected)
