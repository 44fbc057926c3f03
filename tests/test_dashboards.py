"""Test the semantic layer against a five-row mart."""

import pytest

from cyclemart.dashboards import tiles
from cyclemart.dashboards.explore import Between, Pivot, explore, with_display_text
from tests.builders import make_df, on
from tests.support import assert_rows

JANUARY = on("2025-01-01")
MARCH = on("2025-03-01")


@pytest.fixture(scope="module")
def mart(spark):
    schema = """provider_id string, period_month date, state string, cycle_length_months bigint, churn_label string,
        lost_profit_expected double"""
    rows = [
        ("a", MARCH, "TX", 3, "CHURNED", 1200.0),
        ("a", JANUARY, "TX", 3, "CHURNED", 34.5),
        ("b", JANUARY, "TX", 6, "ACTIVE", None),
        ("c", JANUARY, None, None, "AT_RISK", 5.0),
        ("d", MARCH, "CA", 3, "ACTIVE", None),
    ]
    return make_df(spark, schema, rows)


def test_churn_rate_counts_events_and_churned_share_counts_providers(mart):
    assert_rows(
        explore(mart, measures=["overall_churn_rate", "churned_provider_share"]),
        [(0.5, 0.25)],
    )


def test_filter_with_no_matches_returns_zero_totals_and_null_rate(mart):
    measures = ["records_count", "total_lost_profit", "overall_churn_rate"]
    assert_rows(
        explore(mart, measures=measures, filters={"state": "tx"}), [(0, 0.0, None)]
    )


@pytest.mark.parametrize(
    ("filters", "providers"),
    [
        ({"state": ["CA", None]}, "cd"),
        ({"month_name": "March", "churn_label": ["CHURNED", "AT_RISK"]}, "a"),
        ({"cycle_length_months": Between(high=3)}, "ad"),
        ({"total_lost_profit": Between(5, 1000)}, "c"),
    ],
)
def test_filters_on_dimensions_and_on_measures(mart, filters, providers):
    assert_rows(explore(mart, ["provider_id"], filters=filters), providers)


def test_null_state_rows_count_only_in_unfiltered_view(mart):
    assert_rows(
        explore(mart, ["state_filter"], ["records_count"]),
        [(None, 5), ("TX", 3), ("CA", 1)],
    )


def test_sorts_by_pivoted_column(mart):
    pivot = Pivot("cycle_length_months", [3, 6])
    chart_df = explore(
        mart,
        ["month_text"],
        ["overall_churn_rate"],
        pivot=pivot,
        sorts=["overall_churn_rate_3"],
    )
    assert chart_df.collect() == [("2025-03", 0.5, None), ("2025-01", 1.0, 0.0)]


def test_line_chart_rows_are_sorted_by_month(mart):
    rows = with_display_text(
        tiles.lost_profit_over_time(mart), shown="total_lost_profit"
    ).collect()
    assert [row.shown for row in rows if row.state_filter == "TX"] == [
        "$34.50",
        "$1,200.00",
    ]


@pytest.mark.parametrize(
    ("question", "complaint"),
    [
        ({"dimensions": ["region"]}, "unknown dimension region"),
        ({"measures": ["state"]}, "unknown measure state"),
        ({"dimensions": ["state"], "filters": {"size": 1}}, "unknown filter size"),
        ({"dimensions": ["state"], "sorts": ["-npi"]}, "unknown sort column npi"),
        ({"dimensions": ["state", "state"]}, "chosen twice"),
        ({}, "at least one measure"),
    ],
)
def test_invalid_query_raises_value_error(mart, question, complaint):
    with pytest.raises(ValueError, match=complaint):
        explore(mart, **question)
