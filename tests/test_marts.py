"""Test mart business rules on histories small enough to verify by hand."""

import re
from decimal import Decimal

from pyspark.sql.functions import dayofyear, month

from cyclemart.marts import activity, payment_fact, revenue, subscriptions
from cyclemart.marts.payment_fact import FACT
from cyclemart.periods import Periods
from cyclemart.plans.lineage import Models
from tests.builders import at, crm_row, on, payment, provider, sources
from tests.support import assert_rows, assert_same_rows, local_path, physical_plan


def build_models(spark, **tables):
    return Models(
        sources(spark, providers_raw=[provider()], **tables),
        Periods(on("2025-01-01"), on("2025-07-01")),
    )


def test_status_and_churn_label_around_cycle_end(spark):
    expected_by_end_date = {
        "2025-04-01": ("ACTIVE", False, "ACTIVE"),
        "2025-03-31": ("ACTIVE", False, "AT_RISK"),
        "2025-03-01": ("ACTIVE", True, "AT_RISK"),
        "2025-02-15": ("EXPIRED", True, "AT_RISK"),
        "2025-02-14": ("EXPIRED", False, "CHURNED"),
    }
    rows = [
        crm_row("2025-01-01", "2025-01-01", end, "EXPIRED", crm_provider_id=end)
        for end in expected_by_end_date
    ]
    excluded_rows = [
        crm_row("2025-03-01", "2025-01-01"),
        crm_row("2025-01-01", "2025-03-01", crm_provider_id="early"),
    ]
    states_df = build_models(
        spark, crm_providers=rows + excluded_rows
    ).subscription_states
    status_df = subscriptions.status_as_of(states_df, [on("2025-03-01")])
    result_df = status_df.select(
        "crm_provider_id", "subscription_status", "is_in_grace_period", "churn_label"
    )
    assert_rows(
        result_df, [(end, *expected) for end, expected in expected_by_end_date.items()]
    )


def test_cycle_counts_as_renewal_through_last_day_of_grace_period(spark):
    start_dates = ["2024-01-01", "2024-04-15", "2024-07-30", "2024-10-01"]
    cycles_df = build_models(
        spark, crm_providers=[crm_row(start, start) for start in start_dates]
    ).cycles
    expected = [
        (1, None, "NEW"),
        (2, 14, "RENEWAL"),
        (3, 15, "REACTIVATED"),
        (4, -29, "RENEWAL"),
    ]
    assert_rows(cycles_df.select("cycle_number", "gap_days", "start_event"), expected)


def test_mart_tracks_lapsed_subscription_by_month(spark):
    mart_df = build_models(
        spark,
        crm_providers=[crm_row("2025-01-10", "2025-01-20")],
        payments_raw=[
            payment(day, day)
            for day in ("2025-01-19", "2025-01-20", "2025-03-01", "2025-04-20")
        ],
        churn_scores=[
            {
                "crm_provider_id": "C1",
                "scored_at": at("2025-03-01"),
                "churn_probability": 0.5,
            }
        ],
    ).subscription_mart
    columns = [
        "subscription_event_type",
        "churn_label",
        "cycle_revenue",
        "lifetime_revenue",
        "lost_profit_expected",
    ]
    assert_rows(
        mart_df.select(month("period_month"), *columns),
        [
            (1, "NEW", "ACTIVE", 10, 20, None),
            (2, None, "ACTIVE", 10, 20, None),
            (3, "UP_FOR_RENEWAL", "AT_RISK", 20, 30, 3.0),
            (4, "EXPIRING_THIS_MONTH", "AT_RISK", 20, 40, 3.0),
            (5, "EXPIRED", "CHURNED", 20, 40, 3.0),
        ],
    )


def test_provider_id_stays_unique_when_pharmacy_id_collides_with_crm_only_id(spark):
    accounts = [
        crm_row("2025-07-01", "2025-07-01"),
        crm_row("2025-07-01", "2025-07-01", crm_provider_id="77", npi="2"),
    ]
    source = sources(spark, providers_raw=[provider("crm:77")], crm_providers=accounts)
    models = Models(source, Periods(on("2025-07-01"), on("2025-07-01")))
    for model_df in (models.subscription_mart, models.dim_provider):
        assert_rows(model_df.select("provider_id", "npi"), [("crm:77", "0000000001")])


def test_upsert_writes_only_new_or_changed_payments(spark, warehouse):
    def upsert_payments(*rows):
        models = build_models(spark, payments_raw=rows)
        with warehouse.load() as load:
            payment_fact.upsert_fact(load, models.typed_payments, models.provider_ids)
        return warehouse.snapshot()

    initial_snapshot = upsert_payments(payment("kept"), payment("moved"))
    second_batch = [
        payment("kept", "2025-02-01", total_amount="1"),
        payment("moved", "2025-04-01"),
        payment("new"),
    ]
    merged_df = payment_fact.compare_facts(
        initial_snapshot, upsert_payments(*second_batch), "merge_action"
    )
    assert_same_rows(merged_df, payment_fact.read_fact(warehouse))
    actions_df = merged_df.select("payment_id", "total_amount", "merge_action")
    assert_rows(
        actions_df,
        [("kept", 10, "UNCHANGED"), ("moved", 10, "UPDATED"), ("new", 10, "INSERTED")],
    )
    upsert_payments(*second_batch)
    assert warehouse.number == 2


def test_fact_table_prunes_month_partitions_and_keeps_undated_payments(
    spark, warehouse
):
    fact_df = build_models(
        spark,
        payments_raw=[
            payment("P1"),
            payment("P2", payment_date=None, provider_id="d1"),
        ],
    ).fact
    for _ in range(2):
        warehouse.save_table(FACT, fact_df)
    stored_df = spark.table("test.fact_payment_events")
    assert_rows(
        stored_df.select("provider_id", "payment_month"),
        [("D1", on("2025-03-01")), (None, None)],
    )
    load_id, _ = warehouse.folders(FACT)[0]
    assert (
        local_path(FACT.folder(warehouse.root, load_id)) / "payment_month=2025-03-01"
    ).is_dir()
    plan = physical_plan(
        stored_df.filter("payment_month = '2025-03-01' AND provider_id = 'D1'")
    )
    assert (
        re.search(r"PartitionFilters: .*payment_month#\d+ = 2025-03-01", plan)
        and "EqualTo(provider_id,D1)" in plan
    )


def test_correction_at_month_close_restates_revenue(spark):
    correction = payment(
        "P1", "2025-04-01", payment_date="2025-03-05", total_amount="7"
    )
    models = build_models(
        spark, payments_raw=[payment("P1", "2025-03-31T23:59:59"), correction]
    )
    restatements_df = revenue.restatements(
        models.payment_versions("payment_date", "total_amount")
    )
    assert_rows(restatements_df, [(on("2025-03-01"), 1, 1, 10, 7, -3)])


def test_revenue_bridge_reconciles_month_over_month_changes(spark):
    amounts = {
        "2025-01-05": "10",
        "2025-02-05": "15.5",
        "2025-03-05": "12",
        "2025-05-05": "4",
    }
    models = build_models(
        spark,
        payments_raw=[
            payment(day, day, total_amount=amount) for day, amount in amounts.items()
        ],
    )
    bridge_df = revenue.build_revenue_bridge(
        models.daily_earnings, models.periods
    ).withColumn("period_month", month("period_month"))
    assert_rows(
        bridge_df,
        [
            (1, 0, 10, 0, 0, 0, 0, 10),
            (2, 10, 0, 0, Decimal("5.5"), 0, 0, Decimal("15.5")),
            (3, Decimal("15.5"), 0, 0, 0, Decimal("-3.5"), 0, 12),
            (4, 12, 0, 0, 0, 0, -12, 0),
            (5, 0, 0, 4, 0, 0, 0, 4),
            (6, 4, 0, 0, 0, 0, -4, 0),
        ],
    )


def test_trailing_windows_use_calendar_days_and_exclude_current_day(spark):
    rows = [payment(day, day) for day in ("2025-01-01", "2025-01-31", "2025-02-01")]
    windows_df = activity.trailing_windows(
        build_models(spark, payments_raw=rows).daily_earnings
    )
    counts_df = windows_df.select(
        dayofyear("payment_date"), "payments_30d_count", "payments_60d_count"
    )
    assert_rows(counts_df, [(1, 0, 0), (31, 1, 1), (32, 1, 2)])
