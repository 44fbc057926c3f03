"""Test staging and conformance. All contact data is synthetic."""

import pytest

from cyclemart.plans.lineage import Models
from cyclemart.staging import providers
from cyclemart.staging.conformance import conformance_conflicts
from cyclemart.staging.queries import stg_payments, stg_providers
from tests.builders import at, crm_row, on, payment, provider, sources, write_tables
from tests.support import assert_rows, single_row


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        (
            {"created_at": "2024-01-02", "gcs_uri": "z"},
            {"created_at": "2024-01-01", "gcs_uri": "a"},
        ),
        ({"gcs_uri": "z"}, {"created_at": "unreadable", "gcs_uri": "a"}),
        ({"gcs_uri": "Z", "order_id": "z"}, {"gcs_uri": "a", "order_id": "a"}),
        ({"gcs_uri": "z"}, {"gcs_uri": None}),
        ({"total_amount": "9"}, {"total_amount": "10"}),
        ({"is_refund": None}, {"is_refund": "yes"}),
    ],
)
def test_payment_version_deduplication_tie_breakers(spark, winner, loser):
    same_instant = {"updated_at": "2025-02-28T19:00:00-05:00"}
    duplicates = [
        payment(payer_id="loser", **loser),
        payment(payer_id="winner", **winner) | same_instant,
    ]
    assert (
        single_row(Models(sources(spark, payments_raw=duplicates)).staged_payments)[
            "payer_id"
        ]
        == "winner"
    )


def test_rows_with_missing_keys_are_staged_but_excluded_from_vault_stage(spark):
    rows = [
        payment(None),
        payment(None),
        payment("\xa0"),
        payment("P1", "soon"),
        payment(" P1", order_id=" "),
    ]
    models = Models(sources(spark, payments_raw=rows))
    assert models.staged_payments.count() == 4
    assert_rows(
        models.vault_stage.select("payment_id", "order_id", "hk_order_h"),
        [(" P1", None, None)],
    )


def test_nulls_in_latest_version_are_not_filled_from_older_versions(spark):
    rows = [
        payment("P1", "2025-03-02", order_id=None),
        payment("P1", "2025-03-01"),
        payment("P1", None),
    ]
    current_df = Models(sources(spark, payments_raw=rows)).current_payments(
        "updated_at", "order_id"
    )
    assert_rows(current_df.select("updated_at", "order_id"), [(at("2025-03-02"), None)])


def test_staging_publishes_views_and_quarantines_unparseable_providers(spark, tmp_path):
    rows = [
        provider("D1", None, email="ada@x.example"),
        provider("D2", ""),
        provider("D3", created_at="1/2/2025"),
    ]
    data_dir = write_tables(tmp_path, providers_raw=rows, payments_raw=[payment()])
    stg_providers(spark, data_dir)
    stg_payments(spark, data_dir)

    assert spark.table("stg_payments").count() == 1
    assert "ada@x.example" not in single_row(spark.table("stg_providers")).values()
    rejected_df = spark.table("quarantine_providers")
    assert not {"email", "phone"} & set(rejected_df.columns)
    expected_errors = [
        ("D2", "updated_at is unreadable"),
        ("D3", "created_at is unreadable"),
    ]
    assert_rows(rejected_df.select("provider_id", "error"), expected_errors)


def test_known_providers_require_id_and_timestamp(spark):
    raw_df = sources(
        spark, providers_raw=[provider(" D1"), provider("\t"), provider("D2", None)]
    )("providers_raw")
    assert_rows(
        providers.known_provider_ids(providers.stage_providers(raw_df)), [(" D1",)]
    )
    assert providers.rejected_providers(raw_df, keyless_too=True).count() == 2


def test_missing_cycle_end_is_derived_from_program(spark):
    rows = [
        crm_row("2024-01-01", "2024-11-30", status=" paused"),
        crm_row("2024-01-02", "2024-01-01", current_order_id="H"),
        crm_row("2024-01-03", "2024-01-01", current_order_id="unknown"),
    ]
    states_df = Models(sources(spark, crm_providers=rows)).subscription_states
    expected = [(on("2025-02-28"), "FROZEN", 14), (on("2024-07-01"), "ACTIVE", 0)]
    assert_rows(
        states_df.select("cycle_end_date", "subscription_status", "grace_period_days"),
        expected,
    )


def test_deduplication_prefers_row_with_explicit_cycle_end(spark):
    rows = [
        crm_row("2024-01-01", "2024-01-01"),
        crm_row("2024-01-01", "2024-01-01", "2024-12-31"),
    ]
    state = single_row(Models(sources(spark, crm_providers=rows)).subscription_states)
    assert state["cycle_end_date"] == on("2024-12-31")


def test_providers_are_conformed_by_npi_with_crm_precedence(spark):
    pharmacy_rows = [
        provider("D1"),
        provider("D2"),
        provider("D3", npi=" "),
        provider("D4", npi="4"),
    ]
    crm_rows = [
        crm_row("2024-01-01", None, state="CA"),
        crm_row("2024-01-01", None, crm_provider_id="C9", npi="9"),
    ]
    models = Models(sources(spark, providers_raw=pharmacy_rows, crm_providers=crm_rows))
    assert_rows(
        models.dim_provider.select(
            "provider_id", "crm_provider_id", "provider_name", "state"
        ),
        [
            ("D1", "C1", "Ada Example", "CA"),
            ("crm:C9", "C9", None, None),
            *[
                (unmatched_id, None, "Ada Example", "TX")
                for unmatched_id in ("D2", "D3", "D4")
            ],
        ],
    )
    conflicts_df = conformance_conflicts(
        models.current_providers, models.current_crm_providers
    )
    assert_rows(conflicts_df, [("0000000001", "state", "D1", "C1", "TX", "CA")])
