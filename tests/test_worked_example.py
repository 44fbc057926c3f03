"""Test reports against hand-calculated results for one small company. All data is synthetic.

D1 (C1, Texas) starts a quarterly subscription on 1 June 2025, renews for six months on 10 September,
within its 14-day grace period, and is frozen in November. D2 (C2, California) starts a quarterly
subscription on 20 June and does not renew: it is in its grace period on 1 October and churned on 1 November.
"""

import base64
import hashlib

import pytest

from cyclemart.dashboards.explore import Between
from cyclemart.query_index import QUERIES
from tests.builders import (
    PROGRAMS,
    at,
    attempt,
    crm_row,
    export,
    on,
    payment,
    provider,
    write_tables,
)
from tests.support import assert_rows

MONTH_EXPR = "month(period_month)"


def compute_checksum(content):
    return base64.b64encode(hashlib.md5(content.encode()).digest()).decode()


def make_ingestion_log_row(name, status, started_at, content="one", **overrides):
    file_metadata = {
        "file_type": "payments",
        "file_date": on(started_at[:10]),
        "gcs_md5": compute_checksum(content),
    }
    return attempt(
        f"payment_{name}.csv",
        status,
        started_at,
        gcs_size_bytes=len(content),
        **file_metadata,
        **overrides,
    )


def score(crm_provider_id, scored_at, probability):
    return {
        "crm_provider_id": crm_provider_id,
        "scored_at": at(scored_at),
        "churn_probability": probability,
    }


def make_meeting_row(activity_id, crm_provider_id, occurred_at):
    meeting_fields = {"activity_type": " meeting", "occurred_at": at(occurred_at)}
    return {
        "activity_id": activity_id,
        "crm_provider_id": crm_provider_id,
    } | meeting_fields


def make_call_row(call_id, crm_provider_id, started_at, duration_sec):
    call_fields = {
        "started_at": at(started_at),
        "duration_sec": duration_sec,
        "script_name": "retention ",
    }
    return {"call_id": call_id, "crm_provider_id": crm_provider_id} | call_fields


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("company"),
        crm_order_types=PROGRAMS,
        providers_raw=[
            provider("D1"),
            provider("D2", npi="2", state="CA"),
            *[provider("D3", npi="2")] * 2,
        ],
        crm_providers=[
            crm_row("2025-06-01", "2025-06-01"),
            crm_row("2025-09-10", "2025-09-10", current_order_id="H"),
            crm_row("2025-11-05", "2025-09-10", status="PAUSED", current_order_id="H"),
            crm_row("2025-06-20", "2025-06-20", crm_provider_id="C2", npi="2"),
        ],
        payments_raw=[
            payment("first day", "2025-06-01"),
            payment("first day", "2025-06-01", gcs_uri="file-3"),
            payment("last day", "2025-08-31T23:59:59"),
            payment("between cycles", "2025-09-01"),
            payment("at renewal", "2025-09-10", gcs_uri="file-3"),
            payment("too early", "2025-06-19", provider_id="D2"),
            payment(
                "large",
                "2025-07-01",
                provider_id="D2",
                total_amount="107",
                profit_amount="100",
            ),
            payment("orphan", "2025-07-02", provider_id="D9"),
        ],
        churn_scores=[
            score("C1", "2025-06-15", 0.15),
            score("C2", "2025-08-15", 0.6),
            score("C2", "2025-09-01", 0.8),
        ],
        crm_activities=[
            *[make_meeting_row(1, "C1", "2025-08-02")] * 2,
            make_meeting_row(2, "C2", "2025-09-20"),
            make_meeting_row(3, "C9", "2025-08-02"),
        ],
        call_center_calls=[
            make_call_row(1, "C1", "2025-08-31T23:00", 60),
            make_call_row(2, "C1", "2025-08-31", -1),
            make_call_row(3, "C2", "2025-08-20", 5),
        ],
        export_files=[
            export(f"payment_{name}.csv", content)
            for name, content in zip("abcde", ["one", "two", "one", "", "six"])
        ],
        ingestion_log=[
            make_ingestion_log_row("a", "FAILED", "2025-09-02T01:00"),
            make_ingestion_log_row(
                "a", "SUCCESS", "2025-09-02T02:00", gcs_uri="file-1"
            ),
            make_ingestion_log_row(
                "b", "SUCCESS", "2025-09-11T01:00", gcs_uri="file-3"
            ),
            make_ingestion_log_row(
                "b", "SUCCESS", "2025-09-11T02:00", gcs_uri="file-3"
            ),
            make_ingestion_log_row("stuck", "UPLOADED", "2025-09-11T01:00"),
            make_ingestion_log_row(
                "empty", "SUCCESS", "2025-09-03T01:00", "", gcs_uri="file-4"
            ),
        ],
    )
    return lambda name, **options: QUERIES[name](spark, data_dir, **options)


def test_ad_hoc_query_matches_hand_calculated_results(run):
    filters = {"churn_probability": Between(low=0.6)}
    result_df = run(
        "explore_ad_hoc",
        dimensions=["churn_label"],
        measures=["total_lost_profit"],
        filters=filters,
    )
    assert_rows(result_df, [("AT_RISK", 140.0), ("CHURNED", 80.0)])
    assert_rows(
        run("explore_ad_hoc").select("period_year", "state"),
        [(2025, "CA"), (2025, "TX")],
    )
