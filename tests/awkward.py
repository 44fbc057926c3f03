"""Small random source tables with frequent edge cases: ties, nulls, blanks, duplicates and skewed keys.

All values, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from tests.builders import (
    PAYMENT_HEADER,
    PROGRAMS,
    PROVIDER_HEADER,
    at,
    csv_text,
    export,
    on,
    payment,
    provider,
)

# Dates on, just before and just after the report cutoff dates.
DAYS = (
    "2023-12-31",
    "2024-01-31",
    "2024-02-29",
    "2024-05-31",
    "2024-06-01",
    "2024-08-18",
    "2024-11-30",
    "2025-01-01",
    "2025-02-28",
    "2025-03-01",
    "2025-03-05",
    "2025-05-31",
    "2025-06-01",
    "2025-06-03",
    "2025-07-03",
    "2025-08-01",
    "2025-08-02",
    "2025-08-18",
    "2025-08-31",
    "2025-09-01",
    "2025-09-02",
    "2025-10-01",
    "2025-11-30",
    "2025-12-01",
)
TIMES = tuple(
    day + time_suffix
    for day in DAYS
    for time_suffix in ("T00:00:00", "T00:20:00", "T00:40:00.5", "T23:59:59")
)
TIME_STRINGS = (
    *TIMES,
    *DAYS,
    "2025-08-31T20:00:00-04:00",
    " 2025-03-01 00:00:00Z ",
    "2025-02-30",
    "3/1/2025",
    "",
    None,
)
AMOUNTS = (
    "10",
    "10.00",
    "1e1",
    "0",
    "-2.5",
    ".0000000015",
    "33.333333333",
    "$5",
    "",
    None,
)
FLAGS = ("true", "N", "0", "Yes", " t", "", None)
FILES = ("f1", "f1", "f1", "f2", "f3", "f4", "f5", "F1", "", None)

PROVIDERS = (
    ("D1",) * 6
    + tuple(f"D{number}" for number in range(2, 12))
    + ("d1", "D1 ", "\t", None)
)
CRM_IDS = ("C1",) * 6 + tuple(f"C{number}" for number in range(2, 13)) + ("",)
PROFILE = {
    "npi": (*(f"0{number}" for number in range(10)), " 01\xa0", "", None),
    "first_name": ("Ada", " Ada", "Émile", "", None),
    "last_name": ("Example", "example", None),
    "city": ("Sampleton", " ", None),
    "state": ("TX", "tx", "CA ", None),
    "email": ("a@x.example", " A@X.example", "b@x.example", "", *(None,) * 12),
    "phone": ("555-0100", "(555) 0100", "555-0101", "unknown", " ", *(None,) * 12),
}
TAGS = (
    None,
    [],
    [None],
    ["Issue "],
    ["issue", "complaint"],
    [" RENEWAL_FAILED", None],
    ["other"],
)


def _rows(rng: random.Random, size: int, **choices: Sequence) -> list[dict]:
    """Generate ``size`` random rows plus 10% exact duplicates."""
    rows = [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(size)
    ]
    return rows + rng.choices(rows, k=size // 10)


def _assign_ids(rows: list[dict], id_column: str) -> list[dict]:
    """Assign a unique id to each distinct row; exact duplicates share an id."""
    return [row | {id_column: rows.index(row)} for row in rows]


def _with_near_duplicates(
    rng: random.Random, rows: list[dict], key_column: str
) -> list[dict]:
    """Add near-duplicate rows by resampling one non-key column, which may be ``updated_at``."""
    near_duplicates = []
    for row in rng.choices(rows, k=len(rows) // 2):
        column = rng.choice(
            [*(name for name in row if name != key_column), *["updated_at"] * 5]
        )
        near_duplicates.append(row | {column: rng.choice(rows)[column]})
    return rng.sample(rows + near_duplicates, len(rows) + len(near_duplicates))


def _payments(rng: random.Random) -> list[dict]:
    rows = _rows(
        rng,
        400,
        payment_id=("P1",) * 60
        + tuple(f"P{number}" for number in range(2, 120))
        + ("p1", " P1", "", "\xa0", None),
        order_id=("O1",) * 10
        + tuple(f"O{number}" for number in range(2, 25))
        + (" ", None),
        provider_id=(*PROVIDERS, "unknown", "crm:C3"),
        payer_id=("I1", "I2", "", None),
        **dict.fromkeys(
            ("created_at", "updated_at", "payment_date", "posting_date"), TIME_STRINGS
        ),
        **dict.fromkeys(
            (
                "copay_amount",
                "insurance_amount",
                "total_amount",
                "cost_amount",
                "profit_amount",
            ),
            AMOUNTS,
        ),
        payer_type=("PATIENT", "INSURANCE", "patient", "", None),
        payment_method=("CARD", "ACH ", None),
        status=("CAPTURED", "VOIDED", "LOST", None),
        is_refund=FLAGS,
        gcs_uri=FILES,
    )
    return _with_near_duplicates(rng, rows, "payment_id")


def _crm_providers(rng: random.Random) -> list[dict]:
    dates = (*map(on, DAYS), None)
    rows = _rows(
        rng,
        110,
        crm_provider_id=CRM_IDS,
        **PROFILE,
        current_order_id=("Q", "Q", "H", "X", "q", None),
        **dict.fromkeys(
            ("current_cycle_start_date", "frozen_from_date", "frozen_to_date"), dates
        ),
        current_cycle_end_date=(*dates, *(None,) * 20),
        current_subscription_status=(
            "ACTIVE",
            "ACTIVE",
            " active",
            "FROZEN",
            "paused",
            "CANCELLED",
            "?",
            "",
            None,
        ),
        is_frozen=(True, False, None),
        **dict.fromkeys(("created_at", "updated_at"), tuple(map(at, TIMES))),
    )
    return _with_near_duplicates(rng, rows, "crm_provider_id")


def _exports() -> list[dict]:
    return [
        export(
            "payment_1.csv",
            csv_text(
                payment("P1", "2025-12-02"), payment("new", provider_id="unknown")
            ),
        ),
        export(
            "payment_2.csv",
            f"\ufeff\r\n{PAYMENT_HEADER}\r\n{',' * 16}\r\n\r\nshort,line\r\n\"open{',' * 16}",
        ),
        export("payment_3.csv", ""),
        export("payment_4.csv", PROVIDER_HEADER),
        export(
            "provider_1.csv", csv_text(provider("unknown", first_name='"A, ""B"""'))
        ),
        export("provider_2.csv", f"{PROVIDER_HEADER}\n"),
        export("Payment_5.csv", "no delivery"),
        export("payment_6.csv.tmp", ""),
    ]


def edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables, keyed by table name."""
    rng = random.Random(seed)
    timestamps = tuple(map(at, TIMES))
    exports = _exports()
    providers = _rows(
        rng,
        80,
        provider_id=PROVIDERS,
        **PROFILE,
        is_active=FLAGS,
        created_at=TIME_STRINGS,
        updated_at=TIME_STRINGS,
        gcs_uri=FILES,
    )
    ingestion_log = _rows(
        rng,
        14,
        source_path=[row["source_path"] for row in exports[2:]]
        + ["/gone/a", "/gone/b"],
        file_type=("payments", "providers", "other", None),
        file_date=(*map(on, DAYS), None),
        gcs_uri=FILES,
        gcs_md5=("1B2M2Y8AsgTpgAmY7PhCfg==", "other", None),
        gcs_size_bytes=(0, 9, None),
        started_at=timestamps[:3],
        finished_at=(*timestamps[:2], None),
        status=("SUCCESS", "UPLOADED", "FAILED", "success"),
        error_message=("a", "b\n", None),
    )
    activities = _rows(
        rng,
        150,
        crm_provider_id=(*CRM_IDS, None),
        activity_type=("EMAIL", "call ", "Meeting", "TASK", "?", None),
        **dict.fromkeys(
            ("occurred_at", "due_at", "completed_at"), (*timestamps, *(None,) * 9)
        ),
        tags=TAGS,
    )
    calls = _rows(
        rng,
        150,
        crm_provider_id=(*CRM_IDS, None),
        started_at=(*timestamps, None),
        direction=("INBOUND", " outbound", None),
        duration_sec=(0, 61, -5, 2**31 - 1, None),
        tags=TAGS,
        script_name=("renewal", "SUPPORT", None),
        outcome=("UPSELL ", "DECLINED", None),
    )
    scores = _rows(
        rng,
        90,
        crm_provider_id=CRM_IDS,
        scored_at=timestamps,
        churn_probability=(
            0.0,
            0.15,
            0.35,
            0.6,
            0.61,
            1.0,
            -0.1,
            55.0,
            float("nan"),
            None,
        ),
    )
    return {
        "payments_raw": _payments(rng),
        "providers_raw": _with_near_duplicates(rng, providers, "provider_id"),
        "crm_providers": _crm_providers(rng),
        "crm_order_types": PROGRAMS,
        "export_files": exports,
        "ingestion_log": ingestion_log,
        "crm_activities": _assign_ids(activities, "activity_id"),
        "call_center_calls": _assign_ids(calls, "call_id"),
        "churn_scores": scores,
    }
