"""Explicit schemas for all source tables. Keys are strings because an NPI can have leading zeros."""

from __future__ import annotations

from collections.abc import Sequence

# Payment file columns, in header order.
PAYMENT_FILE_COLUMNS = (
    "payment_id",
    "order_id",
    "created_at",
    "updated_at",
    "payment_date",
    "posting_date",
    "copay_amount",
    "insurance_amount",
    "total_amount",
    "cost_amount",
    "profit_amount",
    "payer_type",
    "provider_id",
    "payment_method",
    "status",
    "is_refund",
    "payer_id",
)

# Provider file columns, in header order.
PROVIDER_FILE_COLUMNS = (
    "provider_id",
    "npi",
    "first_name",
    "last_name",
    "city",
    "state",
    "phone",
    "email",
    "is_active",
    "created_at",
    "updated_at",
)


def string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    "payments_raw": string_schema([*PAYMENT_FILE_COLUMNS, "gcs_uri"]),
    "providers_raw": string_schema([*PROVIDER_FILE_COLUMNS, "gcs_uri"]),
    "export_files": "source_path string, modified_at timestamp_ntz, content string",
    "ingestion_log": """
        file_type string, file_date date, source_system string, source_path string,
        gcs_uri string, gcs_generation bigint, gcs_md5 string, gcs_size_bytes bigint,
        target_dataset string, target_table string, load_job_id string,
        started_at timestamp_ntz, finished_at timestamp_ntz, status string, error_message string""",
    "crm_providers": """
        crm_provider_id string, npi string, first_name string, last_name string, city string, state string,
        email string, phone string, current_order_id string,
        current_cycle_start_date date, current_cycle_end_date date, current_subscription_status string,
        is_frozen boolean, frozen_from_date date, frozen_to_date date,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "crm_order_types": """
        order_type_id string, order_type string, program_name string, cycle_length_months int,
        program_category string, grace_period_days int, is_auto_renew boolean, is_active boolean,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "crm_activities": """
        activity_id bigint, crm_provider_id string, activity_type string,
        occurred_at timestamp_ntz, due_at timestamp_ntz, completed_at timestamp_ntz,
        tags array<string>, note string""",
    "call_center_calls": """
        call_id bigint, crm_provider_id string, started_at timestamp_ntz, direction string,
        duration_sec int, tags array<string>, script_name string, outcome string""",
    "churn_scores": "crm_provider_id string, scored_at timestamp_ntz, model_version string, churn_probability double",
}
