"""Stage CRM activities and call center calls. Rows with the same ID are exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date, when

from cyclemart.functions.columns import all_not_null, alias_columns
from cyclemart.functions.text import normalize_code, has_tag


def clean_activities(raw_df: DataFrame) -> DataFrame:
    """Clean activities that have a CRM provider ID and a timestamp, dropping their notes.

    Duplicates are retained so that this also works on streaming DataFrames.
    """
    return raw_df.filter(all_not_null("crm_provider_id", "occurred_at")).select(
        "activity_id",
        "crm_provider_id",
        *alias_columns(
            activity_date=to_date("occurred_at"),
            activity_type=normalize_code("activity_type"),
            due_date=to_date("due_at"),
            completed_date=to_date("completed_at"),
            is_failed_renewal=has_tag("tags", "renewal_failed"),
        ),
    )


def clean_calls(raw_df: DataFrame) -> DataFrame:
    """Clean calls that have a CRM provider ID and a start time. Negative durations become null; duplicates are retained."""
    duration = col("duration_sec").cast("bigint")
    return raw_df.filter(all_not_null("crm_provider_id", "started_at")).select(
        "call_id",
        "crm_provider_id",
        *alias_columns(
            call_date=to_date("started_at"),
            direction=normalize_code("direction"),
            duration_sec=when(duration >= 0, duration),
            is_issue=has_tag("tags", "issue", "complaint"),
            is_retention_script=normalize_code("script_name").isin(
                "RENEWAL", "RETENTION"
            ),
            is_successful_renewal=normalize_code("outcome").isin("RENEWED", "UPSELL"),
        ),
    )
