"""Retention analytics: cohort retention, program transitions, churn score calibration and outreach outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    lead,
    lit,
    row_number,
    unix_date,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.functions.dates import days_between
from cyclemart.operators.joins import union_all

# A contact counts as outreach for a cycle if it occurs within this many days before the cycle end date.
OUTREACH_WINDOW_DAYS = 30


def compute_retention_curves(monthly_status_df: DataFrame) -> DataFrame:
    """Compute monthly provider retention for cohorts defined by first month and first cycle length.

    Reactivated providers count as retained again, so a curve may rise.
    """
    provider_window = Window.partitionBy("crm_provider_id").orderBy("period_month")
    # A provider's monthly rows have no gaps, so the zero-based row number is its tenure in months.
    cohort_cols = {
        "cohort_month": first("period_month").over(provider_window),
        "cycle_length_months": first("cycle_length_months").over(provider_window),
        "months_since": row_number().over(provider_window) - 1,
    }
    retained_count = count_if(col("churn_label") != "CHURNED")
    metrics = alias_columns(
        cohort_size=count("*"),
        retained_count=retained_count,
        retention_rate=retained_count / count("*"),
    )
    return (
        monthly_status_df.withColumns(cohort_cols).groupBy(*cohort_cols).agg(*metrics)
    )


def calibration(
    outcomes_df: DataFrame, monthly_scores_df: DataFrame, last_snapshot: date
) -> DataFrame:
    """Compare predicted and observed churn per risk band for providers not churned as of the snapshot.

    ``last_snapshot`` is the latest snapshot date whose outcome is fully observed.
    """
    join_keys = ["crm_provider_id", "snapshot_date"]
    eligible_df = outcomes_df.filter(
        (col("snapshot_date") <= last_snapshot) & (col("churn_label") != "CHURNED")
    )
    label = col("churned_next_3m").cast("int")
    metrics = alias_columns(
        cases_count=count("*"),
        churned_count=count_if("churned_next_3m"),
        observed_rate=avg(label),
        mean_probability=avg("churn_probability"),
        brier_score=avg((col("churn_probability") - label) ** 2),
    )
    scored_df = eligible_df.select(*join_keys, "churned_next_3m").join(
        monthly_scores_df, join_keys
    )
    return scored_df.groupBy("churn_probability_band").agg(*metrics)


def compute_program_transitions(cycles_df: DataFrame) -> DataFrame:
    """Compute transition counts and the average gap in days for each pair of consecutive programs.

    ``share_of_program`` is the pair's share of all transitions from ``from_program_id``.
    """
    event = col("start_event")
    transition_cols = alias_columns(
        from_program_id=col("previous.program_id"), to_program_id=col("program_id")
    )
    metrics = alias_columns(
        cycles_count=count("*"),
        renewals_count=count_if(event == "RENEWAL"),
        reactivations_count=count_if(event == "REACTIVATED"),
        avg_gap_days=avg("gap_days"),
    )
    share = col("cycles_count") / F.sum("cycles_count").over(
        Window.partitionBy("from_program_id")
    )
    return (
        cycles_df.filter(event != "NEW")
        .groupBy(*transition_cols)
        .agg(*metrics)
        .withColumn("share_of_program", share)
    )


def compute_outreach_outcomes(
    cycles_df: DataFrame,
    activities_df: DataFrame,
    calls_df: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Compute renewal rates per program, with and without a retention call or meeting before cycle end.

    Cycles whose grace period has not ended before ``as_of_date`` have no final outcome and are excluded. Contacts
    are deduplicated by day and unioned with the cycle end dates, so the number of days bounds each window's size.
    """
    next_event = lead("start_event").over(
        Window.partitionBy("crm_provider_id").orderBy("cycle_start_date")
    )
    is_outcome_known = days_between("cycle_end_date", lit(as_of_date)) > col(
        "grace_period_days"
    )
    cycle_end_cols = alias_columns(
        day=col("cycle_end_date"),
        was_renewed=next_event.eqNullSafe("RENEWAL"),
        is_decided=is_outcome_known,
    )
    meetings_df = activities_df.filter("activity_type = 'MEETING'")
    contacts_by_flag = {
        "had_retention_call": calls_df.filter("is_retention_script").selectExpr(
            "crm_provider_id", "call_date AS day"
        ),
        "had_meeting": meetings_df.selectExpr(
            "crm_provider_id", "activity_date AS day"
        ),
    }
    contact_day_dfs = [
        df.distinct().withColumn(flag, lit(True))
        for flag, df in contacts_by_flag.items()
    ]
    lookback_window = (
        Window.partitionBy("crm_provider_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-OUTREACH_WINDOW_DAYS, -1)
    )
    renewed_count = count_if("was_renewed")
    return (
        union_all(
            [
                cycles_df.select("crm_provider_id", "program_id", *cycle_end_cols),
                *contact_day_dfs,
            ]
        )
        .withColumns(
            {flag: count(flag).over(lookback_window) > 0 for flag in contacts_by_flag}
        )
        .filter("is_decided")
        .groupBy("program_id", *contacts_by_flag)
        .agg(
            *alias_columns(
                cycles_count=count("*"),
                renewed_count=renewed_count,
                renewal_rate=renewed_count / count("*"),
            )
        )
    )
