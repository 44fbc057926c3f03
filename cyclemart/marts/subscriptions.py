"""Subscription business rules: cycles, renewals, status, grace periods and churn.

``states`` are CRM versions that have both cycle dates, with ``ldts`` and the program's terms. They
can be the subscription satellite or all such versions: an unchanged version duplicates the
previous one, so the latest known state is the same and no change detection is needed.

Windows here run over a provider's start dates or months, so their size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    desc,
    greatest,
    isnull,
    lag,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
)

from cyclemart.functions.columns import alias_columns
from cyclemart.functions.dates import (
    days_between,
    truncate_to_month,
    timestamp_ntz_literal,
)
from cyclemart.functions.display import risk_band
from cyclemart.functions.money import safe_divide, sum_or_zero
from cyclemart.marts.activity import count_orders_since
from cyclemart.marts.payment_fact import attribute_to_providers
from cyclemart.operators.ranking import first_per_key
from cyclemart.operators.skew import find_hot_keys
from cyclemart.operators.snapshots import top_row_per_snapshot
from cyclemart.operators.timeline import OPEN_END, Timeline, as_of_join
from cyclemart.periods import CHURN_HORIZON_MONTHS

CYCLE_COLUMNS = (
    "crm_provider_id",
    "cycle_start_date",
    "cycle_end_date",
    "program_id",
    "cycle_length_months",
    "grace_period_days",
    "subscription_status",
    "cycle_number",
    "gap_days",
    "start_event",
)
STATUS_COLUMNS = (
    "crm_provider_id",
    "period_month",
    "snapshot_date",
    "program_id",
    "cycle_start_date",
    "cycle_end_date",
    "cycle_length_months",
    "grace_period_days",
    "days_to_cycle_end",
    "subscription_status",
    "is_in_grace_period",
    "churn_label",
)

# A subscription is at risk from this many days before its cycle ends.
AT_RISK_DAYS = 30


def _effective_date() -> Column:
    """Return the date a state takes effect: the later of its load date and its cycle start date."""
    return greatest(to_date("ldts"), "cycle_start_date")


def _month_before_snapshot() -> Column:
    return truncate_to_month(date_sub("snapshot_date", 1))


def _with_start_event(cycles: DataFrame) -> DataFrame:
    gap_days = days_between("previous.cycle_end_date", "cycle_start_date")
    start_event = (
        when(isnull("previous"), "NEW")
        .when(gap_days <= col("previous.grace_period_days"), "RENEWAL")
        .otherwise("REACTIVATED")
    )
    return cycles.withColumns({"gap_days": gap_days, "start_event": start_event})


def _number_cycles(cycles: DataFrame, key: Sequence[str]) -> DataFrame:
    cycle_window = Window.partitionBy(*key).orderBy("cycle_start_date")
    terms = struct(
        "program_id",
        "cycle_start_date",
        "cycle_end_date",
        "cycle_length_months",
        "grace_period_days",
    )
    sequence_cols = {
        "cycle_number": row_number().over(cycle_window).cast("bigint"),
        "previous": lag(terms).over(cycle_window),
    }
    return _with_start_event(cycles.withColumns(sequence_cols))


def cycles(states: DataFrame) -> DataFrame:
    """Return the latest version of each provider's cycles, numbered by start date, with the prior cycle in ``previous``.

    A subsequent cycle is a RENEWAL if it starts within the prior cycle's grace period, otherwise REACTIVATED.
    """
    latest_states = first_per_key(
        states, ["crm_provider_id", "cycle_start_date"], [desc("ldts")]
    )
    return _number_cycles(latest_states, ["crm_provider_id"])


def cycles_as_of(states: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return point-in-time ``cycles`` for each ``snapshot_date``."""
    cycle_key = ["crm_provider_id", "cycle_start_date"]
    latest_states = top_row_per_snapshot(
        states, cycle_key, _effective_date(), [desc("ldts")], snapshot_dates
    )
    return _number_cycles(latest_states, ["crm_provider_id", "snapshot_date"])


def with_status(states: DataFrame) -> DataFrame:
    """Derive each state's status, grace period flag and churn label as of its ``snapshot_date``.

    The recorded status is used only for cancellations and freezes. It goes stale when a cycle
    lapses, so ACTIVE and EXPIRED are derived from the dates.
    """
    recorded_status = col("subscription_status")
    days_left = days_between("snapshot_date", "cycle_end_date")
    is_cancelled = recorded_status == "CANCELLED"
    is_frozen = recorded_status == "FROZEN"
    is_past_grace = -days_left > col("grace_period_days")
    status = (
        when(is_cancelled | is_frozen, recorded_status)
        .when(days_left >= 0, "ACTIVE")
        .otherwise("EXPIRED")
    )
    churn_label = (
        when(is_cancelled | is_past_grace, "CHURNED")
        .when(is_frozen | (days_left <= AT_RISK_DAYS), "AT_RISK")
        .otherwise("ACTIVE")
    )
    return states.withColumns(
        {
            "period_month": _month_before_snapshot(),
            "days_to_cycle_end": days_left,
            "subscription_status": status,
            "is_in_grace_period": (days_left <= 0) & ~is_past_grace,
            "churn_label": churn_label,
        }
    )


def status_as_of(states: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return each provider's subscription status as of each ``snapshot_date``, including churned providers."""
    return with_status(
        top_row_per_snapshot(
            states,
            ["crm_provider_id"],
            _effective_date(),
            [desc("ldts")],
            snapshot_dates,
        )
    )


def status_with_start_event(
    states: DataFrame, close_dates: Sequence[date]
) -> DataFrame:
    """Return ``status_as_of`` for the monthly ``close_dates``, with each current cycle's ``start_event`` as in ``cycles``.

    Both need only a cycle's latest state per month, so they are computed in one pass by provider, without a join.
    """
    states_with_month = states.withColumn("recorded_month", truncate_to_month("ldts"))
    monthly_states = first_per_key(
        states_with_month,
        ["crm_provider_id", "cycle_start_date", "recorded_month"],
        [desc("ldts")],
    )
    cycle_window = Window.partitionBy("crm_provider_id").orderBy(
        unix_date("cycle_start_date")
    )
    latest_state = F.max(
        struct("cycle_start_date", "ldts", "cycle_end_date", "grace_period_days")
    )
    prev_cycle = latest_state.over(
        cycle_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return status_as_of(
        _with_start_event(monthly_states.withColumn("previous", prev_cycle)),
        close_dates,
    )


def with_churn_outcome(monthly_status: DataFrame) -> DataFrame:
    """Add ``churned_next_3m``: whether any of the provider's next three monthly rows is CHURNED."""
    horizon_window = (
        Window.partitionBy("crm_provider_id")
        .orderBy("snapshot_date")
        .rowsBetween(1, CHURN_HORIZON_MONTHS)
    )
    return monthly_status.withColumn(
        "churned_next_3m",
        count_if(col("churn_label") == "CHURNED").over(horizon_window) > 0,
    )


def scores_as_of(scores: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return each provider's latest valid external score and risk band before each ``snapshot_date``, with no age limit."""
    valid_scores = scores.filter(col("churn_probability").between(0, 1)).drop(
        "model_version"
    )
    latest_first = [desc("scored_at"), desc("churn_probability")]
    latest_scores = top_row_per_snapshot(
        valid_scores,
        ["crm_provider_id"],
        to_date("scored_at"),
        latest_first,
        snapshot_dates,
    )
    band = risk_band("churn_probability")
    return latest_scores.withColumns(
        {"period_month": _month_before_snapshot(), "churn_probability_band": band}
    )


def cycle_totals(
    numbered_cycles: DataFrame, subscribers: DataFrame, activity: DataFrame
) -> DataFrame:
    """Aggregate payments, orders, revenue, cost and profit per cycle. A payment in overlapping cycles counts in each."""
    group_cols = [
        "provider_id",
        "cycle_start_date",
        "cycle_end_date",
        "cycle_number",
        "program_id",
    ]
    provider_cycles = numbered_cycles.join(
        subscribers.select("crm_provider_id", "provider_id"), "crm_provider_id"
    )
    payment_date = col("payment_date")
    join_condition = (
        (col("provider_id") == col("paid_provider_id"))
        & (payment_date >= col("cycle_start_date"))
        & (payment_date < col("cycle_end_date"))
    )
    agg_exprs = alias_columns(
        payments_count=sum_or_zero("payments_count"),
        orders_count=count_orders_since("cycle_start_date"),
        **{
            name: sum_or_zero(name)
            for name in ("revenue_total", "cost_total", "profit_total")
        },
    )
    return (
        provider_cycles.select(*group_cols)
        .join(
            activity.withColumnRenamed("provider_id", "paid_provider_id"),
            join_condition,
            "left",
        )
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .withColumn("profit_margin", safe_divide("profit_total", "revenue_total"))
    )


def join_state_at_payment(
    payments: DataFrame,
    provider_ids: DataFrame,
    subscribers: DataFrame,
    changes: Timeline,
    *,
    keys_like: DataFrame,
) -> DataFrame:
    """As-of join each payment to its provider's subscription ``changes``. State columns are null if none matches.

    As in the fact table, ``provider_id`` is null unless it is in ``provider_ids``. Hot keys are detected
    from ``keys_like``, a DataFrame that is cheaper to scan and has a similar provider distribution.
    """
    state_cols = ["valid_from", "program_id", "cycle_start_date", "subscription_status"]
    id_mapping = provider_ids.join(
        subscribers.select("provider_id", "crm_provider_id"), "provider_id", "left"
    )
    history = changes.rows.withColumnRenamed(changes.time, "valid_from")
    states = history.join(id_mapping, "crm_provider_id").select(
        "provider_id", *state_cols
    )
    # The validity intervals are contiguous, so the only upper bound to check is the last one's OPEN_END.
    paid_at = when(
        col("payment_datetime") < timestamp_ntz_literal(OPEN_END),
        col("payment_datetime"),
    )
    attributed = attribute_to_providers(
        payments, id_mapping, keys_like=keys_like
    ).select(
        "payment_id",
        "provider_id",
        "payment_datetime",
        "total_amount",
        "crm_provider_id",
        paid_at.alias("paid_at"),
    )
    hot_keys = find_hot_keys(keys_like, "provider_id") + (
        [] if changes.hot is None else find_hot_keys(states, "provider_id")
    )
    return as_of_join(
        attributed, states, "provider_id", "paid_at", "valid_from", hot_keys
    ).drop("paid_at")
