"""Cast and deduplicate raw payments.

A version is identified by ``payment_id`` and ``updated_at``. Exports overlap and are resent, so a
version can arrive multiple times, sometimes with conflicting values. ``rival_order`` defines a total
order over these duplicates, making deduplication deterministic regardless of input order or batching.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    concat,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from cyclemart.functions.columns import ascending_nulls_last
from cyclemart.functions.parsing import (
    is_readable_time,
    parse_amount,
    parse_flag,
    parse_time,
)
from cyclemart.functions.text import blank_to_null, has_text
from cyclemart.operators.ranking import first_of_few, first_per_key
from cyclemart.operators.snapshots import top_row_per_snapshot
from cyclemart.operators.timeline import Timeline
from cyclemart.sources.schemas import PAYMENT_FILE_COLUMNS

TIME_COLUMNS = ("created_at", "updated_at", "payment_date", "posting_date")
AMOUNT_COLUMNS = (
    "copay_amount",
    "insurance_amount",
    "total_amount",
    "cost_amount",
    "profit_amount",
)
CODE_COLUMNS = ("payer_type", "payment_method", "status")
PAYMENT_COLUMNS = (
    "payment_id",
    "order_id",
    "provider_id",
    *TIME_COLUMNS,
    *AMOUNT_COLUMNS,
    *CODE_COLUMNS,
    "is_refund",
    "gcs_uri",
    "payer_id",
)

# ``arrival`` orders files ingested by this library by load, then by path. It is null for
# pre-existing rows, so those sort first.
TYPED_COLUMNS = (*PAYMENT_COLUMNS, "arrival")

VERSION_KEY = ("payment_id", "updated_at")

_FOREIGN_KEYS = ("order_id", "provider_id", "payer_id")
_TIE_BREAKERS = (
    "gcs_uri",
    "order_id",
    "provider_id",
    "payment_date",
    "posting_date",
    *AMOUNT_COLUMNS,
    *CODE_COLUMNS,
    "is_refund",
    "payer_id",
)


@cache
def conversions() -> dict[str, Column]:
    """Return the expressions that parse raw strings, keyed by column. A null refund flag defaults to false."""
    return {
        **{name: parse_time(name) for name in TIME_COLUMNS},
        **{name: parse_amount(name) for name in AMOUNT_COLUMNS},
        "is_refund": parse_flag(coalesce("is_refund", lit("false"))),
    }


def rival_order(needed: Collection[str] = PAYMENT_COLUMNS) -> list[Column]:
    """Return the sort order for duplicates of a version: latest ``created_at``, earliest file, then lowest values.

    Tie-breakers stop at the last ``needed`` column, since rows tied up to that point are equivalent
    for the caller. The remaining columns are pruned and never read, cast or shuffled.
    """
    last_index = max(
        (index for index, name in enumerate(_TIE_BREAKERS) if name in needed), default=0
    )
    provenance_order = [
        desc_nulls_last("created_at"),
        isnull("gcs_uri"),
        asc_nulls_first("arrival"),
    ]
    return [*provenance_order, *ascending_nulls_last(_TIE_BREAKERS[: last_index + 1])]


def latest_version_order(needed: Collection[str] = PAYMENT_COLUMNS) -> list[Column]:
    """Return the sort order that ranks a payment's latest version first, breaking ties with ``rival_order``."""
    return [desc_nulls_last("updated_at"), *rival_order(needed)]


def has_version_key() -> Column:
    """Return a predicate matching raw rows with a non-blank ``payment_id`` and a parseable ``updated_at``."""
    return has_text("payment_id") & is_readable_time("updated_at")


def cast_payments(raw_df: DataFrame) -> DataFrame:
    """Cast the timestamps, amounts and refund flag of every raw row. Unparseable values become null."""
    arrival = (
        concat("load_job_id", "source_path")
        if "load_job_id" in raw_df.columns
        else lit(None).cast("string")
    )
    return raw_df.withColumns({**conversions(), "arrival": arrival}).select(
        *TYPED_COLUMNS
    )


def deduplicate_versions(typed_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per version. Null IDs and timestamps are grouped like any other key value."""
    return first_per_key(typed_df, VERSION_KEY, rival_order()).drop("arrival")


def nullify_blank_ids(
    deduped_df: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS
) -> DataFrame:
    """Select ``columns``, converting blank foreign keys to null. Must run after duplicates have been ranked."""
    return deduped_df.select(
        *[
            blank_to_null(name).alias(name) if name in _FOREIGN_KEYS else name
            for name in columns
        ]
    )


def version_timeline(typed_df: DataFrame, columns: Sequence[str]) -> Timeline:
    """Build a timeline of all versions with a valid key, selecting the key and ``columns``."""
    timeline = Timeline.of(
        typed_df.filter(has_text("payment_id")), *VERSION_KEY, rival_order(columns)
    )
    return timeline.transform(
        lambda df: nullify_blank_ids(df, list(dict.fromkeys([*VERSION_KEY, *columns])))
    )


def select_latest_rows(
    typed_df: DataFrame, needed: Collection[str] = PAYMENT_COLUMNS
) -> DataFrame:
    """Return the top-ranked row of each payment's latest version, with values unchanged, using a single shuffle."""
    deduplicate = first_of_few if set(needed) >= set(PAYMENT_COLUMNS) else first_per_key
    # Null timestamps sort last; filtering them after deduplication avoids parsing every timestamp twice.
    latest_df = deduplicate(
        typed_df.filter(has_text("payment_id")),
        ["payment_id"],
        latest_version_order(needed),
    )
    return latest_df.filter(isnotnull("updated_at"))


def current_versions(typed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each payment's latest version, regardless of arrival order."""
    return nullify_blank_ids(select_latest_rows(typed_df, columns), columns)


def versions_as_of(
    typed_df: DataFrame, snapshot_dates: Sequence[date], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each payment's latest version strictly before each ``snapshot_date``."""
    valid_df = typed_df.filter(has_text("payment_id"))
    as_of_df = top_row_per_snapshot(
        valid_df,
        ["payment_id"],
        to_date("updated_at"),
        latest_version_order(columns),
        snapshot_dates,
    )
    return nullify_blank_ids(as_of_df, [*columns, "snapshot_date"])


def rows_missing_key(raw_df: DataFrame) -> DataFrame:
    """Return raw rows without a valid version key, with their original values and the reason in ``error``."""
    error = when(~has_text("payment_id"), "payment_id is missing").when(
        ~is_readable_time("updated_at"), "updated_at is missing or unreadable"
    )
    return raw_df.select(*PAYMENT_FILE_COLUMNS, "gcs_uri", error.alias("error")).filter(
        isnotnull("error")
    )
