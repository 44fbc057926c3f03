"""Data Vault table definitions. To add a hub, link or satellite, declare it here and add it to its feed.

The load date, ``ldts``, is the record's update time in the source rather than its arrival time, so
the resulting history is the same regardless of delivery delays.

Payment tables are partitioned by home month: the month of the payment's ``ldts`` in its hub.
All rows of a payment stay in that partition permanently, so a load looks up its payments' home
months in the narrow hub table and prunes all other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, equal_null, lit, when

from cyclemart.functions.hashing import hash_diff, hash_key
from cyclemart.staging import crm, payments, providers
from cyclemart.storage.table import Table

PAYMENT_SOURCE = "pharmacy/payments"
PROVIDER_SOURCE = "pharmacy/providers"
CRM_SOURCE = "crm/providers"

HOME_MONTH = "home_month"

# Identifies the load that wrote a satellite or ledger row.
LOAD_NUMBER = "load_number"

# During a load, flags the versions of entities that have no stored rows yet.
IS_NEW_ENTITY = "is_new_entity"

# Input columns of each hash key and each hashdiff.
BUSINESS_KEYS = {
    "hk_payment_h": ("payment_id",),
    "hk_order_h": ("order_id",),
    "hk_provider_h": ("provider_id",),
    "hk_crm_provider_h": ("crm_provider_id",),
    "hk_program_h": ("program_id",),
    "hk_payment_order_l": ("payment_id", "order_id"),
    "hk_payment_provider_l": ("payment_id", "provider_id"),
    "hk_payment_payer_l": ("payment_id", "payer_id"),
    "hk_provider_order_l": ("crm_provider_id", "program_id"),
}
PAYLOADS = {
    "hd_payment_financials_s": payments.AMOUNT_COLUMNS,
    "hd_payment_context_s": (
        "payment_date",
        "posting_date",
        "status",
        "payment_method",
        "payer_type",
        "is_refund",
    ),
    "hd_payment_technical_s": ("created_at", "gcs_uri"),
    "hd_provider_profile_s": providers.PROFILE_COLUMNS,
}
_TYPED_COLUMNS = (
    *payments.TIME_COLUMNS,
    *payments.AMOUNT_COLUMNS,
    "is_refund",
    "is_active",
)


@cache
def vault_column(name: str, record_source: str) -> Column:
    """Build the expression for a vault column: a hash, ``ldts``, ``rsrc`` or a pass-through source column."""
    if name in BUSINESS_KEYS:
        return hash_key(BUSINESS_KEYS[name]).alias(name)
    if name in PAYLOADS:
        return hash_diff(PAYLOADS[name], _TYPED_COLUMNS).alias(name)
    if name == "rsrc":
        return lit(record_source).alias(name)
    return col("updated_at").alias(name) if name == "ldts" else col(name)


@dataclass(frozen=True)
class KeyTable:
    """A hub or link, with one row per business key. A link's own hash key precedes those of its hubs.

    Only versions that satisfy the SQL predicate ``only_if`` are loaded. If it is unset, versions
    must have an update timestamp and no blank business key columns.
    """

    name: str
    hash_keys: tuple[str, ...]
    record_source: str
    only_if: str | None = None
    partition_by: str | None = None

    @property
    def business_key(self) -> tuple[str, ...]:
        return BUSINESS_KEYS[self.hash_keys[0]]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.hash_keys, *self.business_key, "ldts", "rsrc")

    @property
    def table(self) -> Table:
        return Table(self.name, partition_by=self.partition_by)


@dataclass(frozen=True)
class Satellite:
    """The history of an ``entity``, with one row of ``columns`` per change in the ``tracked`` columns.

    If ``only_if`` is set, only versions where that column is true are considered. ``derived`` columns
    are computed from the current row and ``previous``, the prior version's tracked values.
    """

    name: str
    entity: str
    record_source: str
    tracked: tuple[str, ...]
    columns: tuple[str, ...]
    only_if: str | None = None
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def change_hashes(self) -> list[str]:
        """The satellite's hashdiff columns, if any."""
        return [name for name in self.columns if name in PAYLOADS]

    @property
    def change_flag(self) -> str:
        """The name of the column that flags versions to store in this satellite."""
        return f"changes_{self.name}"

    @property
    def table(self) -> Table:
        """The table of all inserted rows. The view named after the satellite excludes tombstoned rows."""
        return Table(f"{self.name}_inserts", partition_by=self.partition_by)

    @property
    def withdrawals(self) -> Table:
        """The tombstone table, holding the entity key, ``ldts`` and load number of each invalidated row."""
        return Table(f"{self.name}_withdrawals")


@dataclass(frozen=True)
class Feed:
    """The tables populated from one source. Later loads of a warehouse may add tables but cannot omit any.

    The ``ledger`` holds the deduplicated row for every version, including versions with no changes.
    The satellites need these because a late-arriving version can turn such a row into a change.
    The first entry in ``key_tables`` is the entity's hub.
    """

    ledger: Table
    rival_order: Callable[[], list[Column]]
    key_tables: tuple[KeyTable, ...]
    satellites: tuple[Satellite, ...]

    @property
    def parts(self) -> tuple[KeyTable | Satellite, ...]:
        return (*self.key_tables, *self.satellites)

    def only(self, *specs: KeyTable | Satellite) -> Feed:
        """Return a copy of the feed restricted to the entity's hub and the given tables."""
        key_tables = tuple(
            spec for spec in self.key_tables if spec in (self.key_tables[0], *specs)
        )
        return replace(
            self,
            key_tables=key_tables,
            satellites=tuple(spec for spec in self.satellites if spec in specs),
        )


def _payment_satellite(name: str, hashdiff_col: str) -> Satellite:
    columns = (
        "hk_payment_h",
        "payment_id",
        "ldts",
        "rsrc",
        hashdiff_col,
        *PAYLOADS[hashdiff_col],
    )
    return Satellite(
        name,
        "payment_id",
        PAYMENT_SOURCE,
        PAYLOADS[hashdiff_col],
        columns,
        partition_by=HOME_MONTH,
    )


def _payment_link(name: str, *hash_keys: str) -> KeyTable:
    return KeyTable(name, hash_keys, PAYMENT_SOURCE, partition_by=HOME_MONTH)


def _subscription_event() -> Column:
    status = col("subscription_status")
    previous_status = col("previous.subscription_status")
    return (
        when(~equal_null("cycle_start_date", "previous.cycle_start_date"), "OPEN")
        .when(status.eqNullSafe(previous_status), "CHANGE")
        .when(status == "CANCELLED", "CANCEL")
        .when(status == "FROZEN", "PAUSE")
        .when((status == "ACTIVE") & (previous_status == "FROZEN"), "RESUME")
        .otherwise("CHANGE")
    )


HUB_PAYMENT = KeyTable("hub_payment", ("hk_payment_h",), PAYMENT_SOURCE)
HUB_ORDER = KeyTable("hub_order", ("hk_order_h",), PAYMENT_SOURCE)
HUB_PROVIDER = KeyTable("hub_provider", ("hk_provider_h",), PROVIDER_SOURCE)
HUB_CRM_PROVIDER = KeyTable(
    "hub_crm_provider",
    ("hk_crm_provider_h",),
    CRM_SOURCE,
    "crm_provider_id IS NOT NULL",
)
HUB_PROGRAM = KeyTable(
    "hub_program", ("hk_program_h",), CRM_SOURCE, "program_id IS NOT NULL"
)

LINK_PAYMENT_ORDER = _payment_link(
    "link_payment_order", "hk_payment_order_l", "hk_payment_h", "hk_order_h"
)
LINK_PAYMENT_PROVIDER = _payment_link(
    "link_payment_provider", "hk_payment_provider_l", "hk_payment_h", "hk_provider_h"
)
LINK_PAYMENT_PAYER = _payment_link(
    "link_payment_payer", "hk_payment_payer_l", "hk_payment_h"
)
LINK_PROVIDER_ORDER = KeyTable(
    "link_provider_order",
    ("hk_provider_order_l",),
    CRM_SOURCE,
    only_if="is_known_program",
)

SAT_FINANCIALS = _payment_satellite("sat_payment_financials", "hd_payment_financials_s")
SAT_CONTEXT = _payment_satellite("sat_payment_context", "hd_payment_context_s")
SAT_TECHNICAL = _payment_satellite("sat_payment_technical", "hd_payment_technical_s")

# A link only records that a relationship existed. This satellite tracks a payment's order and provider
# over time; the hash of a blank id matches no link row.
SAT_ASSIGNMENT = Satellite(
    "sat_payment_assignment",
    "payment_id",
    PAYMENT_SOURCE,
    tracked=("order_id", "provider_id"),
    columns=(
        "hk_payment_h",
        "payment_id",
        "ldts",
        "rsrc",
        "hk_payment_order_l",
        "hk_payment_provider_l",
    ),
    partition_by=HOME_MONTH,
)

SAT_PROFILE = Satellite(
    "sat_provider_profile",
    "provider_id",
    PROVIDER_SOURCE,
    tracked=providers.PROFILE_COLUMNS,
    columns=(
        "hk_provider_h",
        "provider_id",
        "ldts",
        "hd_provider_profile_s",
        *providers.PROFILE_COLUMNS,
    ),
)

SUBSCRIPTION_STATE = (
    "program_id",
    "cycle_start_date",
    "cycle_end_date",
    "subscription_status",
    "frozen_from_date",
    "frozen_to_date",
)
SAT_SUBSCRIPTION = Satellite(
    "sat_provider_subscription",
    "crm_provider_id",
    CRM_SOURCE,
    tracked=SUBSCRIPTION_STATE,
    columns=(
        "crm_provider_id",
        "ldts",
        *SUBSCRIPTION_STATE,
        *crm.PROGRAM_TERMS,
        "event",
    ),
    only_if="has_cycle",
    derived={"event": _subscription_event},
)

PAYMENT_FEED = Feed(
    Table("ledger_payment_versions", key=payments.VERSION_KEY, partition_by=HOME_MONTH),
    payments.rival_order,
    (
        HUB_PAYMENT,
        HUB_ORDER,
        LINK_PAYMENT_ORDER,
        LINK_PAYMENT_PROVIDER,
        LINK_PAYMENT_PAYER,
    ),
    (SAT_FINANCIALS, SAT_CONTEXT, SAT_TECHNICAL, SAT_ASSIGNMENT),
)
PROVIDER_FEED = Feed(
    Table("ledger_provider_versions", key=providers.VERSION_KEY),
    providers.rival_order,
    (HUB_PROVIDER,),
    (SAT_PROFILE,),
)
SUBSCRIPTION_FEED = Feed(
    Table("ledger_subscription_versions", key=crm.VERSION_KEY),
    crm.subscription_rival_order,
    (HUB_CRM_PROVIDER, LINK_PROVIDER_ORDER),
    (SAT_SUBSCRIPTION,),
)

# The payment tables that hold a payment's keys, amounts, context and lineage.
CORE_PAYMENT_FEED = PAYMENT_FEED.only(
    HUB_PAYMENT,
    HUB_ORDER,
    LINK_PAYMENT_ORDER,
    LINK_PAYMENT_PROVIDER,
    SAT_FINANCIALS,
    SAT_CONTEXT,
    SAT_TECHNICAL,
)

# Staged payment rows excluded from the ledger because their id or update timestamp is missing.
KEYLESS_VERSIONS = Table(
    "keyless_payment_versions",
    payments.VERSION_KEY,
    partition_by="update_month",
    dated_by="updated_at",
)

# The program terms last used to compute the subscription satellite.
STATED_TERMS = Table("stated_program_terms")

PAYMENT_QUARANTINE = Table("quarantine_payments")
PROVIDER_QUARANTINE = Table("quarantine_providers")
