"""The correction job: from export files that changed after loading to a restated payment fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cyclemart.functions.text import has_text
from cyclemart.ingestion.corrections import (
    ADOPTED,
    adopt_raw_tables,
    reload_changed_files,
)
from cyclemart.ingestion.deliveries import FILE_KINDS, PAYMENTS, PROVIDERS, FileKind
from cyclemart.ingestion.loading import rows_ingested
from cyclemart.marts.payment_fact import FACT, build_fact, compare_facts
from cyclemart.operators.joins import semi_join, anti_join
from cyclemart.sources.tables import Sources
from cyclemart.staging.payments import cast_payments
from cyclemart.staging.providers import known_provider_ids, stage_providers
from cyclemart.storage.merge import read_matching_rows, upsert
from cyclemart.storage.warehouse import Load, Warehouse

# The last load that made the fact agree with the raw tables. Later changes of those are still to do.
_RESTATED = "fact restated from the raw tables"


def _provider_ids(load: Load) -> DataFrame:
    """Stored, because the planner would size them by the raw table, and shuffle the payments to meet them."""
    return load.working_copies.materialize(
        known_provider_ids(stage_providers(load.read(PROVIDERS.raw_table)))
    )


def _restate_fact(load: Load) -> None:
    """Build anew the payments that gained or lost a raw row, and those whose provider appeared or vanished."""
    since = load.bookmark(_RESTATED)
    store = load.working_copies.materialize

    def touched(kind: FileKind, key: str) -> DataFrame:
        gained = rows_ingested(load, kind, since)
        lost = load.entries(kind.superseded, after=since)
        return gained.select(key).union(lost.select(key))

    known = _provider_ids(load)
    doubtful = touched(PROVIDERS, "provider_id").dropna()
    # What the fact would hold wrongly: no credit for a known provider, or credit for one that is gone.
    uncredited = semi_join(known, doubtful).select(
        "provider_id", lit(None).cast("string")
    )
    wrong = uncredited.union(
        anti_join(doubtful, known).select("provider_id", "provider_id")
    )
    miscredited = read_matching_rows(
        load, FACT, store(wrong.toDF("delivered_provider_id", "provider_id"))
    )

    ids = (
        touched(PAYMENTS, "payment_id")
        .filter(has_text("payment_id"))
        .union(miscredited.select("payment_id"))
    )
    ids = store(ids.distinct())
    upsert(
        load,
        FACT,
        store(
            build_fact(
                cast_payments(read_matching_rows(load, PAYMENTS.raw_table, ids)), known
            )
        ),
        ids,
    )
    load.set_bookmark(_RESTATED, load.id)


def reload_corrections(warehouse: Warehouse, source: Sources) -> DataFrame:
    """Reload the corrected export files, and return every payment with its ``reload_action``.

    The first run takes over the raw tables of ``source``. The fact then follows the corrected raw
    rows, so a payment may fall back to an older version or vanish. The vault is the record of what
    was delivered and keeps the replaced rows. Running the job again after a stop finishes what is left.
    """
    if not warehouse.bookmark(ADOPTED):
        with warehouse.load() as load:
            adopt_raw_tables(load, source)
            if not load.has(FACT):
                load.append(
                    FACT,
                    build_fact(
                        cast_payments(load.read(PAYMENTS.raw_table)),
                        _provider_ids(load),
                    ),
                )

    before = warehouse.snapshot()
    reload_changed_files(warehouse, source("export_files"), source("ingestion_log"))
    upstream = [
        table for kind in FILE_KINDS for table in (kind.raw_table, kind.superseded)
    ]
    if any(
        warehouse.partitions(table, after=warehouse.bookmark(_RESTATED))
        for table in upstream
    ):
        with warehouse.load() as load:
            _restate_fact(load)
    return compare_facts(before, warehouse, "reload_action")
