"""Builders for source test data. All names, addresses, phone numbers and IDs are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclemart.sources.schemas import (
    PAYMENT_FILE_COLUMNS,
    PROVIDER_FILE_COLUMNS,
    SCHEMAS,
)
from cyclemart.sources.tables import Sources, table_path

at = datetime.fromisoformat
on = date.fromisoformat


def payment(
    payment_id: str | None = "P1", updated_at: str | None = "2025-03-01", **values
) -> dict:
    """Build a raw payment row. Defaults to a $10 payment for provider D1 that passes all validation checks."""
    return {
        "payment_id": payment_id,
        "order_id": "O1",
        "provider_id": "D1",
        "payer_id": None,
        "created_at": "2024-01-01",
        "updated_at": updated_at,
        "payment_date": updated_at,
        "posting_date": None,
        "copay_amount": "4",
        "insurance_amount": "6",
        "total_amount": "10",
        "cost_amount": "7",
        "profit_amount": "3",
        "payer_type": "PATIENT",
        "payment_method": "CARD",
        "status": "CAPTURED",
        "is_refund": "false",
        "gcs_uri": "file-1",
    } | values


def provider(
    provider_id: str | None = "D1", updated_at: str | None = "2024-01-01", **values
) -> dict:
    """Build a raw provider row from the pharmacy system."""
    return {
        "provider_id": provider_id,
        "npi": "0000000001",
        "first_name": "Ada",
        "last_name": "Example",
        "city": "Sampleton",
        "state": "TX",
        "phone": None,
        "email": None,
        "is_active": "true",
        "created_at": "2024-01-01",
        "updated_at": updated_at,
        "gcs_uri": "file-2",
    } | values


def crm_row(
    updated_at: str,
    start: str | None,
    end: str | None = None,
    status: str = "ACTIVE",
    **values,
) -> dict:
    """Build a CRM record for provider C1 (same NPI as D1), enrolled in the quarterly program."""
    return {
        "crm_provider_id": "C1",
        "npi": "0000000001",
        "current_order_id": "Q",
        "current_cycle_start_date": start and on(start),
        "current_cycle_end_date": end and on(end),
        "current_subscription_status": status,
        "created_at": at("2024-01-01"),
        "updated_at": at(updated_at),
    } | values


PROGRAMS = [
    {
        "order_type_id": "Q",
        "program_name": " Quarterly ",
        "cycle_length_months": 3,
        "grace_period_days": 14,
    },
    {
        "order_type_id": "H",
        "program_name": "Half",
        "cycle_length_months": 6,
        "grace_period_days": None,
    },
    {
        "order_type_id": "X",
        "program_name": "",
        "cycle_length_months": None,
        "grace_period_days": 45,
    },
]

PAYMENT_HEADER = ",".join(PAYMENT_FILE_COLUMNS)
PROVIDER_HEADER = ",".join(PROVIDER_FILE_COLUMNS)


def csv_text(*rows: dict) -> str:
    """Serialize raw payment or provider rows as CSV text with a header."""
    columns = PAYMENT_FILE_COLUMNS if "payment_id" in rows[0] else PROVIDER_FILE_COLUMNS
    lines = [columns, *([row[name] or "" for name in columns] for row in rows)]
    return "".join(",".join(line) + "\n" for line in lines)


def export(name: str, content: str) -> dict:
    """Build a row representing a file on the export server."""
    return {
        "source_path": f"/out/{name}",
        "modified_at": at("2025-12-30T23:30"),
        "content": content,
    }


def attempt(
    name: str, status: str, started_at: str = "2025-12-30T23:45", **values
) -> dict:
    """Build an ingestion log row."""
    return {
        "source_path": f"/out/{name}",
        "status": status,
        "started_at": at(started_at),
    } | values


def _arrow_table(schema: str, rows: Sequence[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema or source table name. Omitted columns are null."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def sources(spark: SparkSession, **tables: Sequence[dict]) -> Sources:
    """Build in-memory sources. Omitted tables are empty, except ``crm_order_types``, which defaults to ``PROGRAMS``."""
    tables = {"crm_order_types": PROGRAMS} | tables
    return lambda name: make_df(spark, name, tables.get(name, []))


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _arrow_table(schema, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def write_batch(folder: Path, name: str, rows: Sequence[dict]) -> None:
    """Write a batch of rows for source table ``name`` as a new Parquet file in ``folder``."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        _arrow_table(SCHEMAS[name], rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
