"""Register warehouse tables in the Spark catalog for SQL users and BI tools.

Each table is exposed as a view that filters an external table down to its published partitions.
The view is replaced in a single statement, so readers never see a partial load.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cyclemart.storage.table import LOAD_ID, NULL_PARTITION, UNPARTITIONED, Table

Folders = Sequence[tuple[str, str]]


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


class Database:
    """Catalog database ``name`` for the warehouse at ``root``. It holds only metadata and owns no data files."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot name a database")
        self.name = name
        self._spark = spark
        self._root = root
        self._shown: dict[str, object] = {}

    def create(self) -> None:
        """Create the database if it does not exist."""
        location = f"{self._root}/_catalog"
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {{folder}}",
            folder=location,
        )

    def table(self, name: str) -> DataFrame:
        """Return the named table or view as a DataFrame."""
        return self._spark.table(f"{self.name}.{name}")

    def shorten(self, name: str) -> None:
        """Create a temporary view so that this session can query ``name`` without the database qualifier."""
        self._spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {self.name}.{name}"
        )

    def shows(self, table: Table, schema: StructType, partitions: Folders) -> bool:
        """Return whether this instance has already registered the table with this schema and these partitions."""
        return self._shown.get(table.name) == (schema, partitions)

    def name_table(self, table: Table, schema: StructType, partitions: Folders) -> None:
        """Register the table as a view over ``partitions``.

        If a non-view object already has the name, raise an error and leave that object unchanged.
        """
        sql = self._spark.sql
        schema_ddl = schema.toDDL()
        partition_column = table.partition_by
        external_table = f"{self.name}.{table.name}_files_{hashlib.md5((self._root + schema_ddl).encode()).hexdigest()[:8]}"
        sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({schema_ddl}, {LOAD_ID} string) USING parquet"
            f" PARTITIONED BY ({', '.join(filter(None, (LOAD_ID, partition_column)))}) LOCATION {{folder}}",
            folder=table.folder(self._root),
        )
        if partitions:
            sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(_partition_spec(partition_column, *values) for values in partitions)}"
            )
        partition_expr = (
            f"{LOAD_ID} || coalesce(string({partition_column}), '{NULL_PARTITION}')"
            if partition_column
            else LOAD_ID
        )
        published_values = (
            ", ".join(f"'{load_id}{partition}'" for load_id, partition in partitions)
            or "NULL"
        )
        self.name_view(
            table.name,
            f"SELECT * EXCEPT ({LOAD_ID}) FROM {external_table} WHERE {partition_expr} IN ({published_values})",
        )
        self._shown[table.name] = (schema, partitions)

    def name_view(self, name: str, query: str) -> None:
        """Create or replace view ``name`` from ``query``, substituting this database's name for ``$db``."""
        if self._shown.get(name) != query:
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {self.name}.{name} AS {query.replace('$db', self.name)}"
            )
            self._shown[name] = query


def _partition_spec(column: str | None, load_id: str, partition: str) -> str:
    month_clause = {UNPARTITIONED: "", NULL_PARTITION: f", {column} = null"}.get(
        partition, f", {column} = '{partition}'"
    )
    return f"PARTITION ({LOAD_ID} = '{load_id}'{month_clause})"
