"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so a load writes to new directories, ``<root>/<table>/load_id=<id>``,
and then commits them all with one small manifest in ``<root>/_loads`` that lists the directories of
each partition. Readers see the state either before or after a load, and a read is a plain scan. A
load that fails partway leaves only unreferenced directories, so it is always safe to retry. Data
files are never modified or deleted.

A warehouse supports a single writer at a time; a concurrent writer fails on commit.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cyclemart.functions.dates import truncate_to_month
from cyclemart.operators.skew import is_broadcastable
from cyclemart.storage.catalog import Database
from cyclemart.storage.concurrency import run_concurrently
from cyclemart.storage.files import PARQUET_CODEC, Folder
from cyclemart.storage.scratch import MaterializationScope, scratch_path
from cyclemart.storage.table import LOAD_ID, Table

logger = logging.getLogger(__name__)

_LOAD_NUMBERS = range(1, 10**9)


@dataclass
class Manifest:
    """Metadata committed by a load: load ids per table partition, schemas, views and job bookmarks."""

    loads: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    partition_columns: dict[str, str | None] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)
    bookmarks: dict[str, str] = field(default_factory=dict)


class WarehouseSnapshot:
    """Read-only view of a warehouse as of load ``number``. Later loads do not affect the DataFrames it returns."""

    def __init__(
        self, spark: SparkSession, root: str, number: int, manifest: Manifest
    ) -> None:
        self.spark = spark
        self.root = root
        self.number = number
        self.contents = manifest

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.contents.loads

    def folders(self, table: Table, after: str = "") -> list[tuple[str, str]]:
        """Return the (load id, partition) pair of each table directory written ``after`` the given load."""
        partitions = self.contents.loads.get(table.name, {})
        return sorted(
            (load_id, name)
            for name, load_ids in partitions.items()
            for load_id in load_ids
            if load_id > after
        )

    def partitions(self, table: Table, after: str = "") -> set[str]:
        """Return the partitions that contain rows written ``after`` the given load."""
        return {name for _, name in self.folders(table, after)}

    def bookmark(self, name: str) -> str:
        """Return the position saved with ``Load.set_bookmark``, or an empty string if there is none."""
        return self.contents.bookmarks.get(name, "")

    def schema(self, table: Table) -> StructType:
        """Return the schema of the latest write to the table."""
        if table.name not in self.contents.schemas:
            raise LookupError(f"{self.root} has no table {table.name}")
        return StructType.fromJson(self.contents.schemas[table.name])

    def entries(
        self, table: Table, partitions: Collection[str] | None = None, after: str = ""
    ) -> DataFrame:
        """Like ``read``, but include ``load_id`` and return only rows written ``after`` the given load."""
        folders = [
            folder
            for folder in self.folders(table, after)
            if partitions is None or folder[1] in partitions
        ]
        return self._scan(table, folders)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table. If ``partitions`` is given, all other partitions are pruned before file listing."""
        return self.entries(table, partitions).drop(LOAD_ID)

    def _scan(self, table: Table, folders: Iterable[tuple[str, ...]]) -> DataFrame:
        reader = self.spark.read.schema(self.schema(table).add(LOAD_ID, "string"))
        paths = [table.folder(self.root, *folder) for folder in folders]
        df = reader.option("basePath", table.folder(self.root)).parquet(*paths)
        return df.drop(table.partition_by) if table.dated_by else df


class Load(WarehouseSnapshot):
    """A set of writes committed atomically. A load reads its own writes and writes each table at most once.

    Every write returns the written rows, read back from storage. ``changes`` maps each table to its
    changed partitions. DataFrames materialized by ``working_copies`` are valid until the load ends.
    """

    def __init__(self, before: WarehouseSnapshot) -> None:
        super().__init__(
            before.spark, before.root, before.number + 1, copy.deepcopy(before.contents)
        )
        self.id = f"{self.number:09d}-{uuid.uuid4().hex[:8]}"
        self.changes: dict[str, set[str]] = {}
        self.working_copies = MaterializationScope(
            self.spark, compression=PARQUET_CODEC
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        instead_of: Collection[str] = (),
        is_arranged: bool = False,
    ) -> DataFrame:
        """Append ``df``, replacing the partitions listed in ``instead_of``.

        Set ``is_arranged`` if ``df`` is already clustered by month. Schema evolution may add columns,
        which are null in older rows, but cannot drop a column or change its type.
        """
        if table.dated_by:
            df = df.withColumn(table.partition_by, truncate_to_month(table.dated_by))
        if self.has(table):
            existing_dtypes = [
                (column.name, column.dataType.simpleString())
                for column in self.schema(table)
            ]
            if incompatible_cols := [
                name
                for name, dtype in existing_dtypes
                if (name, dtype) not in df.dtypes
            ]:
                raise ValueError(
                    f"the rows for {table.name} lack or retype {', '.join(incompatible_cols)}"
                )

        logger.info("load %s writes %s", self.id, table.name)
        path = table.folder(self.root, self.id)
        partition_cols = [table.partition_by] if table.partition_by else []
        if table.cluster_by:
            sort_cols = [*partition_cols, *table.cluster_by]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif partition_cols and not is_arranged and is_broadcastable(df):
            # Rebalance only small loads. Large loads write one file per task and month to avoid a full shuffle.
            df = df.hint("rebalance", *partition_cols)
        df.write.option("compression", PARQUET_CODEC).partitionBy(
            *partition_cols
        ).parquet(path)

        self.contents.schemas[table.name] = df.schema.toNullable().jsonValue()
        self.contents.partition_columns[table.name] = table.partition_by
        written_df = self._scan(table, [(self.id,)]).drop(LOAD_ID)
        written_partitions = (
            Folder(self.spark, path).partitions()
            if partition_cols
            else table.partitions_of(written_df)
        )
        if written_partitions or instead_of or not self.has(table):
            previous_loads = self.contents.loads.get(table.name, {})
            retained = {
                name: ids
                for name, ids in previous_loads.items()
                if name not in instead_of
            }
            self.contents.loads[table.name] = retained | {
                name: [*retained.get(name, []), self.id] for name in written_partitions
            }
            self.changes[table.name] = {*written_partitions, *instead_of}
        return written_df

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``."""
        self.contents.loads.pop(table.name, None)
        return self.append(table, df)

    def define_view(self, name: str, sql: str) -> None:
        """Define a catalog view. ``sql`` references warehouse tables and earlier views as ``$db.<name>``."""
        self.contents.views[name] = sql

    def set_bookmark(self, name: str, position: str) -> None:
        """Record a job's progress, to be committed atomically with the rows it wrote."""
        self.contents.bookmarks[name] = position


class Warehouse(WarehouseSnapshot):
    """The tables stored under ``root``. Every load registers its changes in the catalog ``database``."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = "cyclemart"
    ) -> None:
        self._published = Folder(spark, f"{root}/_loads")
        number = bisect_left(
            _LOAD_NUMBERS,
            True,
            key=lambda number: not self._published.has(f"{number:09d}.json"),
        )
        manifest = (
            Manifest(**json.loads(self._published.read_text(f"{number:09d}.json")))
            if number
            else Manifest()
        )
        super().__init__(
            spark, self._published.uri.removesuffix("/_loads"), number, manifest
        )
        self.database = Database(spark, database, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with its own database in the cluster's shared scratch space."""
        return cls(
            spark,
            scratch_path(spark, "warehouse"),
            f"cyclemart_scratch_{uuid.uuid4().hex[:12]}",
        )

    def snapshot(self) -> WarehouseSnapshot:
        """Return a snapshot of the current state, isolated from later loads."""
        return WarehouseSnapshot(self.spark, self.root, self.number, self.contents)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Begin a load and commit its changes, if any, when the block exits without an error."""
        load = Load(self)
        with closing(load.working_copies):
            yield load
        if load.contents == self.contents:
            return
        self._published.create_text(
            f"{load.number:09d}.json", json.dumps(asdict(load.contents))
        )
        self.number, self.contents = load.number, load.contents
        self.register()

    def save_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, expose it under its unqualified name in this session, and read it back."""
        with self.load() as load:
            written_df = load.replace(table, df)
        self.database.shorten(table.name)
        return written_df

    def register(self) -> None:
        """Sync tables and views to the catalog. Runs on every commit; call it directly for a new or stale catalog."""
        tables = [
            Table(name, partition_by=column)
            for name, column in self.contents.partition_columns.items()
        ]
        table_states = [
            (table, self.schema(table), self.folders(table)) for table in tables
        ]
        stale_states = [
            state for state in table_states if not self.database.shows(*state)
        ]
        self.database.create()
        run_concurrently(
            self.spark,
            *(partial(self.database.name_table, *state) for state in stale_states),
        )
        for name, sql in self.contents.views.items():
            self.database.name_view(name, sql)
