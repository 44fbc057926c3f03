"""Warehouse table definition."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from cyclemart.functions.dates import truncate_to_month

# Column identifying the load that wrote a row.
LOAD_ID = "load_id"

# Partition values are months. These sentinels represent a null month and an unpartitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
UNPARTITIONED = ""


@dataclass(frozen=True)
class Table:
    """Storage layout of a table. ``key`` is the merge key for upserts.

    ``partition_by`` is a monthly partition column; a load reads and rewrites only affected partitions.
    If ``dated_by`` is set, the partition column is derived from that column and hidden from readers
    and writers. ``cluster_by`` sorts rows across a partition's files to enable data skipping; ending
    it with a unique column spreads a skewed value across multiple files.
    """

    name: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    dated_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    def folder(
        self, root: str, load_id: str | None = None, partition: str = UNPARTITIONED
    ) -> str:
        """Return the table's directory under ``root``, optionally narrowed to a load and a partition."""
        parts = (
            root,
            self.name,
            load_id and f"{LOAD_ID}={load_id}",
            partition and f"{self.partition_by}={partition}",
        )
        return "/".join(filter(None, parts))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``.

        Only the date column is read, and the collected result is bounded at one value per month.
        """
        if not self.partition_by:
            return set() if df.isEmpty() else {UNPARTITIONED}
        month = coalesce(
            truncate_to_month(self.dated_by or self.partition_by).cast("string"),
            lit(NULL_PARTITION),
        )
        return {partition for (partition,) in df.select(month).distinct().collect()}
