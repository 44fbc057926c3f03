"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A query's result is read lazily from this space, so the library cannot know when its copies are no
longer needed; give the folder an expiry rule. Only ``WorkingCopies`` clears what it has made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cyclemart.storage.files import PARQUET_CODEC, hadoop_filesystem, hadoop_path


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cyclemart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared scratch directory."""
    return f"{_shared_folder(spark)}/cyclemart/{prefix}-{uuid.uuid4().hex}"


def write_scratch(rows: DataFrame, *partition_by: str, **options: object) -> str:
    """Write ``rows`` as Parquet to a new scratch directory and return its path."""
    path = scratch_path(rows.sparkSession, "rows")
    # Dictionary encoding would take a third of the write time, for files that are read only once or twice.
    rows.write.options(**options).option(
        "parquet.enable.dictionary", False
    ).partitionBy(*partition_by).parquet(path)
    return path


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Checkpoint ``rows`` to Parquet, computing them once and truncating lineage. The result survives executor loss.

    Parquet also gives the optimizer accurate size statistics and enables column and
    partition pruning in downstream reads.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        write_scratch(rows, *partition_by)
    )


def materialize_compact(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with the warehouse codec, for cases where file size matters more than compression time."""
    return rows.sparkSession.read.schema(rows.schema).parquet(
        write_scratch(rows, compression=PARQUET_CODEC)
    )


class MaterializationScope:
    """Tracks materialized DataFrames for cleanup so that long-running jobs do not accumulate scratch files."""

    def __init__(self, spark: SparkSession, **write_options: object) -> None:
        self._spark = spark
        self._write_options = write_options
        self._made: list[str] = []

    def materialize(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Checkpoint ``rows`` like the module-level ``materialize``. The result is valid only until ``close``."""
        path = write_scratch(rows, *partition_by, **self._write_options)
        self._made.append(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def close(self) -> None:
        """Delete only the scratch directories created by this scope."""
        while self._made:
            path = self._made.pop()
            hadoop_filesystem(self._spark, path).delete(
                hadoop_path(self._spark, path), True
            )
