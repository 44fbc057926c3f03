"""Read source tables from a directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cyclemart.sources.schemas import SCHEMAS

# Resolves a source table name to a DataFrame. Use ``spark.table`` for catalog tables.
Sources = Callable[[str], DataFrame]

# By default, a file stream skips late files modified more than a week before the latest file.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a source table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=max_files_per_trigger, **MAX_FILE_AGE_OPTIONS
    )
    return reader.parquet(input_dir)


def folder_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Return a resolver that reads source tables from ``data_dir``."""
    return partial(read_table, spark, data_dir)


def override_tables(source: Sources, **overrides: DataFrame) -> Sources:
    """Return a resolver that checks ``overrides`` first and falls back to ``source``."""
    return lambda name: overrides[name] if name in overrides else source(name)


def empty_sources(spark: SparkSession) -> Sources:
    """Return a resolver of empty source tables, for a warehouse built only from ingested files."""
    # The always-false filter tells the optimizer that the DataFrame is empty.
    return lambda name: spark.createDataFrame([], SCHEMAS[name]).filter("false")
