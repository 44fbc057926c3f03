"""Reads a mounted or mirrored export server folder into the ``export_files`` schema.

Spark's file sources skip zero-byte files and any path with a component that starts with an
underscore or a dot. Here an empty file is a valid delivery that means no activity, and a site
may have any name, so tasks list and read the files directly.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cyclemart.storage.files import Connections, locate, qualified_uri

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[locate.__module__])

_ENTRY_SCHEMA = (
    "uri string, source_path string, is_file boolean, modified_at timestamp_ntz"
)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], *, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through."""
    connections: Connections = {}
    for batch in batches:
        yield batch.filter(batch["is_file"])
        for folder in (
            entry["uri"] for entry in batch.to_pylist() if not entry["is_file"]
        ):
            filesystem, path = locate(folder, connections)
            file_infos = filesystem.get_file_info(
                fs.FileSelector(path, recursive=recursive)
            )
            uris = [folder + info.path.removeprefix(path) for info in file_infos]
            source_paths = [re.sub("^[^:/]+://[^/]*", "", uri) for uri in uris]
            columns = [
                uris,
                source_paths,
                [info.is_file for info in file_infos],
                [info.mtime for info in file_infos],
            ]
            yield pa.record_batch(columns, schema=batch.schema)


def _contents(uris: pa.Array) -> pa.Array:
    connections: Connections = {}

    def read_file(uri: str) -> bytes:
        filesystem, path = locate(uri, connections)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()

    return pa.array(map(read_file, uris.to_pylist()), pa.binary())


def list_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under ``folder`` with ``source_path`` and ``modified_at``. Subfolders are listed in parallel."""
    root = spark.createDataFrame(
        [(qualified_uri(spark, folder), "", False, None)], _ENTRY_SCHEMA
    ).coalesce(1)
    sites = root.mapInArrow(partial(_expand_folders, recursive=False), _ENTRY_SCHEMA)
    repartitioned = sites.repartition(spark.sparkContext.defaultParallelism, "uri")
    return repartitioned.mapInArrow(
        partial(_expand_folders, recursive=True), _ENTRY_SCHEMA
    ).filter("is_file")


def with_content(listing: DataFrame) -> DataFrame:
    """Read each file in a possibly filtered ``listing`` into a ``content`` column."""
    content = arrow_udf(_contents, "binary")("uri").cast("string")
    return listing.select("source_path", "modified_at", content.alias("content"))


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` recursively."""
    return with_content(list_export_folder(spark, folder))
