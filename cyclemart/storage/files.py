"""File operations missing from the Spark API, for any file system that Spark can access."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

# Most of the data is hashes, IDs and paths, which Snappy compresses poorly.
PARQUET_CODEC = "zstd"

Connections = dict[str, tuple[fs.FileSystem, str]]


def hadoop_path(spark: SparkSession, location: str) -> JavaObject:
    """Convert ``location`` to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))


def hadoop_filesystem(spark: SparkSession, location: str) -> JavaObject:
    """Return the Hadoop ``FileSystem`` for ``location``."""
    return hadoop_path(spark, location).getFileSystem(spark._jsc.hadoopConfiguration())


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, using the default file system's scheme and host if omitted."""
    qualified_path = hadoop_filesystem(spark, location).makeQualified(
        hadoop_path(spark, location)
    )
    return re.sub("^file:/+", "file:///", qualified_path.toString())


def locate(
    uri: str, connections: Connections | None = None
) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path.

    Safe to call on executors. ``connections`` caches one file system per host or bucket.
    """
    connections = {} if connections is None else connections
    scheme, _, rest = uri.partition("://")
    authority, _, path = rest.partition("/")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root_uri not in connections:
        connections[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = connections[root_uri]
    return filesystem, f"{base_path.rstrip('/')}/{path}"


class Folder:
    """A directory on a Hadoop-compatible file system, created if it does not exist."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.uri = qualified_uri(spark, location)
        self._spark = spark
        self._files = hadoop_filesystem(spark, self.uri)
        self._files.mkdirs(hadoop_path(spark, self.uri))

    def has(self, name: str) -> bool:
        """Return whether the named file exists in this directory."""
        return self._files.exists(self._path_of(name))

    def partitions(self) -> set[str]:
        """Return the partition values of the ``<column>=<value>`` subdirectories."""
        return {
            status.getPath().getName().partition("=")[2]
            for status in self._files.globStatus(self._path_of("*=*"))
        }

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path_of(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._path_of(f"_{uuid.uuid4().hex}")
        target_path = self._path_of(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def _path_of(self, name: str):
        return hadoop_path(self._spark, f"{self.uri}/{name}")
