"""Helpers for running vectorized code on size-bounded slices in Spark tasks and aggregating the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import reduce
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclemart.llm.arrays import sizes_to_offsets, find_run_starts, to_list_array
from cyclemart.operators.skew import estimated_bytes
from cyclemart.storage.scratch import MaterializationScope

# Target slice size. Vectorized code needs tens of times its input size in memory. Oversized rows are not split.
SLICE_BYTES = 1 << 20

# Per-task arrays are split into segments of this many values, so the merge is distributed across tasks.
SEGMENT_SIZE = 1 << 13

# Maximum number of upstream tasks per merge task, and the approximate input size of each upstream task.
_FAN_IN = 1024
_TASK_BYTES = 64 << 20

# Long texts inflate both of these off-heap buffers. Values already set on the session are not overridden.
_LOW_MEMORY_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * SLICE_BYTES),
    "parquet.hadoop.vectored.io.enabled": "false",
}

_ROW_OVERHEAD = 64
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"

Slices = Iterator[pa.RecordBatch]
Materializer = Callable[[DataFrame], DataFrame]
Built = TypeVar("Built")


def _apply_low_memory_defaults(spark: SparkSession) -> None:
    for key, value in _LOW_MEMORY_CONF.items():
        if not any(
            spark.conf.get(prefix + key, None) for prefix in ("", "spark.hadoop.")
        ):
            spark.conf.set(key, value)


def _slice_batches(batches: Iterable[pa.RecordBatch], slice_bytes: int) -> Slices:
    for batch in batches:
        row_sizes = np.full(len(batch), _ROW_OVERHEAD)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
        for start, end in pairwise(
            [
                *find_run_starts(sizes_to_offsets(row_sizes)[:-1] // slice_bytes),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily calls ``build`` and caches the result per Python worker.

    ``build`` must capture only data of bounded size. A worker retains a broadcast value for as long as
    its tasks use it, so those tasks share one result.
    """
    cache = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_build() -> Built:
        if "built" not in cache.value:
            cache.value["built"] = cloudpickle.loads(cache.value["build"])()
        return cache.value["built"]

    return get_or_build


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    keep: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, producing the columns described by ``schema``.

    ``func`` may return any number of rows. If it returns one per input row, ``keep`` can name input
    columns to pass through ahead of the computed ones.
    """
    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Slices) -> Slices:
        for part in _slice_batches(batches, slice_bytes):
            columns = [*(part[name] for name in keep), *func(part)]
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)

    _apply_low_memory_defaults(df.sparkSession)
    return df.mapInArrow(map_partition, output_schema)


def score_column(
    score: Callable[[pa.Array], np.ndarray],
    text: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``score`` to slices of ``text`` in an Arrow UDF, returning one double per row."""

    def score_batch(texts: pa.Array) -> pa.Array:
        parts = _slice_batches([pa.record_batch({"text": texts})], slice_bytes)
        return pa.array(np.concatenate([[], *(score(part["text"]) for part in parts)]))

    _apply_low_memory_defaults(SparkSession.active())
    return arrow_udf(score_batch, "double")(text)


def merge_arrays(
    df: DataFrame,
    summarize: Callable[[Slices], np.ndarray],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    value_type: str,
) -> DataFrame:
    """Reduce each partition to a fixed-size array with ``summarize``, then ``combine`` the arrays on the executors.

    Returns the flattened result as segments with ``start`` and ``values`` columns. All-zero segments are omitted.
    """
    schema = f"start long, values array<{value_type}>"

    def to_batch(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "start": [start],
                "values": to_list_array(values, np.array([0, len(values)])),
            }
        )

    def summarize_partition(batches: Slices) -> Slices:
        summary = summarize(_slice_batches(batches, SLICE_BYTES)).ravel()
        for start in range(0, len(summary), SEGMENT_SIZE):
            if (values := summary[start : start + SEGMENT_SIZE]).any():
                yield to_batch(start, values)

    def merge_segments(batches: Slices) -> Slices:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["start"].to_pylist(), batch["values"])
        )
        for start, group in groupby(pairs, key=lambda pair: pair[0]):
            yield to_batch(
                start,
                reduce(combine, (values.values.to_numpy() for _, values in group)),
            )

    def shuffle_and_merge(
        partial_segments: DataFrame, *partition_keys: str
    ) -> DataFrame:
        return (
            partial_segments.repartition(*partition_keys)
            .sortWithinPartitions("start")
            .mapInArrow(merge_segments, schema)
        )

    _apply_low_memory_defaults(df.sparkSession)
    segments = df.mapInArrow(summarize_partition, schema)
    if estimated_bytes(df) > _FAN_IN * _TASK_BYTES:
        segments = shuffle_and_merge(
            segments.withColumn("branch", floor(spark_partition_id() / _FAN_IN)),
            "start",
            "branch",
        )
    return shuffle_and_merge(segments, "start")


def sum_arrays(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum over ``df`` into an array of ``shape``, using ``accumulate(total, slice)`` to add each slice in place."""

    def sum_partition(parts: Slices) -> np.ndarray:
        subtotal = np.zeros(shape)
        for part in parts:
            accumulate(subtotal, part)
        return subtotal

    total = np.zeros(shape)
    segments = merge_arrays(df, sum_partition, np.add, "double").toArrow()
    for start, values in zip(segments["start"].to_pylist(), segments["values"]):
        total.ravel()[start : start + len(values)] = values.values.to_numpy()
    return total


def trim_native_memory(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the OS. Return False if it cannot.

    Planning and compiling many steps leaves hundreds of MB held by the C allocator, which counts against the
    container's memory limit. ``-XX:TrimNativeHeapInterval`` has the same effect, but a library cannot set JVM flags.
    """
    jvm = spark._jvm
    # The MBean server's implementation class is not exported, so look up the method on the interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[:2] = [
        jvm.javax.management.ObjectName(_JVM_COMMANDS),
        "systemTrimNativeHeap",
    ]
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JJavaError:
        return False
    return True


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each action's shuffle files as soon as the action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in shared storage until the context exits.

    Downstream steps read the materialized table, so losing an executor recomputes only part of one step,
    and each step's shuffle files and memory can be released when it finishes.
    """
    with shuffles_released(spark), closing(MaterializationScope(spark)) as scope:

        def materialize(df: DataFrame) -> DataFrame:
            materialized = scope.materialize(df)
            trim_native_memory(spark)
            return materialized

        yield materialize
