"""Comparing results as bags of rows, and looking at plans and stored files."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from cyclemart.operators import skew
from cyclemart.sources.schemas import SCHEMAS
from cyclemart.sources.tables import table_path

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "integer": "int",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the source tables of ``data_dir`` as views."""
    database = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        database.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return database


def collect_rows(frame: DataFrame) -> list[tuple]:
    """The rows as tuples, in a fixed order."""
    return _sort_rows(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def exact_values_first(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    return sorted(map(tuple, rows), key=exact_values_first)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    """The frame holds exactly the ``expected`` rows, in any order; doubles may differ by rounding."""
    actual = collect_rows(frame)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{frame.columns}\n{got}\nis not\n{wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(frame: DataFrame, data_dir: str, statement: str) -> None:
    """The frame has the columns, types and rows that ``statement`` gives over the same tables."""
    with connect(data_dir) as database:
        expected = database.sql(statement)
        types = [
            _SPARK_TYPE_NAMES.get(str(kind).lower(), str(kind).lower())
            for kind in expected.types
        ]
        assert frame.dtypes == list(zip(expected.columns, types)), frame.dtypes
        assert_rows(frame, expected.fetchall())


def assert_same_rows(frame: DataFrame, expected: DataFrame) -> None:
    """The two frames hold the same rows in the columns of ``expected``."""
    assert_rows(frame.select(*expected.columns), collect_rows(expected))


def single_row(frame: DataFrame) -> dict:
    """The frame's single row."""
    (row,) = frame.toArrow().to_pylist()
    return row


def physical_plan(frame: DataFrame) -> str:
    """The physical plan with the details of every step."""
    with redirect_stdout(StringIO()) as printed:
        frame.explain("formatted")
    return printed.getvalue()


def count_shuffles(frame: DataFrame) -> int:
    """How many shuffles the frame's plan has."""
    return physical_plan(frame).count(") Exchange\n")


def largest_task_share(frame: DataFrame) -> float:
    """The share of the rows that come out of the busiest task of the last stage."""
    with session_setting(frame.sparkSession, "spark.sql.adaptive.enabled", "false"):
        tasks = frame.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(tasks.value_counts().field("counts").to_pylist()) / len(tasks)


def local_path(uri: str) -> Path:
    """The path behind a ``file:`` URI."""
    return Path(uri.removeprefix("file://"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def plans_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Make a few rows take the plans meant for many.

    No table counts as small, and frequent keys are hot.
    """
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        patch.multiple(skew, PROBED_SHARE=1.0, HOT_KEY_ROWS=0),
    ):
        yield
