"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from cyclemart.session import build_session
from cyclemart.storage.files import Folder
from cyclemart.storage.warehouse import Warehouse
from tests.awkward import edge_case_tables
from tests.builders import write_tables
from tests.support import plans_for_large_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.memory": "4g",
        # Tests run many code paths on few rows, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), "test")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with plans_for_large_data(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test with both the small-data and the large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stopping(monkeypatch) -> Callable:
    """``with stopping(at_load=n)`` injects a failure just before the nth load is published and asserts the job fails."""

    @contextmanager
    def inject_failure(at_load: int) -> Iterator[None]:
        original_create_text = Folder.create_text
        load_counter = count(1)

        def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
            if next(load_counter) == at_load:
                raise OSError("stopped by the test")
            original_create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return inject_failure
