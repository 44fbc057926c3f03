import os
import uuid

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, repeat

from cyclemart.llm import tasks
from cyclemart.llm.tasks import (
    map_slices,
    cache_per_worker,
    trim_native_memory,
    sum_arrays,
    working_tables,
)
from tests.support import local_path, collect_rows


def test_map_slices_limits_slice_size_without_splitting_rows(spark):
    df = spark.range(0, 50, 1, 1).select(
        repeat(lit("x"), expr("if(id = 20, 5000, 300)")).alias("text")
    )
    sizes = [
        size
        for (size,) in collect_rows(
            map_slices(df, lambda batch: [[len(batch)]], "size int", slice_bytes=1000)
        )
    ]
    assert sum(sizes) == 50 and max(sizes) == 3


@pytest.mark.parametrize("fan_in", [2, 1024])
def test_arrays_are_summed_over_all_tasks(spark, monkeypatch, fan_in):
    monkeypatch.setattr(tasks, "_FAN_IN", fan_in)
    monkeypatch.setattr(tasks, "_TASK_BYTES", 100)

    def accumulate(acc, batch):
        np.add.at(acc[-1], batch["id"].to_numpy() % 7, 1)

    total = sum_arrays(spark.range(0, 700, 1, 5), accumulate, (3, 10_000))
    assert total[-1, :8].tolist() == [100] * 7 + [0] and total.sum() == 700


def test_tasks_on_same_worker_share_cached_value(spark):
    get_token = cache_per_worker(spark, lambda: uuid.uuid4().hex)
    rows = collect_rows(
        map_slices(
            spark.range(0, 64, 1, 64),
            lambda batch: [[os.getpid()], [get_token()]],
            "pid int, t string",
        )
    )
    assert len(rows) == 64 and len(set(rows)) == len({pid for pid, _ in rows})


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        (file_uri,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert os.path.exists(local_path(file_uri))
    assert not os.path.exists(local_path(file_uri))


def test_materialization_succeeds_when_native_memory_trim_is_unavailable(
    spark, monkeypatch
):
    assert trim_native_memory(spark)
    monkeypatch.setattr(tasks, "_JVM_COMMANDS", "absent:type=DiagnosticCommand")
    assert not trim_native_memory(spark)
    with working_tables(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
