"""Test that loads are atomic and merges write only changed data."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import desc

from cyclemart.storage.concurrency import run_concurrently
from cyclemart.storage.merge import (
    insert_new,
    upsert_top_rows,
    quarantine,
    synchronize,
    upsert,
)
from cyclemart.storage.scratch import materialize, scratch_path
from cyclemart.storage.table import Table
from cyclemart.storage.warehouse import Warehouse
from tests.builders import make_df, on
from tests.support import assert_rows, local_path, count_shuffles

UNKEYED_TABLE = Table("plain")
KEYED_TABLE = Table("keyed", key=("key",))
PARTITIONED_TABLE = Table("monthly", key=("key",), partition_by="month", dated_by="day")


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def make_large_key_value_df(spark):
    return spark.range(50_000).selectExpr("string(id) AS key", "0 AS value")


def append(warehouse, table, *rows):
    with warehouse.load() as load:
        load.append(table, make_key_value_df(warehouse.spark, *rows))


def test_interrupted_load_leaves_tables_unchanged(spark, warehouse, stopping):
    append(warehouse, UNKEYED_TABLE, ("a", 1))
    with stopping(at_load=1), warehouse.load() as load:
        load.append(UNKEYED_TABLE, make_key_value_df(spark, ("b", 2)))
        load.append(KEYED_TABLE, make_key_value_df(spark, ("b", 2)))

    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert not reopened_warehouse.has(KEYED_TABLE)
    append(reopened_warehouse, UNKEYED_TABLE, ("b", 2))
    assert_rows(reopened_warehouse.read(UNKEYED_TABLE), [("a", 1), ("b", 2)])


def test_dataframe_retains_snapshot_after_table_overwrite(spark, warehouse):
    before_df = warehouse.save_table(UNKEYED_TABLE, make_key_value_df(spark, ("a", 1)))
    after_df = warehouse.save_table(UNKEYED_TABLE, make_key_value_df(spark, ("b", 2)))
    assert_rows(before_df, [("a", 1)])
    assert_rows(after_df, [("b", 2)])
    assert_rows(spark.table("test.plain"), [("b", 2)])


def test_concurrent_writer_cannot_overwrite_committed_load(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    append(warehouse, UNKEYED_TABLE, ("a", 1))
    with pytest.raises(FileExistsError):
        append(concurrent_writer, UNKEYED_TABLE, ("b", 2))


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="no table plain"):
        warehouse.read(UNKEYED_TABLE)


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    append(warehouse, UNKEYED_TABLE, ("a", 1))
    with warehouse.load() as load:
        with pytest.raises(ValueError, match="lack or retype value"):
            load.append(UNKEYED_TABLE, make_df(spark, "key string, value string", []))
        load.append(
            UNKEYED_TABLE,
            make_df(spark, "key string, value int, note string", [("b", 2, "new")]),
        )
    assert_rows(warehouse.read(UNKEYED_TABLE), [("a", 1, None), ("b", 2, "new")])


def upsert_dated_rows(warehouse, *rows):
    with warehouse.load() as load:
        parsed_rows = [(key, day and on(day)) for key, day in rows]
        upsert(
            load,
            PARTITIONED_TABLE,
            make_df(warehouse.spark, "key string, day date", parsed_rows),
        )


def test_upsert_rewrites_only_affected_partitions(warehouse, either_size):
    upsert_dated_rows(
        warehouse, ("a", "2025-01-05"), ("b", "2025-02-05"), (None, None), ("c", None)
    )
    january_partition = warehouse.folders(PARTITIONED_TABLE)[0]
    upsert_dated_rows(warehouse, ("b", "0001-01-05"), (None, "9999-12-31"))

    assert [
        partition
        for partition in warehouse.folders(PARTITIONED_TABLE)
        if partition[1].startswith("2025")
    ] == [january_partition]
    expected = [
        ("a", on("2025-01-05")),
        ("b", on("0001-01-05")),
        (None, on("9999-12-31")),
        ("c", None),
    ]
    for df in (
        warehouse.read(PARTITIONED_TABLE),
        warehouse.database.table("monthly").drop("month"),
    ):
        assert_rows(df, expected)
        assert count_shuffles(df) == 0


def test_catalog_reflects_only_committed_loads(spark, warehouse, stopping):
    warehouse.save_table(UNKEYED_TABLE, make_key_value_df(spark, ("a", 1), ("b", 1)))
    assert spark.table("plain").count() == 2
    append(warehouse, UNKEYED_TABLE, ("a", 2))
    with stopping(at_load=1):
        append(warehouse, UNKEYED_TABLE, ("a", 3))
    Warehouse(spark, warehouse.root, "elsewhere").register()
    for df in (
        spark.table("plain"),
        spark.newSession().table("test.plain"),
        spark.table("elsewhere.plain"),
    ):
        assert_rows(df, [("a", 1), ("b", 1), ("a", 2)])


def test_save_table_does_not_overwrite_managed_table(spark, warehouse):
    warehouse.save_table(UNKEYED_TABLE, make_key_value_df(spark))
    make_key_value_df(spark, ("theirs", 1)).write.saveAsTable("test.managed")
    with pytest.raises(AnalysisException, match="managed"):
        warehouse.save_table(Table("managed"), make_key_value_df(spark, ("ours", 1)))
    assert_rows(spark.table("test.managed"), [("theirs", 1)])


def test_small_insert_skips_existing_keys_in_large_table(spark, warehouse, either_size):
    with warehouse.load() as load:
        load.append(UNKEYED_TABLE, make_large_key_value_df(spark))
    with warehouse.load() as load:
        assert_rows(
            insert_new(
                load,
                UNKEYED_TABLE,
                make_key_value_df(spark, ("7", 1), ("new", 1)),
                ["key"],
            ),
            [("new", 1)],
        )


def test_upsert_top_rows_writes_only_new_or_higher_ranked_rows(spark, warehouse):
    def merge(*rows):
        with warehouse.load() as load:
            return materialize(
                upsert_top_rows(
                    load, KEYED_TABLE, make_key_value_df(spark, *rows), [desc("value")]
                )
            )

    merge(("a", 5), ("a", 4), ("b", 5), (None, 5))
    assert_rows(merge(("a", 5), ("b", 4), (None, 6), ("c", 1)), [(None, 6), ("c", 1)])
    assert_rows(warehouse.read(KEYED_TABLE), [("a", 5), ("b", 5), (None, 6), ("c", 1)])


def test_synchronize_deletes_and_reinserts_rows_within_scope(spark, warehouse):
    def merge(*rows, scope):
        with warehouse.load() as load:
            synchronize(
                load,
                KEYED_TABLE,
                make_key_value_df(spark, *rows),
                make_df(spark, "key string", [(key,) for key in scope]),
            )
        return warehouse.read(KEYED_TABLE)

    merge(("a", 1), ("b", None), ("c", 1), scope="abc")
    assert_rows(merge(("b", None), scope="ab"), [("b", None), ("c", 1)])
    assert_rows(merge(("a", 1), scope="a"), [("a", 1), ("b", None), ("c", 1)])
    merge(("a", 1), ("b", None), scope="ab")
    assert warehouse.number == 3


def test_quarantine_deduplicates_rows(spark, warehouse):
    for _ in range(2):
        with warehouse.load() as load:
            quarantine(
                load,
                UNKEYED_TABLE,
                make_key_value_df(spark, (None, 1), (None, 1), ("", 1)),
            )
    assert_rows(warehouse.read(UNKEYED_TABLE).drop("row_hash"), [(None, 1), ("", 1)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(make_key_value_df(spark, ("a", 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_load_cleans_up_only_its_own_temp_files(spark, warehouse):
    retained_df = materialize(make_key_value_df(spark, ("a", 1)))
    with warehouse.load() as load:
        temp_df = load.working_copies.materialize(retained_df)
        stored_df = load.append(UNKEYED_TABLE, temp_df)
    assert not any(local_path(path).exists() for path in temp_df.inputFiles())
    assert_rows(stored_df.union(retained_df), [("a", 1), ("a", 1)])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "rows")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
