import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from cyclemart.llm import queries
from cyclemart.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.llm.corpora import write_corpus, make_documents_df, edge_case_rows
from tests.support import (
    assert_same_rows,
    largest_task_share,
    physical_plan,
    collect_rows,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assigned_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(assigned_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    edge_cases_df = spark.createDataFrame(
        [(0,), (-1,), (2**63 - 1,), (-(2**63),), (2**32 - 1,)], "key long"
    )
    keys_df = edge_cases_df.union(spark.range(3000).select(xxhash64("id")))
    for key, shard in collect_rows(
        keys_df.select("key", jump_hash(col("key"), shards))
    ):
        assert shard == reference_jump_hash(key, shards)


def test_adding_shard_moves_proportional_rows_to_new_shard_only(spark):
    moved_rows = collect_rows(
        find_rows_to_move(spark.range(25_000), 24, 25, key="id").select("grown_shard")
    )
    assert set(moved_rows) == {(24,)} and 900 < len(moved_rows) < 1100


def test_manifest_handles_edge_cases_without_python_udfs(spark, tmp_path):
    rows = [*edge_case_rows(), *((i, "text") for i in range(500))]
    manifest_df = queries.shard_manifest(
        spark, write_corpus(tmp_path, documents=make_documents_df(spark, rows))
    )
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in encoded_rows
    ]
    assert_same_rows(
        manifest_df,
        spark.createDataFrame(
            expected, "doc_id long, size long, text_crc32 long, law string"
        ),
    )
    assert manifest_df.dtypes[4:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
    assert manifest_df.filter("grown_shard NOT IN (shard, 24)").isEmpty()
    assert_contiguous_slots(manifest_df)
    assert "Python" not in physical_plan(manifest_df) and "Arrow" not in physical_plan(
        manifest_df
    )


def test_assign_shards_ignores_input_partitioning_and_preserves_other_columns(spark):
    docs_df = make_documents_df(spark, [(i, "text") for i in range(400)])
    assigned_df = assign_shards(docs_df.withColumn("shard", lit("old")), 3)
    assert assigned_df.columns == [*docs_df.columns, "shard", "slot"]
    assert collect_rows(assigned_df) == collect_rows(
        assign_shards(docs_df.repartition(7), 3)
    )


def test_slot_assignment_spreads_hot_key_across_tasks(spark, as_if_large):
    assigned_df = assign_shards(
        make_documents_df(spark, [(None if i % 2 else i, "") for i in range(4000)]), 4
    )
    assert_contiguous_slots(assigned_df)
    assert largest_task_share(assigned_df) < 0.25


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, [(i, f"text {i}") for i in range(100)]).select(
        "doc_id", "text"
    )
    write_shards(docs_df, str(tmp_path / "shards"), 4, rows_per_file=10)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")), assign_shards(docs_df, 4)
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 4).count() == 0
