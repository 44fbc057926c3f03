"""Test the shuffle and write volume of loads, which determines their disk usage on large datasets."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import day, desc, length
from cyclemart.ingestion.log import with_delivery_date
from cyclemart.marts.payment_fact import FACT, upsert_fact
from cyclemart.operators.joins import semi_join
from cyclemart.plans.reload import reload_corrections
from cyclemart.query_index import QUERIES
from cyclemart.staging.payments import select_latest_rows, cast_payments
from cyclemart.storage.merge import upsert_top_rows, upsert
from cyclemart.storage.scratch import materialize
from cyclemart.storage.table import Table
from cyclemart.vault import model
from tests.builders import attempt, make_df, payment, provider, sources, write_tables
from tests.support import (
    assert_rows,
    local_path,
    physical_plan,
    session_setting,
    count_shuffles,
)

AMOUNTS_ONLY = model.PAYMENT_FEED.only(model.SAT_FINANCIALS)
PAYMENTS = Table("payments", key=("payment_id",))


@pytest.fixture
def writes(monkeypatch):
    """Record every Parquet write in the test, along with its query plan and file footer metadata."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        original_write(writer, path)
        footers = [
            pq.read_metadata(file) for file in local_path(path).rglob("*.parquet")
        ]
        df = writer._df
        # Writes run concurrently, so the plan cannot be captured from stdout.
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        input_files = " ".join(df.inputFiles())
        recorded_writes.append(
            SimpleNamespace(
                path=path,
                columns=df.columns,
                plan=plan,
                read=input_files,
                files=footers,
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return recorded_writes


def rows_written(writes, column):
    return sum(
        file.num_rows
        for write in writes
        if column in write.columns
        for file in write.files
    )


def test_semi_join_does_not_broadcast_large_key_set(spark):
    assert "Broadcast" not in physical_plan(
        semi_join(spark.range(3_000_000), spark.range(1_000_000))
    )


def test_tables_and_working_copies_are_compressed(spark, warehouse, writes):
    with warehouse.load() as load:
        hashes_df = load.working_copies.materialize(
            spark.range(50_000).selectExpr("md5(string(id)) AS hash")
        )
        load.append(Table("hashes"), hashes_df)
    sizes = [
        sum(file.row_group(0).column(0).total_compressed_size for file in write.files)
        for write in writes
    ]
    assert len(sizes) == 2 and max(sizes) < 50_000 * 20


def generate_payments(spark, start_id, count):
    ids_df = spark.range(start_id, start_id + count).selectExpr(
        "md5(string(id)) AS payment_id"
    )
    return materialize(
        ids_df.crossJoin(
            cast_payments(make_df(spark, "payments_raw", [payment()])).drop(
                "payment_id"
            )
        )
    )


@pytest.fixture
def tight_broadcasts(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        yield


def test_full_rows_are_sorted_before_shuffle_only_with_hot_key(spark, tight_broadcasts):
    def sorts_before_shuffle(payments_df):
        plan = physical_plan(select_latest_rows(payments_df))
        return plan.index(") Sort") < plan.index(") Exchange")

    uniform_df = generate_payments(spark, 0, 60_000)
    assert not sorts_before_shuffle(uniform_df)
    assert sorts_before_shuffle(
        uniform_df.withColumn("payment_id", length("payment_id").cast("string"))
    )


def shuffled_columns(plan):
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def test_large_log_of_unrelated_files_does_not_cause_shuffle(spark, tight_broadcasts):
    log_df = spark.range(20_000).selectExpr(
        "'file-' || id AS gcs_uri", "DATE '2025-03-02' AS file_date"
    )
    result_df = with_delivery_date(generate_payments(spark, 0, 5_000), log_df)
    assert count_shuffles(result_df) == 0
    assert_rows(result_df.groupBy(day("delivery_date")).count(), [(2, 5_000)])


def test_upsert_of_mostly_new_keys_does_not_shuffle_full_rows(
    spark, warehouse, writes, tight_broadcasts
):
    for start_id in (0, 4_990):
        with warehouse.load() as load:
            upsert(
                load,
                PAYMENTS,
                generate_payments(spark, start_id, 5_000).select(
                    "payment_id", "total_amount"
                ),
            )
    assert not any(
        "total_amount" in columns
        for write in writes
        for columns in shuffled_columns(write.plan)
    )
    assert warehouse.read(PAYMENTS).count() == 9_990


def test_reload_builds_fact_with_stored_provider_ids(
    spark, warehouse, writes, stopping
):
    with stopping(at_load=1):
        reload_corrections(
            warehouse,
            sources(spark, payments_raw=[payment()], providers_raw=[provider()]),
        )
    assert (
        "fact_payment_events" in writes[-1].path
        and "providers_raw" not in writes[-1].read
    )


def test_merge_by_delivery_date_reads_ingestion_log_once(spark, tmp_path, writes):
    log_rows = [attempt("payment_1.csv", "SUCCESS", gcs_uri="file-1")]
    data_dir = write_tables(tmp_path, payments_raw=[payment()], ingestion_log=log_rows)
    assert_rows(
        QUERIES["fact_payment_events_merge"](spark, data_dir).select("merge_action"),
        [("INSERTED",)],
    )
    assert sum("ingestion_log" in write.read for write in writes) == 1


def uses_broadcast_semi_join(writes):
    (ranking_plan,) = [write.plan for write in writes if "_is_new" in write.plan]
    return re.search(
        r"BroadcastHashJoin\nLeft keys.*\nRight keys.*\nJoin type: LeftSemi",
        ranking_plan,
    )


def test_large_upsert_ranks_against_matching_stored_rows_only(
    spark, warehouse, writes, tight_broadcasts
):
    for start_id in (0, 29_990):
        with warehouse.load() as load:
            upsert_top_rows(
                load,
                PAYMENTS,
                generate_payments(spark, start_id, 30_000),
                [desc("updated_at")],
            )
    assert uses_broadcast_semi_join(writes)
    assert warehouse.read(PAYMENTS).count() == 59_990


def test_large_fact_upsert_ranks_against_matching_stored_rows_only(
    spark, warehouse, writes, tight_broadcasts
):
    for start_id in (0, 29_990):
        with warehouse.load() as load:
            upsert_fact(
                load,
                generate_payments(spark, start_id, 30_000),
                make_df(spark, "provider_id string", [("D1",)]),
            )
    assert uses_broadcast_semi_join(writes)
    assert warehouse.read(FACT).count() == 59_990
