"""Test the physical plan properties that determine whether a query scales to large data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cyclemart.marts.payment_fact import FACT, upsert_fact
from cyclemart.query_index import QUERIES
from cyclemart.staging.payments import cast_payments
from cyclemart.storage.merge import select_winning_rows
from cyclemart.streaming.payments import NEWEST_PAYMENTS, merge_daily_payments
from tests.builders import make_df, payment
from tests.support import physical_plan, session_setting, count_shuffles


def get_scanned_payment_columns(df):
    (schema,) = {
        schema
        for schema in re.findall("ReadSchema: struct<(.*)>", physical_plan(df))
        if "payment_id" in schema
    }
    return {field.split(":")[0] for field in schema.split(",")}


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("typed_payments", 0),
        ("stg_payments", 1),
        ("payments_at_snapshot", 1),
        ("subscription_cycles", 1),
        ("provider_month_status", 1),
        ("revenue_restatement", 2),
    ],
)
def test_shuffle_count(spark, small_dir, name, shuffles):
    assert count_shuffles(QUERIES[name](spark, small_dir)) == shuffles


@pytest.mark.parametrize("name", ["provider_trailing_windows"])
def test_payments_are_aggregated_before_provider_join(spark, small_dir, name):
    # The plan lists operators in data flow order.
    plan = physical_plan(QUERIES[name](spark, small_dir))
    assert plan.index("partial_sum(total_amount") < plan.index("Join type")


def test_tile_without_amounts_has_no_sum_aggregate(spark, small_dir):
    assert "sum(" not in physical_plan(QUERIES["kpi_risk_tiles"](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["kpi_overview_tiles", "payment_subscription_state", "cycle_payment_totals"]
)
def test_plan_avoids_forced_broadcasts_and_other_unscalable_operators(
    spark, small_dir, name
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = physical_plan(QUERIES[name](spark, small_dir))
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("kpi_overview_tiles", 17),
        ("kpi_churn_rate_over_time", 11),
        ("kpi_risk_tiles", 9),
    ],
)
def test_shuffle_count_with_auto_broadcast_disabled(spark, small_dir, name, shuffles):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert count_shuffles(QUERIES[name](spark, small_dir)) <= shuffles


@pytest.mark.parametrize(
    "name", ["kpi_churn_rate_over_time", "kpi_churn_rate_by_cycle", "kpi_risk_tiles"]
)
def test_tile_does_not_scan_unused_scores_or_payments(spark, small_dir, name):
    assert not re.search(
        "scored_at|payment_id", physical_plan(QUERIES[name](spark, small_dir))
    )


def upsert_into_fact(load, raw):
    upsert_fact(
        load, cast_payments(raw), make_df(load.spark, "provider_id string", [("D1",)])
    )


@pytest.mark.parametrize(
    ("merge", "table"),
    [(upsert_into_fact, FACT), (merge_daily_payments, NEWEST_PAYMENTS)],
)
def test_batch_rewrites_and_shuffles_only_affected_partitions(
    spark, warehouse, monkeypatch, as_if_large, merge, table
):
    def load_batch(*rows):
        with warehouse.load() as load:
            merge(load, make_df(spark, "payments_raw", rows))
        return load

    load_batch(
        *(payment(f"P{month}", f"2025-{month:02d}-01") for month in range(1, 13))
    )
    files_read = []
    original_write = DataFrameWriter.parquet

    def record_inputs_and_write(writer, path):
        files_read.extend(writer._df.inputFiles())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    load = load_batch(payment("P3", "2025-12-31"))
    assert set(re.findall("payment_month=([^/]+)", " ".join(files_read))) == {
        "2025-03-01",
        "2025-12-01",
    }
    assert load.changes[table.name] == {"2025-03-01", "2025-12-01"}
    assert (
        warehouse.read(table).count() == 12
        and count_shuffles(warehouse.read(table)) == 0
    )


def test_small_batch_matches_existing_rows_with_broadcast_semi_join(spark):
    existing_df = spark.range(10**8).selectExpr("id AS key", "0 AS value")
    incoming_df = make_df(spark, "key long, value int", [(1, 1)])
    plan = physical_plan(
        select_winning_rows(incoming_df, existing_df, ["key"], ["value"])
    )
    assert re.search(
        r"BroadcastHashJoin\nLeft keys.*\nRight keys.*\nJoin type: LeftSemi", plan
    )
