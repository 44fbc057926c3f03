"""End-to-end CLI tests, from CSV ingestion to dashboard queries. All names and files are synthetic."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cyclemart.cli import main
from cyclemart.ingestion.log import INGESTION_LOG
from cyclemart.query_index import QUERIES
from cyclemart.storage.warehouse import Warehouse
from cyclemart.streaming.payments import STAGED_PAYMENTS
from tests.builders import csv_text, payment, provider, write_batch
from tests.support import assert_rows

PROGRAMS_CSV = """\
order_type_id,order_type,program_name,cycle_length_months,program_category,grace_period_days,is_auto_renew,\
is_active,created_at,updated_at
Q,Q3,Quarterly,3,,14,false,true,2024-01-01T00:00:00,2024-01-01T00:00:00
"""
PROVIDERS_CSV = '''\
crm_provider_id,npi,first_name,last_name,city,state,email,phone,current_order_id,current_cycle_start_date,\
current_cycle_end_date,current_subscription_status,is_frozen,frozen_from_date,frozen_to_date,created_at,updated_at
C1,0000000001, Ada ,"Example,
""Jr""",,CA,,,Q,2025-02-10,,ACTIVE,false,,,2025-02-01T08:00:00,2025-02-10T08:00:00.000001
'''


@pytest.fixture
def run(spark, warehouse):
    return lambda *argv: main([*map(str, argv), "--warehouse", warehouse.root], spark)


@pytest.fixture
def export_folder(tmp_path):
    site_dir = tmp_path / "exports" / "_site 1"
    site_dir.mkdir(parents=True)
    (site_dir / "payment_1.csv").write_text(
        csv_text(payment("P1"), payment("P2", status="LOST"))
    )
    (site_dir / "payment_2.csv").write_text("")
    (site_dir / "provider_1.csv").write_text(csv_text(provider()))
    return site_dir.parent


@pytest.mark.parametrize("command", ["watch", "ingest"])
def test_empty_files_and_files_in_underscore_dirs_are_logged_once(
    spark, warehouse, run, export_folder, command
):
    run(command, "--exports", export_folder)
    (export_folder / "_site 1" / "payment_3.csv").write_text("")
    run(command, "--exports", export_folder)
    log_df = (
        Warehouse(spark, warehouse.root)
        .read(INGESTION_LOG)
        .select("source_path", "rows_loaded")
    )
    expected_counts = {
        "payment_1.csv": 2,
        "payment_2.csv": 0,
        "payment_3.csv": 0,
        "provider_1.csv": 1,
    }
    assert_rows(
        log_df,
        [
            (f"{export_folder}/_site 1/{name}", count)
            for name, count in expected_counts.items()
        ],
    )


def test_watch_does_not_reopen_loaded_files(run, export_folder, monkeypatch):
    def fail_on_read(uris: pa.Array) -> pa.Array:
        raise OSError(f"opened {uris}")

    run("watch", "--exports", export_folder)
    monkeypatch.setattr("cyclemart.sources.export_folder._contents", fail_on_read)
    assert run("watch", "--exports", export_folder) == 0


@pytest.mark.parametrize(
    "argv", [["build"], ["train"], ["forecast"], ["nightly", "--last-month", "2026-03"]]
)
def test_jobs_require_explicit_month_range(run, argv):
    with pytest.raises(SystemExit):
        run(*argv)


def test_query_accepts_custom_month_range(spark, small_dir, tmp_path):
    options = [
        "--first-month",
        "2026-02",
        "--last-month",
        "2026-03",
        "--output",
        str(tmp_path / "status"),
    ]
    main(
        ["query", "provider_month_status", "--sources", small_dir, *options],
        spark.newSession(),
    )
    assert set(map(str, pq.read_table(tmp_path / "status")["period_month"])) == {
        "2026-02-01",
        "2026-03-01",
    }


def test_stream_ingests_files_with_old_modification_times(
    spark, warehouse, run, tmp_path
):
    source_dir = tmp_path / "payments_raw.parquet"
    write_batch(source_dir, "payments_raw", [payment("P1")])
    run("stream", "staging", "--sources", tmp_path)
    write_batch(source_dir, "payments_raw", [payment("P2")])
    os.utime(source_dir / "1.parquet", (1, 1))
    run("stream", "staging", "--sources", tmp_path)
    assert Warehouse(spark, warehouse.root).read(STAGED_PAYMENTS).count() == 2


def test_extract_with_wrong_header_is_not_committed(spark, warehouse, run, tmp_path):
    (tmp_path / "programs.csv").write_text(PROGRAMS_CSV)
    with pytest.raises(Exception, match="header"):
        run(
            "load-crm",
            "--providers",
            tmp_path / "programs.csv",
            "--programs",
            tmp_path / "programs.csv",
        )
    assert Warehouse(spark, warehouse.root).number == 0


def test_queries_are_listed_and_run_by_name(spark, small_dir, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "stg_order_types", "--sources", small_dir], spark)
    assert "grace_period_days" in capsys.readouterr().out
