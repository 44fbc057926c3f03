"""Test parallel reads of CSV extracts. The programs and malformed records are synthetic."""

import csv
import gzip
import io

import pytest

from cyclemart.sources import extracts
from cyclemart.sources.extracts import read_extract
from tests.builders import at
from tests.support import assert_rows, session_setting

HEADER = (
    "order_type_id,order_type,program_name,cycle_length_months,program_category,"
    "grace_period_days,is_auto_renew,is_active,created_at,updated_at"
)
RECORD = (
    "007,Q3,Quarterly,3,,14,false,TRUE,2024-01-01T00:00:00.000001,2024-01-02 08:00:00"
)
VALUES = (
    "007",
    "Q3",
    "Quarterly",
    3,
    None,
    14,
    False,
    True,
    at("2024-01-01T00:00:00.000001"),
    at("2024-01-02T08:00"),
)


def read(spark, data_dir, text):
    (data_dir / "programs.csv").write_bytes(text.encode())
    return read_extract(spark, str(data_dir), "crm_order_types")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_multiline_records_across_partition_boundaries(
    spark, tmp_path, line_end
):
    names = [
        "plain",
        "a\nb",
        '"\n"',
        "\n\n",
        "a\r\nb\r",
        'say "x",\n' * 30,
        "a\uffffb",
        f"\n{HEADER}\n{RECORD}\n",
    ]
    rows = [(str(i), names[i % 8], names[i % 5]) for i in range(40)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [*row, *[""] * 7] for row in rows
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "100"):
        programs_df = read(
            spark, tmp_path, f"\ufeff{HEADER}{line_end}{buffer.getvalue()}{line_end}"
        )
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    assert_rows(programs_df.select("order_type_id", "order_type", "program_name"), rows)


def test_skips_header_in_each_file_and_keeps_duplicates(spark, tmp_path):
    (tmp_path / "more.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{RECORD}".encode())
    )
    (tmp_path / "none.csv").write_text(HEADER)
    (tmp_path / "empty.csv").write_text("")
    assert_rows(
        read(spark, tmp_path, f"{HEADER}\n{RECORD}\n\n{RECORD}\n"), [VALUES] * 3
    )


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        ([RECORD], "wrong header in line 1"),
        (["", RECORD], "wrong header in line 1"),
        ([HEADER, RECORD, f"{RECORD},more"], "malformed record in line 3"),
        ([HEADER, RECORD.replace("Q3", '"Q3'), RECORD], "malformed record in line 2"),
        (
            [HEADER, RECORD.replace("Q3", '"Q3'), *[RECORD] * 20],
            "unclosed quote in line 2",
        ),
        (
            [HEADER, RECORD.replace(",14,", ",1.5,")],
            "malformed grace_period_days in line 2",
        ),
        ([HEADER, f"{RECORD}+02:00"], "malformed updated_at in line 2"),
    ],
)
def test_malformed_input_raises_error_with_line_number(
    spark, tmp_path, monkeypatch, lines, message
):
    monkeypatch.setattr(extracts, "MAX_RECORD_BYTES", 1000)
    with pytest.raises(Exception, match=f"{message} of .*programs.csv"):
        read(spark, tmp_path, "\n".join(lines)).collect()
