from cyclemart.llm.__main__ import main
from tests.llm.corpora import make_documents_df
from tests.support import assert_rows


def test_each_command_reads_previous_command_output(spark, tmp_path):
    # The email address is synthetic.
    rows = [
        (1, "write to jo@example.org"),
        (2, "Write to jo@example.org"),
        (3, "other"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/0")
    for step, command in enumerate(
        [["dedup"], ["redact"], ["encode"], ["shard", "--shards", "2"], ["decode"]]
    ):
        main([*command, f"{tmp_path}/{step}", f"{tmp_path}/{step + 1}"], spark)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/5"), [(2, "Write to <email>"), (3, "other")]
    )
