import textwrap

from pyspark.sql.functions import col, concat, lit, when

from cyclemart.llm.license_templates import TEMPLATES
from cyclemart.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text
from tests.support import assert_rows

MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."


def make_files_df(spark, rows):
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, path string, text string",
    )
    return df.withColumns(
        {name: lit("other") for name in ("license", "directory", "own", "similarity")}
    )


def test_identifies_each_license_template_in_code_comment(spark):
    def embed_in_comment(license_text):
        # The copyright holder is fictional.
        lines = [
            "Copyright (c) 2031 Example Widgets",
            "",
            *textwrap.wrap(" ".join(license_text.split()), 70),
        ]
        return "\n".join(
            [
                random_text(1, 500),
                *(f" * {line}" for line in lines),
                "*/",
                random_text(2, 50),
            ]
        )

    result_df = scan_licenses(
        make_files_df(spark, [("a.c", embed_in_comment(text)) for _, text in TEMPLATES])
    )
    assert_rows(
        result_df.select("doc_id", "license"), enumerate(name for name, _ in TEMPLATES)
    )


def test_files_inherit_license_from_nearest_ancestor_directory(spark, either_size):
    expected = {
        ("p/LICENSE", MIT): ("MIT", "own", "p/LICENSE"),
        ("p/a.py", "under the hood of the license server"): (
            "MIT",
            "inherited",
            "p/LICENSE",
        ),
        ("/p//x/./y/b.py", None): ("MIT", "inherited", "p/LICENSE"),
        ("p/x/header.py", GPL): ("GPL-3.0", "own", "p/x/header.py"),
        ("p/vendor/COPYING.txt", GPL): ("GPL-3.0", "own", "p/vendor/COPYING.txt"),
        ("p/vendor/LICENSE", GPL): ("GPL-3.0", "own", "p/vendor/LICENSE"),
        ("p/vendor/lib/c.py", ""): ("GPL-3.0", "inherited", "p/vendor/COPYING.txt"),
        ("p/closed/licence.md", "Ask first."): (
            UNKNOWN_LICENSE,
            "own",
            "p/closed/licence.md",
        ),
        ("p/closed/d.py", "code"): (
            UNKNOWN_LICENSE,
            "inherited",
            "p/closed/licence.md",
        ),
        ("pp/e.py", "code"): (None, None, None),
        ("", "code"): (None, None, None),
        (None, MIT): ("MIT", "own", None),
    }
    skewed_rows = [(f"p/hot/{i % 50}.py", "") for i in range(100)]
    result_df = scan_licenses(make_files_df(spark, [*expected, *skewed_rows])).select(
        "path", "license", "origin", "license_path"
    )
    inherited_rows = [
        (path, "MIT", "inherited", "p/LICENSE") for path, _ in skewed_rows
    ]
    assert_rows(
        result_df,
        [
            *((path, *license_info) for (path, _), license_info in expected.items()),
            *inherited_rows,
        ],
    )


def test_edge_cases_inherit_root_license_unless_path_is_null(spark):
    path_col = when(col("doc_id") == 1, "LICENSE").otherwise(
        concat(lit("a/"), "doc_id")
    )
    result_df = scan_licenses(
        make_documents_df(spark, [*edge_case_rows(), (1, MIT)]).withColumn(
            "path", path_col
        )
    )
    expected = [(doc_id, doc_id and "MIT") for doc_id, _ in edge_case_rows()]
    assert_rows(result_df.select("doc_id", "license"), [*expected, (1, "MIT")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).count() == 0
