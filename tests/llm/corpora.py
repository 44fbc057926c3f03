"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows

# Internal and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "row_key",
    "serial",
    "digest",
    "word",
    "bits",
    "lane",
    "place",
    "size",
    "kept",
    "score",
    "label",
    "ids",
    "count",
    "node",
    "start",
    "spans",
    "a.b",
)


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate seeded random text whose words contain only letters."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return " ".join(
        "w" + "".join("aeioubdkmr"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long text, a very long word, null IDs, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "É 😀 \0",
        random_text(first_id, 200_000, 10**6),
        "x" * 100_000,
    ]
    duplicate = (first_id + 10, random_text(first_id + 1, 80))
    id_cases = [
        (None, random_text(first_id + 2, 70)),
        (None, None),
        duplicate,
        duplicate,
        (first_id + 10, "another text"),
    ]
    return [*enumerate(texts, first_id), *id_cases]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and one extra column per name in ``CLASHING_NAMES``."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), 3), "doc_id long, text string"
    )
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def write_corpus(data_dir, **tables: DataFrame) -> str:
    """Write ``tables`` to ``data_dir`` as Parquet, in the layout the queries expect."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_matches_definition(
    result_df: DataFrame, data_dir: str, reference_sql: str
) -> None:
    """Assert that ``result_df`` has the same columns and rows as ``reference_sql`` run on the documents in DuckDB."""
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.register(
            "documents",
            result_df.sparkSession.read.parquet(
                f"{data_dir}/documents.parquet"
            ).toArrow(),
        )
        expected = conn.sql(reference_sql)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
