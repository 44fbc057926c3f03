"""CLI that applies one corpus operator to a Parquet table and writes the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cyclemart.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    licenses,
    pii,
    sharding,
)
from cyclemart.llm.quality import keep_good, train_quality_model
from cyclemart.llm.substring_dedup import remove_repeated_passages
from cyclemart.llm.toxicity import train_toxicity_model
from cyclemart.session import build_session

Operator = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def _read_table(docs: DataFrame, path: str) -> DataFrame:
    return docs.sparkSession.read.parquet(path)


def _filter_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return keep_good(docs, train_quality_model(docs, _read_table(docs, args.labels)))


def _filter_toxicity(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return docs.filter(
        train_toxicity_model(docs, _read_table(docs, args.labels)).score() < 0.5
    )


def _drop_near_duplicates(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return jaccard_join.drop_near_duplicates(docs, args.shingle_words, args.threshold)


def _decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return decontamination.drop_contaminated(docs, _read_table(docs, args.benchmark))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cyclemart.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, operator: Operator
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new folder")
        subparser.add_argument(
            "--master", help="Spark master; by default spark-submit chooses it"
        )
        subparser.set_defaults(operator=operator)
        return subparser

    for subparser in (
        add_command(
            "filter-quality", "Keep the documents of good quality.", _filter_quality
        ),
        add_command(
            "filter-toxicity",
            "Keep the documents that are not toxic.",
            _filter_toxicity,
        ),
    ):
        subparser.add_argument(
            "--labels",
            required=True,
            help="table of doc_id and label; 1 is good, or toxic",
        )
    add_command(
        "dedup",
        "Keep one row of each text.",
        lambda docs, _: exact_dedup.drop_exact_duplicates(docs),
    )
    near_dedup_parser = add_command(
        "near-dedup",
        "Keep one row of each group of near copies.",
        _drop_near_duplicates,
    )
    near_dedup_parser.add_argument("--shingle-words", type=int, default=5)
    near_dedup_parser.add_argument("--threshold", type=float, default=0.8)
    substring_dedup_parser = add_command(
        "cut-repeats",
        "Cut repeated passages.",
        lambda docs, args: remove_repeated_passages(docs, args.window),
    )
    substring_dedup_parser.add_argument(
        "--window", type=int, default=50, help="words in the shortest passage"
    )
    decontaminate_parser = add_command(
        "decontaminate",
        "Keep the documents that hold no benchmark item.",
        _decontaminate,
    )
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="table of item_id, text and maybe answer"
    )
    add_command(
        "redact",
        "Replace personal data by its kind.",
        lambda docs, _: pii.redact(docs, pii.fit_span_model(docs)),
    )
    add_command(
        "licenses",
        "Find the licence of each file by its text and path.",
        lambda docs, _: licenses.scan_licenses(docs),
    )
    for subparser in (
        add_command(
            "encode",
            "Turn texts into ids.",
            lambda docs, args: bpe.encode(docs, bpe.Vocabulary.read(args.tokenizer)),
        ),
        add_command(
            "decode",
            "Turn ids into texts.",
            lambda docs, args: bpe.decode(docs, bpe.Vocabulary.read(args.tokenizer)),
        ),
    ):
        subparser.add_argument(
            "--tokenizer",
            help="byte-level BPE file; by default the one in $TOKENIZER_DIR",
        )
    shard_parser = add_command(
        "shard",
        "Write shards.",
        lambda docs, args: sharding.write_shards(docs, args.output, args.shards),
    )
    shard_parser.add_argument("--shards", type=int, required=True)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the subcommand given in ``argv``, using ``spark`` or a new session."""
    args = _build_parser().parse_args(argv)
    result = args.operator(
        (spark or build_session(args.master)).read.parquet(args.input), args
    )
    if result is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
