"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cyclemart.dashboards.explore import Between, Pivot, explore
from cyclemart.ingestion.crm_extracts import load_extracts
from cyclemart.ingestion.loading import ingest_with_report
from cyclemart.marts.churn import SUBSCRIPTION_MART
from cyclemart.periods import MONTH_SETTINGS, Periods, parse_month
from cyclemart.plans import scoring
from cyclemart.plans.build import build, rebuild
from cyclemart.plans.lineage import Models
from cyclemart.plans.nightly import refresh, refresh_marts, with_ingested_rows
from cyclemart.plans.reload import reload_corrections
from cyclemart.quality.checks import source_report
from cyclemart.quality.vault_checks import vault_report
from cyclemart.query_index import QUERIES
from cyclemart.session import build_session
from cyclemart.sources.export_folder import read_export_folder
from cyclemart.sources.tables import (
    Sources,
    empty_sources,
    folder_sources,
    table_path,
    read_table_stream,
)
from cyclemart.storage.warehouse import Warehouse
from cyclemart.streaming import crm as crm_streams
from cyclemart.streaming import payments as payment_streams
from cyclemart.streaming.runner import Runner

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Start function for each streaming job. Each takes a runner, a stream reader and the static models.
_STREAM_STARTERS: dict[str, Callable[[Runner, Sources, Models], StreamingQuery]] = {
    "staging": lambda runner, read_stream, _: payment_streams.stage_payments(
        runner, read_stream("payments_raw")
    ),
    "quality": lambda runner, read_stream, _: payment_streams.count_failures(
        runner, read_stream("payments_raw")
    ),
    "vault": lambda runner, read_stream, _: payment_streams.load_vault(
        runner, read_stream("payments_raw")
    ),
    "daily": lambda runner, read_stream, _: payment_streams.maintain_daily_payments(
        runner, read_stream("payments_raw")
    ),
    "fact": lambda runner, read_stream, models: payment_streams.maintain_fact(
        runner, read_stream("payments_raw"), models.provider_ids
    ),
    "subscriptions": lambda runner, read_stream, models: crm_streams.track_subscriptions(
        runner, read_stream("crm_providers"), models.programs
    ),
    "engagement": lambda runner, read_stream, _: crm_streams.track_engagement(
        runner, read_stream("crm_activities"), read_stream("call_center_calls")
    ),
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _create_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    read_source = (
        folder_sources(spark, args.sources) if args.sources else empty_sources(spark)
    )
    exports_dir = getattr(args, "exports", None)
    return lambda name: (
        read_export_folder(spark, exports_dir)
        if exports_dir and name == "export_files"
        else read_source(name)
    )


def _create_periods(args: argparse.Namespace) -> Periods:
    return Periods(args.first_month, args.last_month)


def _create_models(warehouse: Warehouse, args: argparse.Namespace) -> Models:
    return Models(
        with_ingested_rows(warehouse, _create_sources(warehouse.spark, args)),
        _create_periods(args),
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land and load the pending export files."""
    read_source = _create_sources(spark, args)
    return ingest_with_report(
        _create_warehouse(spark, args),
        read_source("export_files"),
        read_source("ingestion_log"),
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load export files as they arrive."""
    runner = Runner(_create_warehouse(spark, args), args.interval)
    payment_streams.watch_folder(runner, args.exports).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update warehouse tables as new Parquet files arrive in the source table directories."""

    def read_stream(name: str) -> DataFrame:
        return read_table_stream(
            spark, table_path(args.sources, name), name, args.files_per_batch
        )

    runner = Runner(_create_warehouse(spark, args), args.interval)
    _STREAM_STARTERS[args.job](
        runner, read_stream, Models.over(spark, args.sources)
    ).awaitTermination()


def _load_crm(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the CRM provider and program CSV extracts."""
    loaded_df = load_extracts(
        _create_warehouse(spark, args), args.providers, args.programs
    )
    return loaded_df.groupBy("program_name").count()


def _nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load pending export files into the payment fact and, given a month range, refresh the marts and features."""
    if args.first_month:
        return refresh_marts(
            _create_warehouse(spark, args),
            _create_sources(spark, args),
            _create_periods(args),
        )
    return refresh(_create_warehouse(spark, args), _create_sources(spark, args))


def _reload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload the export files that were corrected after loading, and restate the payment fact."""
    return reload_corrections(
        _create_warehouse(spark, args), _create_sources(spark, args)
    ).filter("reload_action <> 'UNCHANGED'")


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the models, e.g. after a program change, and list the restated provider-months."""
    return rebuild(
        _create_warehouse(spark, args),
        _create_sources(spark, args),
        _create_periods(args),
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build every model from staging to the marts."""
    return build(
        _create_warehouse(spark, args),
        _create_sources(spark, args),
        _create_periods(args),
    )


def _check_sources(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run data quality checks on the raw tables."""
    read_source = with_ingested_rows(
        _create_warehouse(spark, args), _create_sources(spark, args)
    )
    return (
        source_report(read_source("payments_raw"), read_source("providers_raw"))
        .cache()
        .orderBy("passed", "test_name")
    )


def _check_vault(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run data quality checks on the stored vault tables."""
    return (
        vault_report(_create_warehouse(spark, args)).cache().orderBy("passed", "test")
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save the churn model, and score the held-out snapshot."""
    warehouse = _create_warehouse(spark, args)
    return scoring.train_and_test(warehouse, _create_models(warehouse, args))


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the providers at the last month's close with the saved churn model."""
    warehouse = _create_warehouse(spark, args)
    return scoring.forecast_churn(warehouse, _create_models(warehouse, args))


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query dimensions and measures from the stored subscription mart."""
    mart_df = _create_warehouse(spark, args).read(SUBSCRIPTION_MART)
    pivot = Pivot(*args.pivot) if args.pivot else None
    return explore(
        mart_df,
        args.dimensions,
        args.measures,
        filters=dict(args.filter),
        pivot=pivot,
        sorts=args.sort,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a directory of source tables."""
    for name, config_key in MONTH_SETTINGS.items():
        spark.conf.set(config_key, getattr(args, name).isoformat()[:7])
    logger.info("monthly results run from %s to %s", args.first_month, args.last_month)
    return QUERIES[args.name](spark, args.sources)


def _parse_field_filter(text: str) -> tuple[str, list[str] | Between]:
    """Parse a filter of the form ``field=a,b`` or ``field=low..high``."""
    field, _, values = text.partition("=")
    if ".." in values:
        return field, Between(*[bound or None for bound in values.split("..", 1)])
    return field, values.split(",")


def _build_month_parser(*, required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    for option in ("--first-month", "--last-month"):
        parser.add_argument(
            option, type=parse_month, metavar="YYYY-MM", required=required
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    common_opts, warehouse_opts, source_opts, export_opts, check_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    month_opts = _build_month_parser(required=True)
    common_opts.add_argument(
        "--master", help="Spark master; by default spark-submit chooses it"
    )
    common_opts.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder of the warehouse, on shared storage"
    )
    warehouse_opts.add_argument(
        "--database", default="cyclemart", help="catalog database that names the tables"
    )
    source_opts.add_argument(
        "--sources",
        help="folder with a <table>.parquet per source table; by default all are empty",
    )
    export_opts.add_argument(
        "--exports",
        help="mounted folder of the export server; by default the table export_files",
    )
    check_opts.add_argument(
        "--strict", action="store_true", help="exit with status 1 if a test fails"
    )

    parser = argparse.ArgumentParser(
        prog="cyclemart", description="Payment, subscription and churn analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            parents=[*parents, common_opts],
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("ingest", _ingest, warehouse_opts, source_opts, export_opts)
    add_command(
        "nightly",
        _nightly,
        warehouse_opts,
        source_opts,
        export_opts,
        _build_month_parser(required=False),
    )
    add_command("reload", _reload, warehouse_opts, source_opts, export_opts)
    add_command("build", _build, warehouse_opts, source_opts, month_opts)
    add_command("rebuild", _rebuild, warehouse_opts, source_opts, month_opts)
    add_command(
        "check-sources", _check_sources, warehouse_opts, source_opts, check_opts
    )
    add_command("check-vault", _check_vault, warehouse_opts, check_opts)
    add_command("train", _train, warehouse_opts, source_opts, month_opts)
    add_command("forecast", _forecast, warehouse_opts, source_opts, month_opts)

    watch_parser = add_command("watch", _watch, warehouse_opts)
    watch_parser.add_argument(
        "--exports", required=True, help="mounted folder of the export server"
    )
    watch_parser.add_argument(
        "--interval", help='keep running and look this often, such as "1 minute"'
    )

    stream_parser = add_command("stream", _stream, warehouse_opts)
    stream_parser.add_argument("job", choices=_STREAM_STARTERS)
    stream_parser.add_argument(
        "--sources",
        required=True,
        help="folder with a folder <table>.parquet per source table",
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_parser.add_argument(
        "--interval", help='keep running and look this often, such as "1 minute"'
    )

    load_crm_parser = add_command("load-crm", _load_crm, warehouse_opts)
    load_crm_parser.add_argument(
        "--providers",
        required=True,
        help="CSV file or folder with all provider extracts so far",
    )
    load_crm_parser.add_argument(
        "--programs", required=True, help="CSV file or folder with the program extract"
    )

    explore_parser = add_command("explore", _explore, warehouse_opts)
    explore_parser.add_argument("--dimensions", nargs="*", default=[])
    explore_parser.add_argument("--measures", nargs="*", default=[])
    explore_parser.add_argument(
        "--filter",
        type=_parse_field_filter,
        action="append",
        default=[],
        metavar="FIELD=A,B|LOW..HIGH",
    )
    explore_parser.add_argument(
        "--pivot", type=_parse_field_filter, metavar="DIMENSION=A,B"
    )
    explore_parser.add_argument(
        "--sort",
        action="append",
        default=[],
        help="a result column; --sort=-COLUMN descends",
    )

    query_parser = add_command("query", _query, _build_month_parser(required=False))
    query_parser.set_defaults(
        first_month=Periods.first_month, last_month=Periods.last_month
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--sources",
        required=True,
        help="folder with a <table>.parquet per source table",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command given in ``argv`` using ``spark`` or a new session, and return the exit status."""
    args = (parser := _build_parser()).parse_args(argv)
    if (vars(args).get("first_month") is None) != (
        vars(args).get("last_month") is None
    ):
        parser.error("--first-month and --last-month go together")
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cyclemart").setLevel(logging.INFO)
    result_df = args.command(spark or build_session(args.master), args)
    if result_df is None:
        return 0
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=False)
    return int(
        getattr(args, "strict", False) and not result_df.filter("NOT passed").isEmpty()
    )
