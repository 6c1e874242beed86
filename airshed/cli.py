"""Command-line interface with one subcommand per job. Exits with 1 if a load or check fails."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone
from functools import partial
from importlib import import_module
from inspect import getmembers, isfunction
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airshed import tables
from airshed.dimensions.starter import build_starter_updates
from airshed.ingestion.requests import RELOAD_DAYS
from airshed.marts.daily import control_totals
from airshed.marts.units import FACTORS, standard_factors
from airshed.plans import dimensions, ingest, publish, quality, scheduled, setup
from airshed.plans.report import build_operator_listings
from airshed.plans.reset import recover_unfinished_updates, reset
from airshed.plans.transform import harmonise, transform
from airshed.quality.listings import write_listings
from airshed.session import build_session
from airshed.sources import landing
from airshed.sources.api import HttpSource
from airshed.sources.folder import TableFolder, read_csv_table
from airshed.sources.scratch import scratch_scope
from airshed.sources.warehouse import UnfinishedUpdateError, Warehouse
from airshed.streaming import alerts, freshness, index, readings, runner

log = logging.getLogger(__name__)

API_URL_VARIABLE = "AIRSHED_API_URL"
API_KEY_VARIABLE = "AIRSHED_API_KEY"

_QUERY_PACKAGES = (
    "plans",
    "dimensions",
    "ingestion",
    "marts",
    "compliance",
    "dashboard",
    "quality",
    "monitoring",
    "streaming",
    "models",
)

_STREAMS = {
    "ingest": (readings.stage_responses, landing.stream_responses),
    "marts": (readings.revise_marts, landing.stream_deliveries),
    "report": (readings.revise_report, landing.stream_deliveries),
    "alerts": (alerts.update_alerts, landing.stream_deliveries),
    "freshness": (freshness.update_freshness, landing.stream_deliveries),
    "index": (index.revise_index, landing.stream_deliveries),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"airshed.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return setup.create_warehouse(spark, args.root, args.name)


def _live_source(args: Namespace) -> tuple[HttpSource, str]:
    for env_var in (API_URL_VARIABLE, API_KEY_VARIABLE):
        if not os.environ.get(env_var):
            raise SystemExit(f"Set {env_var} to read from the source.")
    source = HttpSource(os.environ[API_KEY_VARIABLE], args.timeout, args.connections)
    return source, os.environ[API_URL_VARIABLE]


def _read_dimension_updates(
    spark: SparkSession, args: Namespace
) -> dict[tables.Table, DataFrame]:
    if args.starter:
        return build_starter_updates(spark)
    return TableFolder(spark, args.updates).updates if args.updates else {}


def _build_ingest_step(spark: SparkSession, args: Namespace) -> scheduled.IngestJob:
    if args.responses:
        responses = landing.read_responses(spark, args.responses)
        return partial(ingest.ingest_responses, responses=responses)
    if args.deliveries:
        deliveries = landing.read_deliveries(spark, args.deliveries)
        return partial(ingest.merge_deliveries, deliveries=deliveries)
    if args.resume:
        interrupted_run = ingest.LiveRun(*_live_source(args), run_id=args.resume)
        return partial(ingest.resume_run, run=interrupted_run)
    run = ingest.LiveRun(*_live_source(args))
    if args.owed:
        return partial(ingest.ingest_owed, run=run)
    if args.history:
        start, end = args.history
        return partial(ingest.ingest_history, run=run, start=start, end=end)
    return partial(ingest.ingest_recent, run=run, days=args.days)


def _create(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse layers, tables and views, preserving existing data."""
    settings = {"buckets": args.buckets, "delivery_log": args.delivery_log}
    warehouse = setup.create_warehouse(spark, args.root, args.name, **settings)
    if args.take_over:
        setup.import_tables(
            warehouse, TableFolder(spark, args.take_over), tables.BASE_TABLES
        )
    setup.count_table_rows(warehouse).show(truncate=False)


def _catalogue(spark: SparkSession, args: Namespace) -> None:
    """Refresh locations and sensors from the source's catalogue."""
    warehouse = _open_warehouse(spark, args)
    landing_path = f"{warehouse.root}/landing/catalogue-{uuid4()}"
    pages = dimensions.fetch_catalogue(spark, *_live_source(args), landing_path)
    dimensions.summarize_dimension_loads(
        warehouse, dimensions.load_catalogue(warehouse, pages)
    ).show()
    if unreadable_count := dimensions.count_unreadable_pages(pages):
        raise ingest.LoadError(
            f"Catalogue pages that could not be read: {unreadable_count}."
        )


def _dimensions(spark: SparkSession, args: Namespace) -> None:
    """Load updates into the location, pollutant, sensor and limit rule dimensions."""
    warehouse = _open_warehouse(spark, args)
    load_results = dimensions.load_dimensions(
        warehouse, _read_dimension_updates(spark, args)
    )
    dimensions.summarize_dimension_loads(warehouse, load_results).show()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load dimension updates, then ingest readings from the source API or the given files."""
    warehouse = _open_warehouse(spark, args)
    ingest_step = _build_ingest_step(spark, args)
    dimensions.load_dimensions(warehouse, _read_dimension_updates(spark, args))
    merge_result = ingest_step(warehouse)
    log.info("Merged %d readings.", merge_result.arrived.count())
    merge_result.require_success()


def _plan_refetch(spark: SparkSession, args: Namespace) -> None:
    """Store the time windows still missing from landed responses, for 'ingest --owed' to fetch."""
    ingest.plan_refetch(
        _open_warehouse(spark, args), landing.read_responses(spark, args.responses)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a delivery log into the stored version history of its readings."""
    ingest.store_reading_versions(
        _open_warehouse(spark, args), landing.read_deliveries(spark, args.deliveries)
    )


def _harmonise(spark: SparkSession, args: Namespace) -> None:
    """Convert readings to their pollutant's default unit and store them."""
    factors_path = args.factors
    factors = (
        read_csv_table(spark, factors_path, FACTORS)
        if factors_path
        else standard_factors(spark)
    )
    harmonise(_open_warehouse(spark, args), factors)


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the fact table and the daily table."""
    warehouse = _open_warehouse(spark, args)
    job = scheduled.catch_up if args.incremental else transform
    job(warehouse)
    today = datetime.now(timezone.utc).date()
    inputs = map(warehouse.read, (tables.READINGS, tables.SENSORS, tables.LOCATIONS))
    control_totals(*inputs, today).show()


def _test(spark: SparkSession, args: Namespace) -> None:
    """Run the quality checks and store their results."""
    warehouse = _open_warehouse(spark, args)
    quality.run_checks(warehouse)
    build_operator_listings(warehouse)["checks"].ordered().show(truncate=False)
    quality.enforce_quality_gate(warehouse)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Write and show a status report of recent runs, dimensions, latest results and checks."""
    warehouse = _open_warehouse(spark, args)
    timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    output_path = args.output or f"{warehouse.root}/reports/{timestamp}"
    for section, df in write_listings(
        build_operator_listings(warehouse), output_path
    ).items():
        print(f"{section}, in full at {output_path}/{section}")
        df.orderBy("position").show(args.rows, truncate=False)


def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the date dimension and the dashboard's monthly summary."""
    warehouse = _open_warehouse(spark, args)
    publish.rebuild_date_dimension(warehouse)
    publish.rebuild_monthly_summary(warehouse)


def _outlook(spark: SparkSession, args: Namespace) -> None:
    """Forecast and store the mean and exceedance risk for a UTC day."""
    warehouse = _open_warehouse(spark, args)
    if args.retrain:
        publish.train_forecast_models(warehouse)
    publish.store_forecast(warehouse, args.day)


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Truncate the loaded and derived tables, keeping the dimensions."""
    reset(_open_warehouse(spark, args))


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Complete updates that an interrupted job left partially published."""
    recover_unfinished_updates(_open_warehouse(spark, args))


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, transformation and quality checks."""
    job = scheduled.run_increment if args.incremental else scheduled.run_all
    job(
        _open_warehouse(spark, args),
        _read_dimension_updates(spark, args),
        _build_ingest_step(spark, args),
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates tables as files arrive in a landing folder."""
    warehouse = _open_warehouse(spark, args)
    job, read_stream = _STREAMS[args.job]
    stream = read_stream(spark, args.input, args.files_per_batch)
    runner.start(job, warehouse, stream, args.checkpoint, args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a warehouse or a folder of tables without modifying it."""
    result = discover_queries()[args.query](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _utc_midnight(day: str) -> datetime:
    return datetime.combine(date.fromisoformat(day), time.min, timezone.utc)


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--timeout",
        type=float,
        default=HttpSource.timeout_seconds,
        help="seconds per request",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=HttpSource.connections,
        help="requests at a time",
    )


def _add_update_options(parser: ArgumentParser, required: bool) -> None:
    updates_group = parser.add_mutually_exclusive_group(required=required)
    updates_group.add_argument(
        "--updates", metavar="FOLDER", help="tables of dimension updates"
    )
    updates_group.add_argument(
        "--starter", action="store_true", help="load the starter network"
    )


def _add_load_options(parser: ArgumentParser) -> None:
    _add_update_options(parser, required=False)
    _add_source_options(parser)
    input_group = parser.add_mutually_exclusive_group()
    input_group.add_argument(
        "--responses", metavar="FOLDER", help="responses as JSON lines"
    )
    input_group.add_argument(
        "--deliveries", metavar="FOLDER", help="parsed readings as Parquet"
    )
    input_group.add_argument(
        "--days", type=int, default=RELOAD_DAYS, help="days to ask the source for"
    )
    input_group.add_argument(
        "--resume", metavar="RUN_ID", help="finish a live run that has stopped"
    )
    input_group.add_argument(
        "--owed", action="store_true", help="ask for what plan-refetch has stored"
    )
    input_group.add_argument(
        "--history",
        nargs=2,
        type=_utc_midnight,
        metavar=("FROM", "UNTIL"),
        help="ask the source for what is missing between two UTC dates",
    )


def _add_incremental_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--incremental", action="store_true", help="redo only the weeks loaded"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="airshed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler is not _query:
            subparser.add_argument("root", help="the warehouse's folder")
            subparser.add_argument(
                "--name", default="airshed", help="the prefix of its databases"
            )
        return subparser

    create = add_command("create", _create)
    create.add_argument(
        "--buckets", type=int, help="parts per week of a new staging table"
    )
    create.add_argument(
        "--delivery-log", action=BooleanOptionalAction, help="streams follow it"
    )
    create.add_argument(
        "--take-over",
        metavar="FOLDER",
        help="replace readings, runs and dimensions with these",
    )
    _add_source_options(add_command("catalogue", _catalogue))
    _add_update_options(add_command("dimensions", _dimensions), required=True)
    _add_load_options(add_command("ingest", _ingest))
    _add_incremental_option(add_command("transform", _transform))
    add_command("test", _test)
    add_command("plan-refetch", _plan_refetch).add_argument(
        "responses", help="a folder of JSON lines"
    )
    add_command("compact", _compact).add_argument(
        "deliveries", help="a folder of Parquet files"
    )
    add_command("harmonise", _harmonise).add_argument(
        "--factors", metavar="CSV", help="your own factors"
    )
    add_command("summarise", _summarise)
    add_command("reset", _reset)
    add_command("recover", _recover)

    check = add_command("check", _check)
    check.add_argument(
        "--output", metavar="FOLDER", help="by default, one under ROOT/reports"
    )
    check.add_argument(
        "--rows", type=int, default=50, help="rows to show of each listing"
    )

    outlook = add_command("outlook", _outlook)
    outlook.add_argument(
        "day", type=date.fromisoformat, help="the day after the last one loaded"
    )
    outlook.add_argument("--retrain", action="store_true", help="fit new models first")

    run_all = add_command("run-all", _run_all)
    _add_load_options(run_all)
    _add_incremental_option(run_all)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("input", help="the landing folder")
    stream.add_argument("checkpoint", help="a shared folder for the stream's progress")
    stream.add_argument(
        "--every", help="an interval such as '1 hour'; by default, run once"
    )
    stream.add_argument("--files-per-batch", type=int)

    query = add_command("query", _query)
    query.add_argument("query", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("folder", help="a warehouse, or a folder of Parquet tables")
    query.add_argument(
        "--output", metavar="FOLDER", help="write Parquet to this new folder"
    )
    query.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.run(spark or build_session(), args)
    except (ingest.LoadError, quality.QualityGateError, UnfinishedUpdateError) as exc:
        log.error("%s", exc)
        return 1
    return 0
