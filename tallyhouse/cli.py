"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import DataError
from tallyhouse.functions.times import TUESDAY
from tallyhouse.jobs import queries as job_queries
from tallyhouse.jobs.backfill import FAILED, last_week, run_backfill
from tallyhouse.jobs.late_orders import reload_missed_orders
from tallyhouse.jobs.loads import LoadOptions, run_full_load, run_increment, run_rebuild
from tallyhouse.jobs.mart import check_mart, fill_calendar, import_mart
from tallyhouse.jobs.retention import backfill_retention, run_retention
from tallyhouse.models import queries as model_queries
from tallyhouse.quality import queries as quality_queries
from tallyhouse.reports import queries as report_queries
from tallyhouse.session import start_session
from tallyhouse.sources.dataset import ACTIVITY_LOG, ORDER_INCREMENTS, Dataset
from tallyhouse.streaming import queries as stream_queries
from tallyhouse.streaming.activity import start_lead_ups, start_sessions
from tallyhouse.streaming.feeds import read_stream
from tallyhouse.streaming.orders import (
    start_dimensions,
    start_retention,
    start_sales,
    start_staging,
)
from tallyhouse.streaming.revenue import start_hourly_revenue
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Exit code for input that cannot be loaded. Schedulers should treat it as non-retryable.
EXIT_DATA_ERROR = 65

# Maps each streaming job to its start function and input feeds.
STREAMS = {
    "staging": (start_staging, [ORDER_INCREMENTS]),
    "dimensions": (start_dimensions, [ORDER_INCREMENTS]),
    "sales": (start_sales, [ORDER_INCREMENTS]),
    "retention": (start_retention, [ORDER_INCREMENTS]),
    "hourly-revenue": (start_hourly_revenue, [ORDER_INCREMENTS]),
    "sessions": (start_sessions, [ACTIVITY_LOG]),
    "lead-ups": (start_lead_ups, [ORDER_INCREMENTS, ACTIVITY_LOG]),
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all `queries` modules. Each takes a session and a directory of Parquet tables."""
    return {
        name: function
        for module in (
            job_queries,
            quality_queries,
            report_queries,
            stream_queries,
            model_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = spark or start_session()
    try:
        args.run(
            (
                Warehouse(spark, args.warehouse, args.schema_prefix)
                if "warehouse" in args
                else spark
            ),
            args,
        )
    except DataError as error:
        log.error("%s: %s", type(error).__name__, error)
        return EXIT_DATA_ERROR
    return 0


def _set_up(warehouse: Warehouse, args: Namespace) -> None:
    """Create missing tables and columns, and undo any write that was cut short."""
    warehouse.set_up()
    if args.import_mart:
        import_mart(warehouse, Dataset(warehouse.spark, args.import_mart))
    if args.calendar:
        fill_calendar(warehouse, *args.calendar)


def _full_load(warehouse: Warehouse, args: Namespace) -> None:
    """Load the history export."""
    run_full_load(warehouse, args.input, args.run_id, LoadOptions(strict=args.strict))


def _increment(warehouse: Warehouse, args: Namespace) -> None:
    """Load one business date, and on a Tuesday fill the retention mart."""
    run_increment(
        warehouse, args.input, args.date, args.run_id, LoadOptions(strict=args.strict)
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load the business dates of a range that are not loaded yet, oldest first."""
    start_date, end_date = args.dates or last_week(args.today)
    options = LoadOptions(strict=args.strict)
    results = run_backfill(
        warehouse,
        args.input,
        start_date,
        end_date,
        options,
        days_per_run=args.days_per_run,
        reload=args.reload,
    )
    if failures := [
        f"{result.business_date}: {result.detail}"
        for result in results
        if result.outcome == FAILED
    ]:
        raise DataError("; ".join(failures))


def _rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Load every export and increment in one pass, then check the mart."""
    run_rebuild(warehouse, args.input, LoadOptions(strict=args.strict))


def _late_orders(warehouse: Warehouse, args: Namespace) -> None:
    """Load the orders that came with another day's increment, where their key has no sale yet."""
    reload_missed_orders(warehouse)


def _retention(warehouse: Warehouse, args: Namespace) -> None:
    """Fill the retention mart for one business date, or else for every Tuesday."""
    if args.date:
        run_retention(warehouse, args.date, None if args.any_weekday else TUESDAY)
    else:
        backfill_retention(warehouse)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a table current from the Parquet files that land in each feed's subfolder of the input."""
    start_stream, layouts = STREAMS[args.job]
    feeds = (
        read_stream(
            warehouse.spark, f"{args.input}/{layout.name}", layout, args.max_files
        )
        for layout in layouts
    )
    start_stream(warehouse, *feeds, every=args.every).awaitTermination()


def _check(warehouse: Warehouse, args: Namespace) -> None:
    """Check every key and reference of the mart."""
    check_mart(warehouse)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a job, audit, report or model on a folder of Parquet tables."""
    _output_query_result(spark, args, **({"root": args.root} if args.root else {}))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score with a model that `query --warehouse` has fitted and saved."""
    _output_query_result(spark, args, root=args.root, fit=False)


def _output_query_result(
    spark: SparkSession, args: Namespace, **options: object
) -> None:
    query = named_queries()[args.name]
    parameters = inspect.signature(query).parameters
    date_params = [
        name
        for name, parameter in parameters.items()
        if parameter.annotation.startswith("date")
    ]
    if len(args.dates) > len(date_params):
        raise SystemExit(
            f"{args.name} takes {len(date_params)} dates: {', '.join(date_params) or 'none'}"
        )
    if not options.keys() <= parameters.keys():
        raise SystemExit(
            f"only these queries keep anything in a warehouse: {', '.join(_queries_with_parameter('root'))}"
        )
    result_df = query(
        spark, args.input, **dict(zip(date_params, args.dates)), **options
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _queries_with_parameter(parameter: str) -> list[str]:
    return sorted(
        name
        for name, query in named_queries().items()
        if parameter in inspect.signature(query).parameters
    )


def _parser() -> ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse_parser.add_argument(
        "--schema-prefix", help="what the names of its catalog schemas start with"
    )
    load_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    load_parser.add_argument(
        "--input", required=True, help="the folder that holds the deliveries"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse a delivery with any fault"
    )

    parser = ArgumentParser(
        prog="tallyhouse", description="Load and analyse a shop's sales mart."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    setup_parser = add_command("set-up", _set_up, warehouse_parser)
    setup_parser.add_argument(
        "--calendar", nargs=2, help="add the missing days of this range", **date_kwargs
    )
    setup_parser.add_argument(
        "--import-mart",
        metavar="FOLDER",
        help="replace the star schema with these Parquet tables",
    )

    add_command("full-load", _full_load, load_parser).add_argument(
        "--run-id", help="read only this run folder"
    )

    increment_parser = add_command("increment", _increment, load_parser)
    increment_parser.add_argument("--date", required=True, **date_kwargs)
    increment_parser.add_argument(
        "--run-id", help="read this run folder, whatever its name"
    )

    backfill_parser = add_command("backfill", _backfill, load_parser)
    date_range_group = backfill_parser.add_mutually_exclusive_group()
    date_range_group.add_argument(
        "--dates", nargs=2, help="the first and last business date", **date_kwargs
    )
    date_range_group.add_argument(
        "--today",
        default=date.today(),
        help="load the seven dates before this one",
        **date_kwargs,
    )
    backfill_parser.add_argument(
        "--days-per-run", type=int, default=1, help="load this many dates in one pass"
    )
    backfill_parser.add_argument(
        "--reload",
        action="store_true",
        help="also run the dates that are loaded already",
    )

    add_command("rebuild", _rebuild, load_parser)
    add_command("late-orders", _late_orders, warehouse_parser)

    retention_parser = add_command("retention", _retention, warehouse_parser)
    retention_parser.add_argument("--date", **date_kwargs)
    retention_parser.add_argument(
        "--any-weekday", action="store_true", help="also if the date is no Tuesday"
    )

    stream_parser = add_command("stream", _stream, warehouse_parser)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--input",
        required=True,
        help=f"holds {ORDER_INCREMENTS.name}/ and {ACTIVITY_LOG.name}/",
    )
    stream_parser.add_argument(
        "--every",
        help="a pace such as '1 minute'; without it the job catches up and ends",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files of a feed in one micro-batch"
    )

    add_command("check", _check, warehouse_parser)

    results_parser = ArgumentParser(add_help=False)
    results_parser.add_argument(
        "--input",
        required=True,
        help="a folder of tables, or for the mart's a warehouse",
    )
    results_parser.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    results_parser.add_argument(
        "--dates",
        nargs="+",
        default=[],
        help="the query's dates, such as a model's cutoff",
        **date_kwargs,
    )

    query_parser = add_command("query", _query, results_parser)
    query_parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    query_parser.add_argument(
        "--warehouse", dest="root", help="where an export or a fitted model is kept"
    )

    score_parser = add_command("score", _score, results_parser)
    score_parser.add_argument(
        "name",
        choices=_queries_with_parameter("fit"),
        metavar="NAME",
        help="one of %(choices)s",
    )
    score_parser.add_argument(
        "--warehouse", dest="root", required=True, help="where the model is kept"
    )
    return parser
