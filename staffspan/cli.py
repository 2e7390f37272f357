"""Command-line interface: ``python -m staffspan --help``."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from staffspan.catalog import QUERIES, STREAM_JOBS
from staffspan.plans.backfill import ExtractMismatchError, MonthlyDailyTable
from staffspan.plans.refresh import full_refresh
from staffspan.plans.restate import IncrementalDailyTable
from staffspan.session import build_session
from staffspan.settings import ACCUMULATION_CUTOFF, ALLOWED_GAP_DAYS, CALENDAR, Period
from staffspan.sources import inputs, schemas
from staffspan.sources.warehouse import CatalogWarehouse, FolderWarehouse
from staffspan.streaming.feeds import read_file_stream

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (schemas.SchemaError, ExtractMismatchError) as error:
        raise SystemExit(f"an input cannot be used: {error}") from error


def _refresh(options: Namespace) -> None:
    """Rebuild the four reporting tables from an extract and two position sheets."""
    spark = build_session()
    if options.database:
        warehouse = CatalogWarehouse(
            spark, options.database, options.format, options.run_id
        )
    else:
        warehouse = FolderWarehouse(spark, options.output, options.run_id)
    summary = full_refresh(
        warehouse,
        options.extract,
        options.tracker,
        options.positions,
        calendar=Period(*options.calendar),
        cutoff=options.cutoff,
        allowed_gap=options.allowed_gap,
        source_names=dict(options.column),
        line_breaks=not options.no_line_breaks,
        hash_ids=options.hash_ids,
    )
    _show(summary)


def _backfill(options: Namespace) -> None:
    """Write the missing months of the daily table, or replace the months given."""
    spark = build_session()
    extract = inputs.read_extract(
        spark, options.extract, dict(options.column), options.hash_ids
    )
    transactions = inputs.with_parsed_dates(extract)
    table = MonthlyDailyTable(spark, options.output, Period(*options.calendar))
    if months := options.month:
        table.write_months(transactions, months)
    else:
        months = table.resume(transactions)
    print(f"wrote {len(months)} months; {len(table.missing_months())} are missing")


def _restate(options: Namespace) -> None:
    """Apply a change log to the stored daily table, which the first run builds."""
    spark = build_session()
    column_mapping = dict(options.column)
    changes = inputs.read_changes(spark, options.changes, column_mapping)
    table = IncrementalDailyTable(spark, options.output, Period(*options.calendar))
    table.load(inputs.read_extract(spark, options.extract, column_mapping))
    _show(table.apply(changes))


def _run_stream(options: Namespace) -> None:
    """Run a stream job on a folder of arriving Parquet files, from where it last stopped."""
    job_type = STREAM_JOBS[options.job]
    if job_type.starts_from and not options.data:
        raise SystemExit(
            f"{options.job} starts from the input tables, so it needs --data"
        )
    spark = build_session()
    job = job_type(spark, options.state)
    job.load_from(options.data)
    feed = read_file_stream(spark, options.feed, schemas.TABLE_SCHEMAS[job.feed])
    job.start(feed, options.every).awaitTermination()


def _run_query(options: Namespace) -> None:
    """Run one ready-made query, and write its result or show the first rows."""
    result = QUERIES[options.query](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _list_queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _describe_query(options: Namespace) -> None:
    """Say what one ready-made query returns, and what it is for."""
    print(inspect.getdoc(QUERIES[options.query]))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="staffspan", description="Workforce reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh = _add_extract_arguments(add_command("refresh", _refresh))
    refresh.add_argument("--tracker", required=True, help="the position tracker as CSV")
    refresh.add_argument("--positions", required=True, help="the position list as CSV")
    refresh.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no CSV field holds a line break, so a large file can be read by many tasks",
    )
    target = refresh.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="folder to publish Parquet tables in")
    target.add_argument(
        "--database", help="catalog database to publish managed tables in"
    )
    refresh.add_argument(
        "--format", default="parquet", help="of the managed tables, e.g. delta"
    )
    refresh.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=ACCUMULATION_CUTOFF,
        help="day up to which term service accumulates (default: %(default)s)",
    )
    refresh.add_argument(
        "--allowed-gap",
        type=int,
        default=ALLOWED_GAP_DAYS,
        help="days of the longest break that leaves service continuous (default: %(default)s)",
    )
    refresh.add_argument(
        "--run-id", help="a restart under the same id skips the finished tables"
    )

    backfill = _add_extract_arguments(add_command("backfill", _backfill))
    backfill.add_argument("--output", required=True, help="folder of the table")
    backfill.add_argument(
        "--month",
        type=date.fromisoformat,
        action="append",
        help="first day of a month to write",
    )

    for rebuild_parser in (refresh, backfill):
        rebuild_parser.add_argument(
            "--hash-ids",
            action="store_true",
            help="the extract has no txn_id, so settle ties within a day by a hash of each row",
        )

    restate = _add_extract_arguments(add_command("restate", _restate))
    restate.add_argument("--changes", required=True, help="the change log as Parquet")
    restate.add_argument("--output", required=True, help="folder of the table")

    follow = add_command("follow", _run_stream)
    follow.add_argument("job", choices=STREAM_JOBS)
    follow.add_argument(
        "--feed", required=True, help="folder in which the files arrive"
    )
    follow.add_argument(
        "--state", required=True, help="folder of the job's tables and offsets"
    )
    follow.add_argument(
        "--data", help="folder of the input tables that the job starts from"
    )
    follow.add_argument(
        "--every", help="e.g. '5 minutes'; without it, stop when caught up"
    )

    run = _add_query_name_argument(add_command("run", _run_query))
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--output", help="new folder to write the result to as Parquet")

    add_command("list", _list_queries)
    _add_query_name_argument(add_command("describe", _describe_query))
    return parser


def _add_query_name_argument(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="a name that 'list' shows"
    )
    return parser


def _add_extract_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--extract", required=True, help="Parquet path, or name of a catalog table"
    )
    parser.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=[CALENDAR.start, CALENDAR.end],
        metavar=("FIRST", "LAST"),
        help=f"days that the daily table covers (default: {CALENDAR.start} {CALENDAR.end})",
    )
    parser.add_argument(
        "--column",
        type=_parse_source_mapping,
        action="append",
        default=[],
        metavar="NAME=SOURCE_NAME",
        help="what the inputs call a column, where that differs; may be repeated",
    )
    return parser


def _parse_source_mapping(text: str) -> tuple[str, str]:
    name, separator, source_name = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=SOURCE_NAME")
    return name, source_name
