"""Command-line interface. Spark master and resources come from ``spark-submit`` or its defaults."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rosterworks.catalog import discover_queries
from rosterworks.operators.constraints import (
    ConstraintError,
    require_key,
    require_non_empty,
)
from rosterworks.plans import landing
from rosterworks.plans.refresh import Refresh, run_refresh
from rosterworks.schema import RAW_ROSTER_SCHEMA, RAW_TABLE
from rosterworks.session import build_session
from rosterworks.sources.database import build_range_predicates, read_database_table
from rosterworks.sources.deliveries import Deliveries
from rosterworks.sources.exports import write_csv
from rosterworks.sources.inputs import read_roster, read_roster_csv
from rosterworks.sources.scratch import materialize
from rosterworks.streaming.ingest import CsvIngest, stream_deliveries

MAX_DISPLAY_ROWS = 50

log = logging.getLogger("rosterworks")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if the data violates a constraint, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except ConstraintError as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV deliveries, build the warehouse and publish both export layers."""
    manifest_df = run_refresh(
        spark, options.input, options.output, options.as_of, database=options.database
    )
    _show(manifest_df)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate CSV deliveries and load them into the raw roster table."""
    deliveries = Deliveries(spark, options.input)
    tables = Refresh(spark, options.output, options.database).landing
    if options.whole_files:
        _show(landing.load_valid_files(deliveries, tables))
    else:
        loaded = landing.load_valid_records(deliveries, tables)
        _show(landing.reconcile_file_counts(deliveries, loaded, tables))
        log.info(
            "every file is accounted for in %s",
            tables.path(landing.RECONCILIATION_TABLE),
        )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the fact and dimension tables, and show any key violations."""
    refresh = Refresh(spark, options.output, options.database)
    if options.csv:
        raw_df = materialize(read_roster_csv(spark, options.csv, options.multi_line))
        require_key(raw_df, "empid")
    elif options.jdbc:
        raw_df = require_key(
            materialize(_read_database_roster(spark, options)), "empid"
        )
    elif options.data:
        raw_df = read_roster(spark, options.data)
    else:
        raw_df = refresh.loaded_roster()
    _show(refresh.build(require_non_empty(raw_df, "the roster"), options.as_of))


def _read_database_roster(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    properties = (
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
    )
    predicates = build_range_predicates("empid", options.key_cuts)
    return read_database_table(
        spark, options.jdbc, options.table, RAW_ROSTER_SCHEMA, predicates, properties
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the CSV datasets from the stored warehouse tables."""
    refresh = Refresh(spark, options.output)
    if options.resume:
        refresh.resume()
    else:
        refresh.publish()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the CSV files that arrived since the last run and load them into a table."""
    job = CsvIngest(spark, options.output)
    lines_df = stream_deliveries(spark, options.input)
    job.report_skipped(options.input)
    if options.follow:
        job.follow(lines_df).awaitTermination()
    else:
        _show(job.catch_up(lines_df))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet extracts, or over the output of a refresh."""
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_query_parameters(options.query)
    }
    result_df = options.query(spark, options.data, **kwargs)
    if options.csv:
        write_csv(result_df, options.csv)
    elif options.parquet:
        result_df.write.parquet(options.parquet)
    else:
        _show(result_df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rosterworks", description="Workforce analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    argument_specs = {
        "--input": dict(required=True, help="landing folder of the CSV deliveries"),
        "--output": dict(required=True, help="folder under which the tables are kept"),
        "--as-of": dict(required=True, type=_day, help="day that tenure runs up to"),
        "--database": dict(
            help="existing catalog database in which to register the tables"
        ),
        "--data": dict(
            help="folder of Parquet extracts to use instead of the loaded roster"
        ),
        "--csv": dict(help="trusted CSV extract to use instead of the loaded roster"),
        "--jdbc": dict(help="JDBC URL of a database to read the roster from instead"),
        "--table": dict(
            default=RAW_TABLE, help="the roster's table there; default: %(default)s"
        ),
        "--key-cuts": dict(
            nargs="+", default=[], help="ascending ids that split it among tasks"
        ),
        "--jdbc-options": dict(
            type=Path, help="JSON file of connection options, such as the user"
        ),
        "--multi-line": dict(
            action="store_true", help="the CSV extract has quoted line breaks"
        ),
        "--whole-files": dict(
            action="store_true", help="refuse a file if any record is faulty"
        ),
        "--resume": dict(
            action="store_true", help="keep the datasets that are complete"
        ),
        "--follow": dict(
            action="store_true", help="keep running and wait for more files"
        ),
    }

    def add_command(handler: Callable, *flags: str) -> argparse.ArgumentParser:
        subparser = _add_subparser(subparsers, handler.__name__.lstrip("_"), handler)
        subparser.set_defaults(command=handler)
        for flag in flags:
            subparser.add_argument(flag, **argument_specs[flag])
        return subparser

    add_command(_refresh, "--input", "--output", "--as-of", "--database")
    add_command(_load, "--input", "--output", "--whole-files", "--database")
    extract_flags = ("--data", "--csv", "--multi-line")
    jdbc_flags = ("--jdbc", "--table", "--key-cuts", "--jdbc-options")
    add_command(
        _build, "--output", "--as-of", "--database", *extract_flags, *jdbc_flags
    )
    add_command(_publish, "--output", "--resume")
    add_command(_ingest, "--input", "--output", "--follow")
    query_subparsers = add_command(_query).add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        _add_query_options(_add_subparser(query_subparsers, name, query), query)
    return parser


def _add_subparser(subparsers, name: str, func: Callable) -> argparse.ArgumentParser:
    doc = inspect.getdoc(func)
    return subparsers.add_parser(
        name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
    )


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    parser.set_defaults(query=query)
    parser.add_argument(
        "--data", required=True, help="the extracts, or a refresh's output"
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument("--csv", help="new folder to write the result to, as CSV")
    output_group.add_argument(
        "--parquet", help="new folder to write the result to, as Parquet"
    )
    for param in _get_query_parameters(query):
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            type={date: _day, date | None: _day, int: int}.get(param.annotation, str),
            default=param.default,
            help="default: %(default)s",
        )


def _day(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date like 2025-01-31"
        ) from None


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    """Return the query-specific parameters, skipping the session and the data folder."""
    return list(inspect.signature(query).parameters.values())[2:]
