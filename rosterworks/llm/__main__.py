"""Run one corpus query and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rosterworks.catalog import discover_queries
from rosterworks.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser("rosterworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries(("llm",)).items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if "location" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--location", help="new folder in which to keep what it builds"
            )
    options = vars(parser.parse_args(argv))
    query, data_dir, output_dir = map(options.pop, ("query", "data", "output"))
    query(spark or build_session(), data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
