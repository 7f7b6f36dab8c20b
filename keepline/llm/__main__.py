"""Run a corpus query over a directory of tables, and publish its result."""

import inspect
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keepline.errors import KeeplineError
from keepline.llm import queries
from keepline.session import start_session
from keepline.sources.scratch import scratch_scope
from keepline.sources.storage import publish_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one query and return its exit code. Start a session if ``spark`` is not provided."""
    parser = ArgumentParser(prog="keepline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            docstring = inspect.getdoc(query)
            command = subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            )
            command.add_argument(
                "--tables",
                required=True,
                metavar="PATH",
                help="the folder of Parquet tables",
            )
            command.add_argument(
                "--output",
                required=True,
                metavar="PATH",
                help="where to write the result",
            )
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or start_session(f"keepline {args.query.__name__}")
    try:
        with scratch_scope(spark):
            publish_table(args.query(spark, args.tables), args.output)
    except KeeplineError as error:
        print(f"keepline: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
