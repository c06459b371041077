"""Run a job or report on a snapshot, and print the result or write it to Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.analytics import queries as analytics
from starloom.plans.ingest import queries as ingest
from starloom.plans.learning import queries as learning
from starloom.plans.model import queries as model
from starloom.plans.quality import queries as quality
from starloom.plans.serving import queries as serving
from starloom.session import build_session, configure_logging
from starloom.sources.scratch import scratch_scope
from starloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> list[Query]:
    """Return the public functions of each warehouse ``queries`` module, ordered by layer starting with ingestion."""
    return [
        function
        for module in (ingest, model, quality, serving, analytics, learning, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


@scratch_scope()
def main(
    arguments: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    queries: Sequence[Query] = (),
) -> None:
    """Run the query named on the command line, chosen from ``queries`` (all warehouse queries by default)."""
    args = _build_parser(queries or all_queries()).parse_args(arguments)
    result = args.query(spark or build_session(), args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser(queries: Sequence[Query]) -> ArgumentParser:
    parser = ArgumentParser(description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            query.__name__, help=summary, description=query.__doc__
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--snapshot",
            required=True,
            help="the folder with one NAME.parquet per table",
        )
        command.add_argument(
            "--output",
            help="a new folder for the whole result; without it, the first rows are shown",
        )
    return parser


if __name__ == "__main__":
    configure_logging()
    main()
