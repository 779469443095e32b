"""Entry point for the ``bayledger`` CLI."""

import argparse
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from bayledger.cli.arguments import parse_arguments
from bayledger.jobs.load import LoadRejectedError
from bayledger.plans.catalog import QUERIES
from bayledger.session import build_session
from bayledger.sources.scratch import temporary_tables
from bayledger.sources.tables import store_all

log = logging.getLogger(__name__)


def _output_results(results: Mapping[str, DataFrame], args: argparse.Namespace) -> None:
    if args.out:
        store_all(results, args.out)
        return
    for name, df in results.items():
        print(name)
        df.show(args.rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the load is rejected."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("bayledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_tables(spark):
            _output_results(args.run(spark, args), args)
    except LoadRejectedError as error:
        log.error("%s", error)
        return 1
    return 0
