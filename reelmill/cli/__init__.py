"""Command-line interface with one subcommand per job.

Each command is a function that takes the SparkSession and the parsed options. Its docstring is used
as help text. If it returns a DataFrame, that is displayed or, with ``--save``, written as a table.
"""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmill.cli import models, streams, tables
from reelmill.errors import JobError

# Session config for reading and writing Delta tables. The connector must also be on the classpath.
_DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"reelmill {options.command}")
        .config("spark.ui.enabled", options.spark_ui)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .config(
            map=_DELTA_SETTINGS if getattr(options, "format", None) == "delta" else {}
        )
        .getOrCreate()
    )
    try:
        result = options.run(spark, options)
        if result is not None and options.save:
            result.write.parquet(options.save)
        elif result is not None:
            result.show(options.rows, truncate=False)
    except JobError as error:
        print(f"reelmill: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "reelmill", description="Data jobs of a film service."
    )
    parser.add_argument("--rows", type=int, default=20, help="rows of a result to show")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="turn on Spark's web page"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, option_groups in (
        tables.COMMANDS | streams.COMMANDS | models.COMMANDS
    ).items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser
