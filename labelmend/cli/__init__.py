"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from labelmend.cli import batch, models, streams
from labelmend.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="labelmend",
        description="Fill in and audit a categorical column from each row's text.",
    )
    parser.add_argument(
        "--master", help="Spark master URL (default: that of the Spark setup)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *models.COMMANDS, *streams.COMMANDS):
        command.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("labelmend").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(options.master), options)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"labelmend: {error}") from error
