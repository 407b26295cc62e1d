"""Shared CLI helpers for building help text from docstrings and writing results."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

_ROWS_SHOWN = 50

Action = Callable[[SparkSession, Namespace], None]


class Commands(Protocol):
    """Interface of the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs: Any) -> ArgumentParser: ...


def add_command(
    commands: Commands, name: str, action: Action, documented_by: Any
) -> ArgumentParser:
    """Register a subcommand that uses the docstring of ``documented_by`` as its help text."""
    description = inspect.getdoc(documented_by).replace("``", "")
    summary = description.splitlines()[0]
    parser = commands.add_parser(
        name,
        help=summary,
        description=description,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.set_defaults(action=action)
    return parser


def add_save_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as new Parquet instead of showing its start",
    )


def output_result(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(_ROWS_SHOWN, truncate=False)
