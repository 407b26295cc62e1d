"""Command-line interface: ``serve`` runs a service, ``read`` shows its output table, and ``run`` runs a job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from swapmeet.cli.jobs import add_run_commands
from swapmeet.cli.services import add_read_commands, add_serve_commands
from swapmeet.session import session_builder
from swapmeet.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate tables on exit."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swapmeet").setLevel(logging.INFO)
    spark = session_builder(f"swapmeet {options.name}").getOrCreate()
    with scratch_scope(spark):
        options.action(spark, options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="swapmeet", description="Two-sided offer matching on Spark."
    )
    subparsers = parser.add_subparsers(dest="verb", required=True)
    for verb, summary, add_commands in [
        ("serve", "run a streaming service", add_serve_commands),
        ("read", "show or export the table that a service keeps", add_read_commands),
        ("run", "run one job to its end", add_run_commands),
    ]:
        add_commands(
            subparsers.add_parser(verb, help=summary).add_subparsers(
                dest="name", required=True, metavar="NAME"
            )
        )
    return parser
