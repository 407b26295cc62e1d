"""``run NAME``: one subcommand per job, with options generated from the job's parameters."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from functools import partial

from pyspark.sql import SparkSession

from swapmeet.cli.common import Commands, add_command, add_save_option, output_result
from swapmeet.plans.catalog import Job, get_jobs
from swapmeet.sources.dataset import TABLE_SCHEMAS, discover_tables

_PARAMETER_HELP = {
    "output": "folder for the job's tables; without it they are discarded when the command ends"
}


def add_run_commands(commands: Commands) -> None:
    for name, job in get_jobs().items():
        parser = add_command(commands, name, partial(_run_job, job), documented_by=job)
        parser.add_argument(
            "--data",
            metavar="FOLDER",
            help="folder that holds the tables as NAME.parquet",
        )
        parser.add_argument(
            "--table",
            action="append",
            default=[],
            type=_parse_table_address,
            metavar="NAME=ADDRESS",
            help="read one table from elsewhere; can be repeated",
        )
        add_save_option(parser)
        for parameter in _get_job_parameters(job):
            _add_parameter(parser, parameter)


def _run_job(job: Job, spark: SparkSession, options: Namespace) -> None:
    inputs = (discover_tables(options.data) if options.data else {}) | dict(
        options.table
    )
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    output_result(job(spark, inputs, **job_kwargs), options)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session and inputs."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_parameter(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a job parameter, inferring its type from the default value (``str`` for ``None``)."""
    default = parameter.default
    if isinstance(default, bool):
        kwargs = {"action": BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    help_text = _PARAMETER_HELP.get(parameter.name, "default: %(default)s")
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=default,
        help=help_text,
        **kwargs,
    )


def _parse_table_address(text: str) -> tuple[str, str]:
    table, _, address = text.partition("=")
    if table not in TABLE_SCHEMAS or not address:
        raise ArgumentTypeError(
            f"expected NAME=ADDRESS, with a name from: {', '.join(TABLE_SCHEMAS)}"
        )
    return table, address
