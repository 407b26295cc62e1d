"""CLI for the corpus jobs: ``NAME --data FOLDER``, plus an option for each job-specific parameter."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swapmeet.cli.common import add_command, add_save_option, output_result
from swapmeet.llm import queries
from swapmeet.session import session_builder
from swapmeet.workspace import scratch_scope

Job = Callable[..., DataFrame]

REPORTS = (
    queries.near_duplicates,
    queries.document_quality,
    queries.deduplicated_lines,
    queries.formatted_chats,
    queries.encoded_documents,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.resharded_documents,
)
_PARAMETER_HELP = {
    "output": "folder for the new shard files; without it they are discarded when the command ends",
    "tokenizer_folder": f"folder that holds {queries.PIECE_MODEL_FILE}; default: $TOKENIZER_DIR",
}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = REPORTS) -> None:
    """Run the selected job and clean up its intermediate tables on exit."""
    options = build_parser(jobs).parse_args(argv)
    spark = session_builder(f"swapmeet corpus {options.name}").getOrCreate()
    with scratch_scope(spark):
        options.action(spark, options)


def build_parser(jobs: Sequence[Job] = REPORTS) -> ArgumentParser:
    parser = ArgumentParser(
        description="Prepare a text corpus for training language models."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for job in jobs:
        own_parameters = list(inspect.signature(job).parameters)[2:]
        command = add_command(
            subparsers,
            job.__name__,
            partial(_run, job, own_parameters),
            documented_by=job,
        )
        command.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="folder of the tables, as NAME.parquet",
        )
        add_save_option(command)
        for name in own_parameters:
            command.add_argument(
                "--" + name.replace("_", "-"),
                metavar="FOLDER",
                help=_PARAMETER_HELP[name],
            )
    return parser


def _run(
    job: Job, own_parameters: Sequence[str], spark: SparkSession, options: Namespace
) -> None:
    output_result(
        job(
            spark,
            options.data,
            **{name: getattr(options, name) for name in own_parameters},
        ),
        options,
    )
