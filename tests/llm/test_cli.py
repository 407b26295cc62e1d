"""Tests for the corpus job CLI, run in the shared test Spark session."""

import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from swapmeet.llm import cli, queries
from tests.compare import to_multiset


@pytest.fixture
def run(spark, data_root, tmp_path, monkeypatch):
    """Return a function that runs a job on the smallest sample and reads its saved output."""
    monkeypatch.setattr(cli, "session_builder", lambda name: type(spark).builder)

    def run_job(*arguments: str):
        cli.main(
            [
                *arguments,
                "--data",
                f"{data_root}/sf0.001",
                "--save",
                f"{tmp_path}/saved",
            ]
        )
        return spark.read.parquet(f"{tmp_path}/saved")

    return run_job


def test_saves_report(run, spark, data_root):
    assert to_multiset(run("url_verdicts")) == to_multiset(
        queries.url_verdicts(spark, f"{data_root}/sf0.001")
    )


def test_output_shards_persist_after_command_exits(run, spark, tmp_path):
    assignments = run("resharded_documents", "--output", f"{tmp_path}/shards").select(
        "doc_id", "shard"
    )
    (output_dir,) = (tmp_path / "shards").iterdir()
    assert to_multiset(
        spark.read.parquet(str(output_dir)).select("doc_id", "shard")
    ) == to_multiset(assignments)


@pytest.mark.parametrize(
    ("program", "jobs"),
    [("swapmeet.llm", cli.REPORTS), ("corpus_pipeline", [corpus_pipeline.run])],
)
def test_help_lists_jobs(program, jobs):
    command = [sys.executable, "-m", program, "--help"]
    root = Path(corpus_pipeline.__file__).parent
    help_words = subprocess.run(
        command, cwd=root, capture_output=True, text=True, check=True
    ).stdout.split()
    assert {job.__name__ for job in jobs} <= set(help_words)
