"""Tests for the CLI, using the shared test Spark session."""

import re
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from swapmeet import cli
from swapmeet.plans import mail, services, store, topics
from swapmeet.plans.catalog import get_jobs
from swapmeet.sources.archive import Archive
from swapmeet.sources.dataset import discover_tables
from swapmeet.sources.topics import FolderTopic
from tests.compare import assert_matches_sql_definition
from tests.tables import add_rows, offer, make_topic_rows


@pytest.fixture
def swapmeet(spark, data_sets, tmp_path, monkeypatch):
    """Return a CLI runner that expands {data}, {out} and the "crowded" dataset's table placeholders to paths."""
    monkeypatch.setattr(cli, "session_builder", lambda name: type(spark).builder)
    paths = discover_tables(data_sets["crowded"]) | {
        "data": data_sets["crowded"],
        "out": tmp_path,
    }
    return lambda command: cli.main(shlex.split(command.format(**paths)))


def test_job_help_includes_docstring_summary(capsys):
    parser = cli.build_parser()
    for name, job in get_jobs().items():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args(["run", name, "--help"])
        assert exc_info.value.code == 0
        assert job.__doc__.splitlines()[0].replace("``", "") in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "run scan_users --table no_such_table=/somewhere",
        "serve counter",
        "serve counter --checkpoint c --drain --trigger-interval '1 second'",
    ],
)
def test_rejects_invalid_arguments(swapmeet, command):
    with pytest.raises(SystemExit) as exc_info:
        swapmeet(command)
    assert exc_info.value.code == 2


def test_options_set_job_parameters_and_tables(spark, swapmeet, tmp_path, capsys):
    swapmeet("run preview_store --data {data} --rows 2 --save {out}/preview")
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 4
    swapmeet("run scan_users --table stored_users={stored_users}")
    assert "@x.test" in capsys.readouterr().out


def test_standalone_services_can_be_chained_through_topics(spark, swapmeet, tmp_path):
    swapmeet(
        "serve enricher --source {offer_topic} --users {stored_users} --sink {out}/offers --checkpoint {out}/1 --drain"
    )
    swapmeet(
        "serve plain-matcher --source {out}/offers --offers {stored_offers} --sink {out}/matches"
        " --output {out}/matcher --checkpoint {out}/2 --drain"
    )
    swapmeet(
        "serve archiver --source {out}/matches --output {out}/archive --format parquet --by-day"
        " --checkpoint {out}/3 --drain"
    )
    swapmeet(
        "serve console --source {out}/matches --messages matches --rows 1 --checkpoint {out}/4 --drain"
    )
    archive = Archive(str(tmp_path / "archive"), "parquet", by_day=True)
    assert (
        archive.read(spark).count()
        == FolderTopic(str(tmp_path / "matches")).read(spark).count()
        > 0
    )


@pytest.mark.parametrize(
    ("service", "sources", "job"),
    [
        ("notifier", "--source {match_topic}", services.notify_match_stream),
        (
            "upserter",
            "--source {offer_topic} --offers {stored_offers}",
            store.upsert_offer_stream,
        ),
        (
            "batch-log",
            "--source {offer_topic} --match-source {match_topic}",
            topics.count_stream_batches,
        ),
        ("error-queue", "--mail-log {mail_attempts}", mail.notification_error_queue),
    ],
)
def test_read_command_exports_service_output(
    spark, swapmeet, data_sets, tmp_path, service, sources, job
):
    swapmeet(
        f"serve {service} {sources} --output {{out}} --checkpoint {{out}}/progress --drain"
    )
    swapmeet(f"read {service} --output {{out}} --save {{out}}/export")
    assert_matches_sql_definition(
        job, spark.read.parquet(str(tmp_path / "export")), data_sets["crowded"]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("mode", ["append", "update"])
def test_console_does_not_truncate_long_values(tmp_path, mode):
    give = " ".join(f"saw{index}" for index in range(300))
    folder = add_rows(
        tmp_path, offer_topic=make_topic_rows(offer("long", 1, give, "tent"))
    )
    command = f"serve console --source {folder}/offer_topic.parquet --messages offers --mode {mode}"
    args = shlex.split(f"{command} --checkpoint {folder}/progress --drain")
    # The JVM writes to the stdout it inherited at startup, so run the service in a subprocess to capture its output.
    root = Path(__file__).parent.parent
    assert give in subprocess.check_output(
        [sys.executable, "-m", "swapmeet", *args], cwd=root, text=True
    )


def test_docs_list_all_jobs():
    markdown = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", markdown, re.MULTILINE)) == sorted(
        get_jobs()
    )
