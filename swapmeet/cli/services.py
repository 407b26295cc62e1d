"""``serve NAME`` and ``read NAME``: subcommands for the streaming services."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from swapmeet.cli.common import Commands, add_command, add_save_option, output_result
from swapmeet.operators.records import decode_rows
from swapmeet.operators.sql_views import DEFAULT_MATCH_SQL
from swapmeet.schemas import MATCH, OFFER, STORED_OFFER, STORED_USER
from swapmeet.sources.archive import Archive
from swapmeet.sources.files import Location
from swapmeet.sources.store import Scan, Store, open_collection
from swapmeet.sources.topics import topic_at
from swapmeet.streaming.activity import FloodAlerts, HourlyActivity
from swapmeet.streaming.archiver import start_archiver
from swapmeet.streaming.batch_log import BatchLog
from swapmeet.streaming.chain import ServicePipeline
from swapmeet.streaming.counter import read_rate_stream, start_incrementer
from swapmeet.streaming.enricher import start_enricher
from swapmeet.streaming.error_queue import ErrorQueue
from swapmeet.streaming.frequent_takes import FrequentTakes
from swapmeet.streaming.latency import LatencyTracker
from swapmeet.streaming.matcher import Matcher, SnapshotMatcher
from swapmeet.streaming.notifier import Notifier, OncePerPairNotifier
from swapmeet.streaming.runner import RunSettings, await_queries, start_console
from swapmeet.streaming.service import Service
from swapmeet.streaming.sessions import SessionTracker
from swapmeet.streaming.sql_publisher import start_sql_publisher
from swapmeet.streaming.timed_matchers import FreshOfferMatcher, RecentOfferMatcher
from swapmeet.streaming.upserter import OfferUpserter


def _open_document_scan(schema: StructType, address: str) -> Scan:
    return open_collection(address, schema).scan


def _open_column_scan(column: str, address: str) -> Scan:
    return open_collection(address, StructType().add(column, "string")).read


_TOPIC = {
    "required": True,
    "type": topic_at,
    "metavar": "TOPIC",
    "help": "kafka://host:port/name or a folder, then any ?option=value",
}
_COLLECTION = {
    "required": True,
    "metavar": "COLLECTION",
    "help": "a path, then any ?format=name&spelling=camel&option=value",
}
_OPTIONS = {
    "source": _TOPIC,
    "match_source": _TOPIC,
    "sink": _TOPIC,
    "mail_log": {
        "required": True,
        "metavar": "FOLDER",
        "help": "Parquet folder that the mailer logs its attempts to",
    },
    "offers": _COLLECTION | {"type": partial(_open_document_scan, STORED_OFFER)},
    "users": _COLLECTION | {"type": partial(_open_document_scan, STORED_USER)},
    "blocked_takes": {
        "type": partial(_open_column_scan, "take"),
        "metavar": "TABLE",
        "help": "patterns never to evaluate",
    },
    "suppressed": {
        "type": partial(_open_column_scan, "mailbox"),
        "metavar": "TABLE",
        "help": "mailboxes not to write to",
    },
    "statement": {
        "default": DEFAULT_MATCH_SQL,
        "metavar": "SQL",
        "help": "by default the two-way match",
    },
    "snapshot": {
        "action": "store_true",
        "help": "read the store once at the start instead of for every batch",
    },
    "output": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the service keeps its tables",
    },
    "format": {"choices": ["json", "parquet"], "default": "json"},
    "by_day": {"action": "store_true", "help": "write year, month and day folders"},
    "messages": {"required": True, "choices": ["offers", "matches"]},
    "rows": {"type": int, "default": 20, "help": "rows to print of each batch"},
    "mode": {"choices": ["append", "update"], "default": "append"},
    "rows_per_second": {"type": int, "default": 1},
}

# Services that only write tables: command name -> (service class, names of its source options).
_TABLE_SERVICES: dict[str, tuple[type[Service], list[str]]] = {
    "notifier": (Notifier, ["source", "suppressed"]),
    "once-notifier": (OncePerPairNotifier, ["source"]),
    "recent-matcher": (RecentOfferMatcher, ["source", "offers"]),
    "fresh-matcher": (FreshOfferMatcher, ["source"]),
    "upserter": (OfferUpserter, ["source", "offers"]),
    "error-queue": (ErrorQueue, ["mail_log"]),
    "batch-log": (BatchLog, ["source", "match_source"]),
    "latency": (LatencyTracker, ["source", "match_source"]),
    "hourly-activity": (HourlyActivity, ["source"]),
    "flood-alerts": (FloodAlerts, ["source"]),
    "frequent-takes": (FrequentTakes, ["source"]),
    "sessions": (SessionTracker, ["source"]),
}


def add_serve_commands(commands: Commands) -> None:
    matcher_options = [
        "source",
        "sink",
        "offers",
        "blocked_takes",
        "snapshot",
        "output",
    ]
    for name, action, option_names in [
        ("matcher", _serve_matcher, [*matcher_options, "users"]),
        ("plain-matcher", _serve_plain_matcher, matcher_options),
        ("sql", _serve_sql, ["source", "sink", "offers", "users", "statement"]),
        ("archiver", _serve_archiver, ["source", "output", "format", "by_day"]),
        ("chain", _serve_chain, [*matcher_options, "users"]),
        ("enricher", _serve_enricher, ["source", "sink", "users"]),
        ("counter", _serve_counter, ["rows_per_second"]),
        ("console", _serve_console, ["source", "messages", "rows", "mode"]),
    ]:
        _add_service_options(
            add_command(commands, name, action, documented_by=action), option_names
        )
    for name, (service_cls, sources) in _TABLE_SERVICES.items():
        parser = add_command(
            commands,
            name,
            partial(_serve_table, service_cls, sources),
            documented_by=service_cls,
        )
        _add_service_options(parser, [*sources, "output"])


def add_read_commands(commands: Commands) -> None:
    for name, (service_cls, _) in _TABLE_SERVICES.items():
        parser = add_command(
            commands, name, partial(_read_table, service_cls), documented_by=service_cls
        )
        parser.add_argument("--output", **_OPTIONS["output"])
        add_save_option(parser)


def _add_service_options(parser: ArgumentParser, option_names: list[str]) -> None:
    for name in option_names:
        parser.add_argument("--" + name.replace("_", "-"), **_OPTIONS[name])
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="where the service keeps its progress",
    )
    parser.add_argument(
        "--fail-on-data-loss",
        action="store_true",
        help="fail if input vanishes before it is read",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger-interval",
        metavar="INTERVAL",
        help="time between batches, such as '10 seconds'",
    )
    trigger_group.add_argument(
        "--drain",
        action="store_true",
        help="stop when the input that is waiting now is done",
    )


def _build_run_settings(options: Namespace) -> RunSettings:
    return RunSettings(
        options.checkpoint,
        options.trigger_interval,
        options.drain,
        options.fail_on_data_loss,
    )


def _build_matcher(
    spark: SparkSession, options: Namespace, users: Scan | None
) -> Matcher:
    matcher_cls = SnapshotMatcher if options.snapshot else Matcher
    store = Store(options.offers, users, options.blocked_takes)
    return matcher_cls(spark, options.output, store, options.sink.create(spark))


def _serve_matcher(spark: SparkSession, options: Namespace) -> None:
    """Match incoming offers against the store and publish the matches with both users' contact details."""
    await_queries(
        _build_matcher(spark, options, options.users).start(
            options.source, settings=_build_run_settings(options)
        )
    )


def _serve_plain_matcher(spark: SparkSession, options: Namespace) -> None:
    """Match incoming offers against the store and publish the matches without contact details."""
    await_queries(
        _build_matcher(spark, options, users=None).start(
            options.source, settings=_build_run_settings(options)
        )
    )


def _serve_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement over each micro-batch of offers and the store, and publish the result.

    The statement can reference the same names as in the match_offers_by_sql job.
    """
    store = Store(options.offers, options.users)
    settings = _build_run_settings(options)
    await_queries(
        start_sql_publisher(
            spark, options.source, store, options.statement, options.sink, settings
        )
    )


def _serve_archiver(spark: SparkSession, options: Namespace) -> None:
    """Append every published match to the archive."""
    archive = Archive(options.output, options.format, options.by_day)
    await_queries(
        start_archiver(spark, options.source, archive, _build_run_settings(options))
    )


def _serve_chain(spark: SparkSession, options: Namespace) -> None:
    """Run the matcher, archiver and notifier as one pipeline, connected through the matcher's sink."""
    ServicePipeline(
        options.source,
        _build_matcher(spark, options, options.users),
        _build_run_settings(options),
    ).run()


def _serve_enricher(spark: SparkSession, options: Namespace) -> None:
    """Enrich each offer with its owner's contact details and republish it."""
    await_queries(
        start_enricher(
            spark,
            options.source,
            options.users,
            options.sink,
            _build_run_settings(options),
        )
    )


def _serve_counter(spark: SparkSession, options: Namespace) -> None:
    """Print each value of a rate stream incremented by one, as a streaming smoke test."""
    await_queries(
        start_incrementer(
            read_rate_stream(spark, options.rows_per_second),
            _build_run_settings(options),
        )
    )


def _serve_console(spark: SparkSession, options: Namespace) -> None:
    """Print a topic's decoded messages."""
    schema = OFFER if options.messages == "offers" else MATCH
    messages_df = decode_rows(
        options.source.stream(spark, options.fail_on_data_loss), schema
    )
    await_queries(
        start_console(
            messages_df, _build_run_settings(options), options.rows, options.mode
        )
    )


def _serve_table(
    kind: type[Service], sources: list[str], spark: SparkSession, options: Namespace
) -> None:
    inputs = [getattr(options, name) for name in sources]
    await_queries(
        kind(spark, options.output).start(
            *inputs, settings=_build_run_settings(options)
        )
    )


def _read_table(kind: type[Service], spark: SparkSession, options: Namespace) -> None:
    if not Location(spark, options.output).exists():
        raise FileNotFoundError(options.output)
    output_result(kind(spark, options.output).read(), options)
