"""Match topic consumers and the streaming smoke test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swapmeet.schemas import EVENT
from swapmeet.sources.addresses import parse_address
from swapmeet.sources.archive import Archive
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.topics import stream_parquet
from swapmeet.streaming.archiver import start_archiver
from swapmeet.streaming.counter import INCREMENTED_SCHEMA, start_incrementer
from swapmeet.streaming.notifier import Notifier, OncePerPairNotifier
from swapmeet.streaming.runner import RunSettings, await_queries
from swapmeet.workspace import resolve_output_folder


def archive_match_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Append every published match to a JSON Lines archive, exactly once.

    Each match topic record becomes one line in ``archive``. Duplicates are preserved, and
    malformed records are written as ``{}``. Returns the archive's 14 match fields.
    """
    output = resolve_output_folder(spark, output)
    return _archive_and_read(
        Dataset(spark, inputs), Archive(f"{output}/archive"), output
    )


def archive_match_stream_by_day(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Archive published matches as Parquet partitioned by day, so that date range reads can prune partitions.

    Each record is partitioned by the UTC date of its own timestamp, however late it arrives. Returns
    ``year``, ``month``, ``day`` and the 14 match fields.
    """
    output = resolve_output_folder(spark, output)
    return _archive_and_read(
        Dataset(spark, inputs),
        Archive(f"{output}/archive", "parquet", by_day=True),
        output,
    )


def notify_match_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Queue an email to both sides of every published match.

    Returns the ``outbox``: both guids, the side, its recipient, the subject and the body. Emails without
    a recipient address are written to ``rejected_mails``. Nothing is sent.
    """
    return Notifier(spark, resolve_output_folder(spark, output)).drain(
        Dataset(spark, inputs).match_topic
    )


def notify_each_pair_once(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Queue match notifications, deduplicated by recipient and offer pair.

    The first match message adds an email to ``outbox``. Returns one row per recipient, own offer and
    partner's offer, with the earliest message timestamp and the number of emails ``suppressed``.
    """
    return OncePerPairNotifier(spark, resolve_output_folder(spark, output)).drain(
        Dataset(spark, inputs).match_topic
    )


def increment_counter_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Run a streaming smoke test that reads a counter and increments each value.

    The ids in the ``events`` table simulate a live counter. Returns each row's ``timestamp``,
    ``value`` and ``result``, which is null on 64-bit overflow.
    """
    output = resolve_output_folder(spark, output)
    path, options = parse_address(Dataset(spark, inputs).address("events"))
    events = stream_parquet(spark, path, EVENT, **options)
    counter = events.select(
        col("ts").alias("timestamp"), col("event_id").alias("value")
    )
    await_queries(
        start_incrementer(
            counter, RunSettings.draining(output), f"{output}/incremented"
        )
    )
    return spark.read.schema(INCREMENTED_SCHEMA).parquet(f"{output}/incremented")


def _archive_and_read(data: Dataset, archive: Archive, output: str) -> DataFrame:
    await_queries(
        start_archiver(
            data.spark, data.match_topic, archive, RunSettings.draining(output)
        )
    )
    return archive.read(data.spark)
