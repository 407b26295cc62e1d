"""Entry points for the matcher variants and the other services that consume the offer topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swapmeet.functions.times import timestamp_literal
from swapmeet.operators.records import decode_rows
from swapmeet.schemas import OFFER_WITH_CONTACT, TOPIC_ROW
from swapmeet.sources.dataset import Dataset, Inputs
from swapmeet.sources.outputs import AppendTable
from swapmeet.sources.store import Store
from swapmeet.sources.topics import FolderTopic, topic_at
from swapmeet.streaming.cached_matcher import CachedMatcher
from swapmeet.streaming.chain import ServicePipeline
from swapmeet.streaming.enricher import start_enricher
from swapmeet.streaming.matcher import Matcher, PhasedMatcher, SnapshotMatcher
from swapmeet.streaming.runner import RunSettings, await_queries
from swapmeet.streaming.timed_matchers import FreshOfferMatcher, RecentOfferMatcher
from swapmeet.tables.store_copy import ChangeLogStore
from swapmeet.tables.users import UsersTable
from swapmeet.workspace import resolve_output_folder


def match_offer_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Match each streamed offer with every mutually compatible stored offer and publish the matches.

    The store is reloaded for every micro-batch, and matches are enriched with both users' contact details.
    Users can match themselves, and duplicate rows or user ids produce duplicate matches. Offers with an
    invalid pattern are written to ``rejected_offers``. Returns the decoded messages published to ``match_topic``.
    """
    data = Dataset(spark, inputs)
    return Matcher(spark, resolve_output_folder(spark, output), data.store()).drain(
        data.offer_topic
    )


def match_offer_stream_snapshot(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Match streamed offers against a snapshot of the store taken at startup.

    Like ``match_offer_stream``, but the store is copied and indexed once, so micro-batches are cheaper and
    later writes to the store are not visible.
    """
    data = Dataset(spark, inputs)
    return SnapshotMatcher(
        spark, resolve_output_folder(spark, output), data.store()
    ).drain(data.offer_topic)


def match_offer_stream_plain(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Match streamed offers against the store and publish the matches without contact details.

    Like ``match_offer_stream``, but a message contains only the four fields of each of its two offers.
    """
    data = Dataset(spark, inputs)
    return Matcher(
        spark, resolve_output_folder(spark, output), data.store(contacts=False)
    ).drain(data.offer_topic)


def match_stream_changing_users(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    change_time: str = "2024-03-15",
) -> DataFrame:
    """Replay the offer topic through a single running matcher, applying user changes mid-stream.

    Offers before ``change_time`` are matched using the stored contact details. User changes before that
    time are then applied to a working copy, and the remaining offers are processed without a restart.
    Returns the published matches with their ``phase`` (1 or 2). Reruns process only the topic's new rows.
    """
    data = Dataset(spark, inputs)
    output = resolve_output_folder(spark, output)
    offers = data.offer_topic.read(spark)
    cutoff = timestamp_literal(change_time)
    users = UsersTable(spark, f"{output}/users").seed(data.users.read(spark))
    store = data.store()
    matcher = PhasedMatcher(
        spark, output, [store, Store(store.offers, users.scan)], [change_time]
    )

    replay_table = AppendTable(spark, f"{output}/offer_topic", TOPIC_ROW)
    new_offers = offers.exceptAll(replay_table.read())
    replay_table.append(new_offers.filter(col("ts") < cutoff))
    query = matcher.start(
        FolderTopic(replay_table.path), settings=RunSettings(f"{output}/checkpoint")
    )
    try:
        query.processAllAvailable()
        users.apply(data.user_changes().filter(col("changed_at") < cutoff))
        replay_table.append(new_offers.filter(col("ts") >= cutoff))
        query.processAllAvailable()
    finally:
        query.stop()
    return matcher.read()


def match_stream_from_cache(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    polls: Sequence[str] = ("2024-03-01", "2024-03-08", "2024-03-15", "2024-03-22"),
    every_batch: bool = False,
    sink: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Match streamed offers against an incrementally refreshed cache of the store.

    The cache holds all users and the last month's offers, including edits and user changes. It is refreshed
    at each time in ``polls``, or before each micro-batch if ``every_batch`` is set. Matches are published to
    the ``sink`` topic, which defaults to ``match_topic`` in the output folder. Returns the matches with their
    source record's partition and offset, and the poll time.
    """
    data = Dataset(spark, inputs)
    output = resolve_output_folder(spark, output)
    matcher = CachedMatcher(
        spark,
        output,
        ChangeLogStore(data),
        () if every_batch else polls,
        sink and topic_at(sink),
    )
    settings = (
        RunSettings(checkpoint, drain=True)
        if checkpoint
        else RunSettings.draining(output)
    )
    await_queries(matcher.start(data.offer_topic, settings=settings))
    return matcher.read()


def match_archive_notify_chain(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Run the matcher, archiver and notifier together and reconcile archived matches with notifications.

    Returns counts per ``recipient`` (including null) of archived match sides, queued emails and rejected
    emails. The first count equals the sum of the other two unless data was lost.
    """
    data = Dataset(spark, inputs)
    output = resolve_output_folder(spark, output)
    matcher = Matcher(spark, output, data.store())
    pipeline = ServicePipeline(data.offer_topic, matcher, RunSettings.draining(output))
    pipeline.run()
    return pipeline.tally()


def match_recent_offers(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Match each streamed offer only with stored offers updated no earlier than one calendar month before it.

    Stored offers without an update timestamp are excluded. Returns the ``matches`` table: the record's
    partition, offset and guid, and the stored offer's document id, guid and timestamp.
    """
    data = Dataset(spark, inputs)
    return RecentOfferMatcher(spark, resolve_output_folder(spark, output)).drain(
        data.offer_topic, data.offers.scan
    )


def match_fresh_offers(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Match streamed offers with each other, without waiting for them to reach the store.

    Returns the ``pairs`` table: every pair of matching records from different valid users posted
    at most 24 hours apart, with the earlier record as ``a``, and the time between them.
    """
    return FreshOfferMatcher(spark, resolve_output_folder(spark, output)).drain(
        Dataset(spark, inputs).offer_topic
    )


def enrich_offer_stream(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Enrich each streamed offer with its owner's contact details and republish it.

    Contact fields are null if the owner is unknown, and an owner with multiple documents produces one
    message per document. Returns the decoded messages published to ``enriched_topic``.
    """
    data = Dataset(spark, inputs)
    output = resolve_output_folder(spark, output)
    sink = FolderTopic(f"{output}/enriched_topic").create(spark)
    await_queries(
        start_enricher(
            spark, data.offer_topic, data.users.scan, sink, RunSettings.draining(output)
        )
    )
    return decode_rows(sink.read(spark), OFFER_WITH_CONTACT).select(
        *OFFER_WITH_CONTACT.names
    )
