"""Test the output and runtime behavior of the streaming services. All users and malformed payloads are synthetic."""

import json
import logging
import time
from contextlib import nullcontext
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from swapmeet.plans import mail, services
from swapmeet.schemas import OFFER, select_fields
from swapmeet.sources.archive import Archive
from swapmeet.sources.dataset import Dataset
from swapmeet.sources.store import Collection, Store
from swapmeet.sources.topics import DataLossError, FolderTopic
from swapmeet.streaming.archiver import start_archiver
from swapmeet.streaming.batch_log import BatchLog
from swapmeet.streaming.chain import ServicePipeline
from swapmeet.streaming.counter import (
    INCREMENTED_SCHEMA,
    read_rate_stream,
    start_incrementer,
)
from swapmeet.streaming.matcher import Matcher, SnapshotMatcher
from swapmeet.streaming.notifier import Notifier
from swapmeet.streaming.runner import (
    RunSettings,
    await_queries,
    start_batches,
    start_writer,
)
from swapmeet.streaming.service import ForeignOutputError
from swapmeet.streaming.sessions import SessionTracker
from swapmeet.streaming.upserter import OfferUpserter
from tests.compare import to_multiset, get_query_plan
from tests.tables import add_rows, minutes_after_noon, offer, payload, make_topic_rows

MATCH_MESSAGE = {
    "streamOfferGuid": "new",
    "streamUserId": 1,
    "streamGive": "hand saw",
    "streamTake": "tent",
    "dbOfferGuid": "old",
    "dbUserId": 2,
    "dbGive": "red tent",
    "dbTake": "saw$",
    "streamEmail": "ann@example.test",
    "streamFname": "Ann",
    "streamLname": "Ash",
    "dbEmail": "bo@example.test",
    "dbFname": "Bo",
}
NEW_OFFER = offer("new", 1, "hand saw", "tent")


@pytest.fixture
def add(tmp_path):
    """Return a function that appends rows to the tables of the ``data`` fixture."""
    return partial(add_rows, tmp_path / "data")


@pytest.fixture
def data(spark, add) -> Dataset:
    """Return a dataset with one incoming offer and one matching stored offer."""
    users = [
        (1, 1, "ann@example.test", "Ann", "Ash", None),
        (2, 2, "bo@example.test", "Bo", None, None),
    ]
    stored_offers = [(1, "old", 2, "red tent", "saw$", None)]
    return Dataset(
        spark,
        add(
            offer_topic=make_topic_rows(NEW_OFFER),
            stored_offers=stored_offers,
            stored_users=users,
        ),
    )


@pytest.fixture
def store(data) -> Store:
    return Store(data.offers.scan, data.users.scan)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def running(spark, output):
    """Yield settings for long-running services and stop all active queries on teardown."""
    yield RunSettings(f"{output}/checkpoint", trigger_interval="100 milliseconds")
    for query in spark.streams.active:
        query.stop()


def test_matcher_publishes_compact_json_and_logs_batch(
    spark, data, store, output, caplog
):
    matcher = Matcher(spark, output, store)
    with caplog.at_level(logging.INFO, "swapmeet"):
        matcher.drain(data.offer_topic)
    (message,) = matcher.sink.read(spark).collect()
    assert bytes(message.payload).decode() == json.dumps(
        MATCH_MESSAGE, separators=(",", ":")
    )
    assert "Matcher: batch 0 has 1 rows" in caplog.messages


@pytest.mark.parametrize(
    ("kind", "partners"),
    [(Matcher, [("old", "Bo"), ("young", "Cy")]), (SnapshotMatcher, [("old", "Bo")])],
)
def test_matcher_sees_store_updates_unless_using_snapshot(
    spark, data, add, store, output, running, kind, partners
):
    matcher = kind(spark, output, store)
    query = matcher.start(data.offer_topic, settings=running)
    query.processAllAvailable()
    add(
        stored_offers=[(2, "young", 3, "tent", "saw", None)],
        stored_users=[(3, 3, None, "Cy", None, None)],
    )
    add(offer_topic=make_topic_rows(offer("later", 1, "saw", "tent"), first_offset=1))
    query.processAllAvailable()
    new_matches_df = matcher.read().filter("streamOfferGuid = 'later'")
    assert sorted(new_matches_df.select("dbOfferGuid", "dbFname").collect()) == partners


def test_invalid_and_blocked_patterns_are_rejected_once(
    spark, data, add, output, tmp_path
):
    redos_pattern = "(x+x+)+y"
    spark.createDataFrame([(redos_pattern,)], "take string").write.parquet(
        str(tmp_path / "blocked")
    )
    blocklist = Collection(select_fields(OFFER, "take"), str(tmp_path / "blocked"))
    matcher = Matcher(
        spark, output, Store(data.offers.scan, blocked_takes=blocklist.read)
    )
    add(
        stored_offers=[
            (2, None, 2, "tent", "(saw", None),
            (3, "slow", 2, "tent", redos_pattern, None),
        ]
    )
    matcher.drain(data.offer_topic)
    add(
        offer_topic=make_topic_rows(
            offer("bad", 1, "saw", "tent["),
            offer("long", 1, "x" * 5000, "tent"),
            first_offset=1,
        )
    )
    assert matcher.drain(data.offer_topic).select(
        "streamOfferGuid", "dbOfferGuid"
    ).collect() == [("new", "old")]
    assert to_multiset(
        matcher.rejects.read().select("doc_id", "msg_offset", "take", "reason")
    ) == {
        (2, None, "(saw", "bad_pattern"): 1,
        (3, None, redos_pattern, "blocked_pattern"): 1,
        (None, 1, "tent[", "bad_pattern"): 1,
    }


def test_pipeline_service_restarts_and_catches_up_independently(
    spark, data, add, store, output, running
):
    pipeline = ServicePipeline(data.offer_topic, Matcher(spark, output, store), running)
    matcher = pipeline.start_matcher()
    archiver = pipeline.start_archiver()
    notifier = pipeline.start_notifier()
    for query in (matcher, archiver, notifier):
        query.processAllAvailable()
    notifier.stop()
    add(offer_topic=make_topic_rows(NEW_OFFER, first_offset=1))
    for query in (matcher, archiver):
        query.processAllAvailable()
    assert sorted(pipeline.tally().collect()) == [
        ("ann@example.test", 2, 1, 0),
        ("bo@example.test", 2, 1, 0),
    ]
    pipeline.start_notifier().processAllAvailable()
    assert sorted(pipeline.tally().collect()) == [
        ("ann@example.test", 2, 2, 0),
        ("bo@example.test", 2, 2, 0),
    ]


def test_archive_writes_one_line_per_row_and_ignores_uncommitted_files(
    spark, add, tmp_path
):
    data_dir = add(
        match_topic=make_topic_rows(
            payload(**MATCH_MESSAGE, userId=2, dbLname=None), b'{"cut off'
        )
    )
    services.archive_match_stream(spark, data_dir, str(tmp_path))
    lines = [
        line
        for file in (tmp_path / "archive").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == [json.dumps(MATCH_MESSAGE, separators=(",", ":")), "{}"]
    (tmp_path / "archive" / "part-of-a-failed-batch.json").write_text("{}\n")
    assert Archive(str(tmp_path / "archive")).read(spark).count() == 2


def test_archive_day_filter_uses_partition_pruning(spark, add, tmp_path):
    data_dir = add(
        match_topic=[
            (0, day, minutes_after_noon(day * 1440), payload(dbUserId=day))
            for day in range(3)
        ]
    )
    day_df = services.archive_match_stream_by_day(
        spark, data_dir, str(tmp_path)
    ).filter("day = 15")
    assert (tmp_path / "archive" / "year=2024" / "month=3" / "day=16").is_dir()
    assert day_df.select("dbUserId").collect() == [(1,)]
    assert "PartitionFilters: [isnotnull(day" in get_query_plan(day_df)


def test_notifier_renders_both_emails_and_rejects_missing_recipients(
    spark, data, add, output
):
    add(match_topic=make_topic_rows(payload(**MATCH_MESSAGE), b"not json"))
    notifier = Notifier(spark, output)
    assert dict(
        notifier.drain(data.match_topic).select("recipient", "body").collect()
    ) == {
        "ann@example.test": "Hello Ann Ash, the offer you just proposed was matched with Bo null ! "
        "you proposed hand saw for tent. Your match propose red tent for saw$",
        "bo@example.test": "Hello Bo null,  Ann Ash matched an offer that matches your offer ! "
        "you proposed red tent for saw$. Your match propose hand saw for tent",
    }
    assert sorted(notifier.rejects.read().select("side", "recipient").collect()) == [
        ("db", None),
        ("stream", None),
    ]


def test_notifier_rejects_suppressed_recipients(spark, data, add, output):
    hard_bounces = [
        (
            attempt,
            0,
            attempt,
            "db",
            " Bo@example.test",
            minutes_after_noon(attempt),
            False,
            550,
        )
        for attempt in range(2)
    ]
    suppressed_df = mail.suppress_dead_mailboxes(spark, add(mail_attempts=hard_bounces))
    add(match_topic=make_topic_rows(payload(**MATCH_MESSAGE)))
    notifier = Notifier(spark, output)
    assert notifier.drain(data.match_topic, lambda _: suppressed_df).select(
        "recipient"
    ).collect() == [("ann@example.test",)]
    assert notifier.rejects.read().select("recipient", "reason").collect() == [
        ("bo@example.test", "suppressed")
    ]


def test_enricher_picks_up_contacts_added_between_batches(spark, data, add, output):
    data_dir = add(
        offer_topic=make_topic_rows(offer("early", 3, None, None), first_offset=1)
    )
    services.enrich_offer_stream(spark, data_dir, output)
    add(
        stored_users=[(3, 3, None, "Cy", None, None)],
        offer_topic=make_topic_rows(offer("late", 3, None, None)),
    )
    names_by_guid = dict(
        services.enrich_offer_stream(spark, data_dir, output)
        .select("offerGuid", "fname")
        .collect()
    )
    assert names_by_guid == {"new": "Ann", "early": None, "late": "Cy"}
    published_payloads = {
        bytes(row.payload)
        for row in FolderTopic(f"{output}/enriched_topic").read(spark).collect()
    }
    assert b'{"offerGuid":"late","userId":3,"fname":"Cy"}' in published_payloads


def test_upserter_quarantines_invalid_payloads(spark, data, add, output):
    invalid_payloads = [
        b"not json",
        offer(None, 1, "saw", "axe"),
        offer("old", 0, "saw", "axe"),
    ]
    add(offer_topic=make_topic_rows(*invalid_payloads, first_offset=1))
    upserter = OfferUpserter(spark, output)
    offers_df = upserter.drain(data.offer_topic, data.offers.scan)
    assert dict(offers_df.select("offer_guid", "origin").collect()) == {
        "old": "store",
        "new": "topic",
    }
    assert sorted(
        bytes(row.payload) for row in upserter.quarantine.read().collect()
    ) == sorted(invalid_payloads)


def test_batch_log_has_one_entry_per_batch(spark, data, add, output):
    add(offer_topic=make_topic_rows(NEW_OFFER, b"{}", first_offset=1), match_topic=[])
    log = BatchLog(spark, output)
    log.drain(
        FolderTopic(data.address("offer_topic"), {"maxFilesPerTrigger": "1"}),
        data.match_topic,
    )
    entries = log.entries.read_with_batch_id().collect()
    assert sorted(entry[:-1] for entry in entries) == [
        ("offer_topic", 0, 1, 0, 0, 0),
        ("offer_topic", 0, 2, 1, 1, 2),
    ]
    assert {entry.batch_id for entry in entries} == {0, 1}


def test_late_record_merges_two_sessions(spark, data, add, output):
    tracker = SessionTracker(spark, output)
    add(offer_topic=[(0, 1, minutes_after_noon(60), NEW_OFFER)])
    assert tracker.drain(data.offer_topic).count() == 2
    add(offer_topic=[(0, 2, minutes_after_noon(30), offer("other", 1, "axe", "pot"))])
    assert to_multiset(tracker.drain(data.offer_topic)) == {
        (1, minutes_after_noon(0), minutes_after_noon(60), 3, 2): 1
    }


def test_incrementer_adds_one_to_rate_stream_values(spark, output, running):
    query = start_incrementer(
        read_rate_stream(spark, rows_per_second=20), running, f"{output}/rows"
    )
    deadline = time.monotonic() + 60
    while (
        not any(progress.numInputRows for progress in query.recentProgress)
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    rows = sorted(
        spark.read.schema(INCREMENTED_SCHEMA)
        .parquet(f"{output}/rows")
        .select("value", "result")
        .collect()
    )
    assert rows and rows == [(value, value + 1) for value in range(len(rows))]


def test_offset_gap_is_skipped_unless_fail_on_data_loss(spark, data, add, tmp_path):
    add(
        match_topic=make_topic_rows(payload(dbUserId=1)) * 2
        + make_topic_rows(payload(dbUserId=2), first_offset=2)
    )
    archive = Archive(str(tmp_path / "archive"))
    checkpoint = str(tmp_path / "checkpoint")
    with pytest.raises(DataLossError, match="lacks 1 records"):
        start_archiver(
            spark,
            data.match_topic,
            archive,
            RunSettings(checkpoint, drain=True, fail_on_data_loss=True),
        )
    await_queries(
        start_archiver(
            spark, data.match_topic, archive, RunSettings(checkpoint, drain=True)
        )
    )
    assert archive.read(spark).count() == 3


@pytest.mark.parametrize("forbidden", [False, True])
def test_file_deleted_mid_batch_is_skipped_unless_fail_on_data_loss(
    spark, data, add, output, forbidden
):
    offsets = []

    def delete_file_and_collect_offsets(batch_df, batch_id):
        Path(data.address("offer_topic"), "part-1.parquet").unlink()
        offsets.extend(row.msg_offset for row in batch_df.collect())

    add(offer_topic=make_topic_rows(NEW_OFFER, first_offset=1))
    writer = data.offer_topic.stream(
        spark, fail_on_data_loss=forbidden
    ).writeStream.foreachBatch(delete_file_and_collect_offsets)
    with (
        pytest.raises(StreamingQueryException, match="part-1.parquet")
        if forbidden
        else nullcontext()
    ):
        await_queries(start_writer(writer, RunSettings.draining(output)))
    assert offsets == ([] if forbidden else [1])


def test_reusing_output_dir_with_new_checkpoint_fails(
    spark, data, add, output, tmp_path
):
    add(match_topic=make_topic_rows(payload(**MATCH_MESSAGE)))
    Notifier(spark, output).drain(data.match_topic)
    new_settings = RunSettings(str(tmp_path / "another checkpoint"), drain=True)
    with pytest.raises(StreamingQueryException, match=ForeignOutputError.__name__):
        await_queries(
            Notifier(spark, output).start(data.match_topic, settings=new_settings)
        )


def test_query_failure_stops_other_queries(spark, data, running):
    def fail_batch(batch):
        raise RuntimeError("broken service")

    healthy_query = start_batches(
        "healthy",
        data.offer_topic.stream(spark),
        lambda batch: None,
        running.for_service("a"),
    )
    failing_query = start_batches(
        "broken", data.offer_topic.stream(spark), fail_batch, running.for_service("b")
    )
    with pytest.raises(StreamingQueryException, match="broken service"):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_drain_and_trigger_interval_are_mutually_exclusive():
    with pytest.raises(ValueError):
        RunSettings("checkpoint", trigger_interval="1 second", drain=True)
