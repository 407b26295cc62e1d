"""Tests for the side output tables and options of batch jobs. All personal data and malformed records are synthetic."""

import json
import logging
from datetime import date

import pytest

from swapmeet.plans import history, mail, matching, store, topics
from swapmeet.plans.history.reports import estimate_distinct_users
from swapmeet.sources.topics import DataLossError
from swapmeet.tables.standing_matches import ActiveMatches
from tests.compare import to_multiset
from tests.tables import add_rows, minutes_after_noon, offer, payload, make_topic_rows


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def kept(spark, output):
    """Return a function that reads columns of an output table as plain Parquet and sorts the rows."""
    return lambda table, *columns: sorted(
        to_multiset(spark.read.parquet(f"{output}/{table}").select(*columns)).elements()
    )


def test_validation_preserves_raw_payload_of_quarantined_records(
    spark, tmp_path, output, kept
):
    bad_pattern = offer("b", 1, "saw", "(")
    data_dir = add_rows(
        tmp_path,
        offer_topic=make_topic_rows(offer("a", 1, "saw", "axe"), b"\xff", bad_pattern),
    )
    topics.validate_offer_topic(spark, data_dir, output)
    assert kept("offers", "offerGuid", "userId") == [("a", 1)]
    assert kept("quarantine", "verdict", "payload") == [
        ("bad_pattern", bad_pattern),
        ("unreadable", b"\xff"),
    ]


def test_offset_gap_raises_only_with_fail_on_gap(spark, tmp_path):
    data_dir = add_rows(
        tmp_path, offer_topic=make_topic_rows(None, None), match_topic=[]
    )
    assert topics.topic_offset_gaps(spark, data_dir, fail_on_gap=True).count() == 0
    add_rows(tmp_path, offer_topic=make_topic_rows(None, first_offset=5))
    assert topics.topic_offset_gaps(spark, data_dir).select(
        "first_missing", "last_missing"
    ).collect() == [(2, 4)]
    with pytest.raises(DataLossError, match="offsets 2 to 4"):
        topics.topic_offset_gaps(spark, data_dir, fail_on_gap=True)


def test_stored_offers_round_trip_through_publish_and_decode(spark, data_sets, output):
    store.publish_stored_offers(spark, data_sets["crowded"], output)
    decoded_df = topics.decode_offers(spark, {"offer_topic": output}).select(
        "offerGuid", "userId", "give", "take"
    )
    assert to_multiset(decoded_df) == to_multiset(
        store.scan_offers(spark, data_sets["crowded"]).drop("doc_id", "updated_at")
    )


def test_preview_logs_offer_and_user_schemas(spark, data_sets, caplog):
    with caplog.at_level(logging.INFO, "swapmeet"):
        assert store.preview_store(spark, data_sets["crowded"], rows=3).count() == 6
    assert "take: string" in caplog.text and "email: string" in caplog.text


def test_migration_inserts_only_new_offers(spark, tmp_path, output, kept):
    json_docs = [
        '{"offer_guid":"a","user_id":1,"give":"old"}',
        '{"offerGuid":"b","userId":2,"give":"new"}',
        '{"cut',
    ]
    legacy_docs = [
        (doc_id, "offer", doc_json) for doc_id, doc_json in enumerate(json_docs)
    ]
    data_dir = add_rows(
        tmp_path,
        legacy_docs=legacy_docs,
        stored_offers=[(9, "a", 1, "stored", None, None)],
    )
    store.migrate_legacy_offers(spark, data_dir, output)
    assert kept("offers", "offer_guid", "give") == [("a", "stored"), ("b", "new")]
    assert kept("quarantine", "doc_id", "doc_json") == [(2, '{"cut')]


def test_offer_cache_resumes_from_last_poll(spark, tmp_path, output):
    def refresh_cache(stored_offers, *poll_times):
        data_dir = add_rows(tmp_path / poll_times[-1], stored_offers=stored_offers)
        return dict(
            store.refresh_offer_cache(spark, data_dir, output, poll_times)
            .select("doc_id", "give")
            .collect()
        )

    def make_row(doc_id, give, day_offset):
        return doc_id, None, 1, give, None, minutes_after_noon(day_offset * 1440)

    initial_offers = [
        make_row(1, "ageing", -25),
        make_row(2, "before", -1),
        make_row(3, "fetched once", -1),
    ]
    assert refresh_cache(initial_offers, "2024-03-15") == {
        1: "ageing",
        2: "before",
        3: "fetched once",
    }
    updated_offers = [make_row(2, "after", 3), make_row(3, "not fetched again", -1)]
    assert refresh_cache(updated_offers, "2024-03-15", "2024-03-25") == {
        2: "after",
        3: "fetched once",
    }


def test_compaction_writes_one_file_per_small_daily_partition(
    spark, tmp_path, output, kept
):
    lines = [
        (f"file{n}", 1, minutes_after_noon(n % 2 * 1440), json.dumps({"dbUserId": n}))
        for n in range(200)
    ]
    history.compact_match_archive(
        spark,
        add_rows(
            tmp_path, archive_lines=[*lines, ("f", 7, minutes_after_noon(0), "{}")]
        ),
        output,
    )
    partition_dirs = sorted(
        file.parent.name for file in (tmp_path / "out" / "archive").glob("*/*.parquet")
    )
    assert partition_dirs == ["archive_day=2024-03-14", "archive_day=2024-03-15"]
    assert kept("quarantine", "file_name", "line_no") == [("f", 7)]


def test_erasure_removes_deleted_user_contact_details(spark, tmp_path, output):
    line = json.dumps({"dbUserId": 1, "dbEmail": "gone@example.test"})
    data_dir = add_rows(
        tmp_path,
        archive_lines=[
            ("f", 1, minutes_after_noon(0), line),
            ("f", 2, minutes_after_noon(0), line[:-1]),
        ],
        stored_users=[(5, 1, "gone@example.test", None, None, None)],
        user_changes=[(1, "delete", 5, 1, None, None, None, minutes_after_noon(0))],
    )
    history.erase_deleted_users(spark, data_dir, output)
    archive_rows = spark.read.parquet(f"{output}/archive").collect()
    assert len(archive_rows) == 2 and "gone@" not in str(archive_rows)
    with pytest.raises(FileExistsError):
        history.erase_deleted_users(spark, data_dir, output)


def test_stored_sketches_support_arbitrary_date_ranges(spark, tmp_path, output):
    match_rows = [
        (
            0,
            day,
            minutes_after_noon(day * 1440),
            payload(streamUserId=1, dbUserId=10 + day),
        )
        for day in range(12)
    ]
    history.approx_active_traders(
        spark, add_rows(tmp_path, match_topic=match_rows, archive_lines=[]), output
    )
    date_range_df = spark.createDataFrame(
        [(date(2024, 3, 15), date(2024, 3, 24))], "first_day date, last_day date"
    )
    assert (
        estimate_distinct_users(
            spark.read.parquet(f"{output}/daily_sketches"), date_range_df
        )
        .first()
        .estimate
        == 11
    )


def test_digest_rerun_overwrites_only_requested_day(spark, tmp_path, output, kept):
    def append_daily_matches(partition):
        rows = [
            (
                partition,
                day,
                minutes_after_noon(day * 1440),
                payload(dbEmail="a@example.test"),
            )
            for day in range(2)
        ]
        return add_rows(tmp_path, match_topic=rows)

    mail.daily_match_digest(spark, append_daily_matches(0), output)
    mail.daily_match_digest(spark, append_daily_matches(1), output, day="2024-03-15")
    assert kept("digests", "digest_day", "messages") == [
        (date(2024, 3, 14), 1),
        (date(2024, 3, 15), 2),
    ]


def test_retry_includes_match_payload_and_is_requeued_on_failure(
    spark, tmp_path, output, kept
):
    match_payload = payload(streamOfferGuid="a", dbOfferGuid="b")
    add_rows(tmp_path, match_topic=make_topic_rows(match_payload))
    for attempt in range(2):
        data_dir = add_rows(
            tmp_path,
            mail_attempts=[
                (
                    attempt,
                    0,
                    0,
                    "db",
                    "a@example.test",
                    minutes_after_noon(attempt),
                    False,
                    451,
                )
            ],
        )
        mail.schedule_mail_retries(spark, data_dir, output)
    assert kept("retry_outbox", "retry_at", "payload") == [
        (minutes_after_noon(10), match_payload),
        (minutes_after_noon(21), match_payload),
    ]


def test_successful_delivery_removes_mailbox_from_suppression_list(
    spark, tmp_path, output, kept
):
    hard_bounces = [
        (
            attempt,
            0,
            attempt,
            "db",
            "a@example.test",
            minutes_after_noon(attempt),
            False,
            550,
        )
        for attempt in range(2)
    ]
    mail.suppress_dead_mailboxes(
        spark, add_rows(tmp_path, mail_attempts=hard_bounces), output
    )
    assert kept("suppression_list", "mailbox") == [("a@example.test",)]
    successful_attempt = (
        2,
        0,
        2,
        "db",
        "A@example.test",
        minutes_after_noon(5),
        True,
        250,
    )
    mail.suppress_dead_mailboxes(
        spark, add_rows(tmp_path, mail_attempts=[successful_attempt]), output
    )
    assert kept("suppression_list", "mailbox") == []


def test_batch_matching_reports_invalid_patterns(spark, tmp_path, output, kept):
    stored_offers = [(1, "a", 1, "saw", "(axe", None), (2, "b", 2, "axe", "saw", None)]
    data_dir = add_rows(
        tmp_path,
        stored_offers=stored_offers,
        offer_topic=make_topic_rows(offer("c", 3, "pot", "*")),
    )
    matching.match_whole_store(spark, data_dir, output)
    assert kept("rejected_offers", "doc_id") == [(1,)]
    matching.accepted_term_pairs(spark, data_dir, output)
    assert kept("rejected_patterns", "take") == [("(axe",), ("*",)]


def test_active_matches_reflect_added_and_removed_pairs(spark, tmp_path, output):
    stored_offers = [
        (1, "a", 1, "saw", "axe", None),
        (2, "b", 2, "axe", "saw", None),
        (3, "c", 3, "axe", "saw", None),
    ]
    upserts = make_topic_rows(offer("b", 2, "pot", "saw"), offer("d", 4, "axe", "saw"))
    matching.match_changes_after_upserts(
        spark,
        add_rows(tmp_path, stored_offers=stored_offers, offer_topic=upserts),
        output,
    )
    assert sorted(ActiveMatches(spark, output).read().collect()) == [
        ("a", "c"),
        ("a", "d"),
    ]


def test_match_offers_by_sql_accepts_custom_query(spark, tmp_path):
    stored_offers = [
        (1, "a", 1, "hand saw", "saw$", None),
        (2, "b", 1, "(", "(", None),
        (3, "c", 1, None, "saw", None),
    ]
    data_dir = add_rows(
        tmp_path,
        stored_offers=stored_offers,
        stored_users=[(1, 1, None, "Ann", None, None)],
        offer_topic=[],
    )
    sql = "SELECT offer_guid, fname, accepts(take, give) FROM db_offers JOIN db_users USING (user_id)"
    result_df = matching.match_offers_by_sql(spark, data_dir, sql)
    assert sorted(result_df.collect()) == [
        ("a", "Ann", True),
        ("b", "Ann", False),
        ("c", "Ann", False),
    ]
