"""Test that results are unaffected by batch boundaries, restarts, batch replays and reruns."""

from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from swapmeet.plans import history, mail, matching, services, store, topics
from swapmeet.tables.standing_matches import ActiveMatches
from tests.compare import assert_matches_sql_definition, to_multiset
from tests.tables import (
    add_rows,
    minutes_after_noon,
    make_low_cardinality_tables,
    offer,
    make_topic_rows,
)

STREAMING_JOBS = [
    services.match_offer_stream,
    services.match_offer_stream_snapshot,
    services.match_offer_stream_plain,
    services.match_archive_notify_chain,
    services.match_recent_offers,
    services.match_fresh_offers,
    services.enrich_offer_stream,
    services.archive_match_stream,
    services.archive_match_stream_by_day,
    services.notify_match_stream,
    services.notify_each_pair_once,
    services.increment_counter_stream,
    store.upsert_offer_stream,
    topics.count_stream_batches,
    topics.hourly_offer_activity,
    topics.posting_sessions,
    topics.offer_flood_alerts,
    topics.offer_match_latency,
    mail.notification_error_queue,
]
LOG_TABLES = [
    "offer_topic",
    "match_topic",
    "mail_attempts",
    "events",
    "user_changes",
    "archive_lines",
]


def write_logs_incrementally(data_dir: Path, num_batches: int = 3):
    """Append to a dataset's log tables in batches, ignoring event-time order, and yield its path after each batch."""
    tables = make_low_cardinality_tables(seed=2)
    add_rows(
        data_dir,
        **{name: rows for name, rows in tables.items() if name not in LOG_TABLES},
    )
    for batch_index in range(num_batches):
        yield add_rows(
            data_dir,
            **{name: tables[name][batch_index::num_batches] for name in LOG_TABLES},
        )


def delete_last_commits(output: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output.glob("checkpoint/**/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.concurrent
@pytest.mark.parametrize("job", [store.apply_user_changes, history.merge_match_ledger])
def test_incremental_merge_does_not_double_count(spark, tmp_path, job):
    for data_dir in write_logs_incrementally(tmp_path / "data"):
        result_df = job(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql_definition(job, result_df, data_dir)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (services.match_stream_changing_users, "match_topic"),
        (store.migrate_legacy_offers, "offers"),
        (store.refresh_offer_cache, "polls"),
        (history.compact_match_archive, "archive"),
        (matching.backfill_missed_matches, "match_topic"),
        (mail.schedule_mail_retries, "retry_outbox"),
        (mail.daily_match_digest, "digests"),
    ],
)
def test_rerun_is_idempotent(spark, data_sets, tmp_path, job, table):
    data_dir = data_sets["crowded"]
    output = tmp_path / job.__name__
    job(spark, data_dir, str(output))
    first_run_rows = to_multiset(spark.read.parquet(str(output / table)))
    assert_matches_sql_definition(job, job(spark, data_dir, str(output)), data_dir)
    assert (
        first_run_rows
        and to_multiset(spark.read.parquet(str(output / table))) == first_run_rows
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "job", [services.match_stream_changing_users, services.match_stream_from_cache]
)
def test_late_rows_after_restart_match_store_as_of_event_time(spark, tmp_path, job):
    tables = make_low_cardinality_tables(seed=2)
    job(spark, add_rows(tmp_path, **tables), f"{tmp_path}/out")
    # These offers have no GUID, so they update no stored offer and the store's history is unchanged.
    late_rows = [
        (
            9,
            offset,
            minutes_after_noon(days * 1440),
            offer(None, 7, "acme saw", "voucher"),
        )
        for offset, days in enumerate((-1, 3))
    ]
    result_df = job(
        spark, add_rows(tmp_path, offer_topic=late_rows + late_rows), f"{tmp_path}/out"
    )
    assert_matches_sql_definition(job, result_df, tmp_path)


def test_per_batch_polling_picks_up_offer_updates_and_user_deletes(spark, tmp_path):
    now = datetime.now(UTC)
    job = partial(
        services.match_stream_from_cache, output=f"{tmp_path}/out", every_batch=True
    )
    offers = [
        (1, "a", 1, "tent", "saw", now),
        (2, "stale", 1, "tent", "saw", now - timedelta(days=40)),
    ]
    incoming_offer = offer(None, 2, "saw", "tent")
    add_rows(
        tmp_path,
        stored_offers=offers,
        stored_users=[(1, 1, "a@x.test", None, None, None)],
        user_changes=[],
    )
    job(spark, add_rows(tmp_path, offer_topic=[(0, 0, now, incoming_offer)]))

    now = datetime.now(UTC)
    add_rows(tmp_path, user_changes=[(1, "delete", 1, 1, None, None, None, now)])
    data_dir = add_rows(
        tmp_path,
        offer_topic=[
            (0, 1, now, offer("a", 1, "red tent", "saw")),
            (0, 2, now, incoming_offer),
        ],
    )
    result_df = job(spark, data_dir).select("msg_offset", "dbGive", "dbEmail")
    assert to_multiset(result_df) == {
        (0, "tent", "a@x.test"): 1,
        (2, "red tent", None): 1,
    }


def test_active_matches_reflect_offer_update_and_revert(spark, tmp_path):
    offers = [
        (1, "a", 1, "saw", "tent", None),
        (2, "b", 2, "tent", "saw", None),
        (3, "c", 3, "pot", "saw", None),
    ]
    add_rows(tmp_path, stored_offers=offers)
    for offset, (take, partner) in enumerate([("pot", "c"), ("tent", "b")]):
        data_dir = add_rows(
            tmp_path,
            offer_topic=make_topic_rows(
                offer("a", 1, "saw", take), first_offset=offset
            ),
        )
        matching.match_changes_after_upserts(spark, data_dir, f"{tmp_path}/out")
        assert ActiveMatches(spark, f"{tmp_path}/out").read().collect() == [
            ("a", partner)
        ]
