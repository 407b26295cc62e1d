"""Check jobs on synthetic rows against hand-computed results, covering ties, nulls, duplicates and boundary values."""

from collections import Counter
from datetime import date, timedelta

import pytest

from swapmeet.plans import history, mail, market, matching, store, topics
from swapmeet.schemas import SIDES
from swapmeet.sources.dataset import TABLE_SCHEMAS
from tests.compare import to_multiset
from tests.tables import add_rows, minutes_after_noon, offer, payload, make_topic_rows

ONE_MICROSECOND = timedelta(microseconds=1)
YES, NO = True, False
EXAMPLES = {}


def example(job, expected: list[tuple], **tables: list[tuple]) -> None:
    EXAMPLES[job] = tables, expected


def offers(*rows: tuple) -> list[tuple]:
    """Build stored offer rows from ``(user_id, give, take)``, with document IDs 1, 2, ... and GUIDs g1, g2, ..."""
    return [(doc_id, f"g{doc_id}", *row, None) for doc_id, row in enumerate(rows, 1)]


def users(*rows: tuple) -> list[tuple]:
    return [
        (doc_id, user_id, email, None, None, None)
        for doc_id, (user_id, email) in enumerate(rows, 1)
    ]


def make_match_message(**fields: tuple) -> bytes:
    """Build a match message from a ``(stream, db)`` pair of values for each field."""
    return payload(
        **{
            side + name: value
            for name, values in fields.items()
            for side, value in zip(SIDES, values)
        }
    )


def duplicate_rows(rows: list[tuple]) -> list[tuple]:
    return rows + rows


def make_archive_lines(*rows: tuple) -> list[tuple]:
    return [
        ("file", line_no, timestamp, content.decode())
        for line_no, (timestamp, content) in enumerate(rows, 1)
    ]


example(
    store.scan_legacy_documents,
    [
        (1, "offer", 1, "g", "[1]", None, None, None, None),
        (2, "user", 2, None, None, None, "e", None, None),
    ],
    legacy_docs=[
        (1, "offer", '{"user_id":1,"offer_guid":"g","give":[1],"email":"e"}'),
        (2, "user", '{"user_id":2,"give":"saw","email":"e"}'),
        (3, "offer", '{"userId":1}'),
        (4, "offer", '{"user_id":"1"}'),
        (5, "offer", '{"user_id":0}'),
        (6, "offer", '{"user_id":1.5}'),
    ],
)
example(
    store.audit_stored_offers,
    [
        (2, NO, NO, YES, NO, YES, NO, NO),
        (3, NO, YES, NO, NO, NO, YES, YES),
        (4, YES, NO, NO, NO, YES, NO, NO),
        (5, YES, NO, NO, YES, NO, YES, NO),
    ],
    stored_offers=[
        *offers((1, "", ""), (2, "a", "b"), (3, None, "(")),
        (4, "g2", 0, "a", "b", None),
        (5, None, None, "a", None, None),
    ],
    stored_users=users((1, None), (2, None), (2, None), (0, None), (0, None)),
)
example(
    store.link_duplicate_accounts,
    [(n + 1, n // 2 + 1, 1, 4000, 2000) for n in range(4000)]
    + [(n + 4001, n + 9000, 9000, 3000, 3000) for n in range(3000)],
    stored_users=users(
        *[(n // 2 + 1, f"chain{(n + 1) // 2}@x.test") for n in range(4000)],
        *[(n + 9000, (" Hot@X.test ", "hot@x.test")[n % 2]) for n in range(3000)],
        *[(20_001, "no-at"), (20_002, "no-at"), (0, "hot@x.test")],
    ),
)
example(
    store.find_reposted_offers,
    [(1, 1, 2, 3), (3, 1, 2, 3)],
    stored_offers=[
        (1, "a", 1, " Red\t saw", "x", minutes_after_noon(0)),
        (2, "b", 1, "red saw", "x", minutes_after_noon(0)),
        (3, None, 1, "RED SAW ", "x", None),
        (4, "d", 1, "red saw", "X", minutes_after_noon(1)),
        (5, "e", 2, "red saw", "x", minutes_after_noon(1)),
    ],
)
example(
    topics.offer_version_history,
    [
        ("g", 1, 1, "a", None, minutes_after_noon(0), minutes_after_noon(1), 2),
        ("g", 2, 1, "b", None, minutes_after_noon(1), minutes_after_noon(1), 1),
        ("g", 3, 1, "a", None, minutes_after_noon(1), None, 1),
    ],
    offer_topic=duplicate_rows(
        [
            (
                partition,
                0,
                minutes_after_noon(min(partition, 1)),
                offer("g", 1, give, None),
            )
            for partition, give in enumerate("aaba")
        ]
    ),
)
example(
    topics.topic_lateness,
    [("offer_topic", 0, 5, 3, 2, 0, 86_400_000), ("match_topic", 0, 2, 1, 0, 0, 0)],
    offer_topic=duplicate_rows(
        [
            (0, offset, timestamp, None)
            for offset, timestamp in enumerate(
                [
                    minutes_after_noon(0),
                    minutes_after_noon(0),
                    minutes_after_noon(-60),
                    minutes_after_noon(-60) - ONE_MICROSECOND,
                    minutes_after_noon(-1440),
                ]
            )
        ]
    ),
    match_topic=[
        (0, 9, minutes_after_noon(0) - ONE_MICROSECOND, None),
        (0, 1, minutes_after_noon(0), None),
    ],
)
example(
    topics.payload_field_drift,
    [
        (
            "offer_topic",
            "userId",
            "string",
            2,
            minutes_after_noon(0),
            minutes_after_noon(1),
            YES,
        ),
        (
            "offer_topic",
            "Give",
            "object",
            1,
            minutes_after_noon(1),
            minutes_after_noon(1),
            NO,
        ),
        (
            "match_topic",
            "userId",
            "null",
            1,
            minutes_after_noon(0),
            minutes_after_noon(0),
            NO,
        ),
    ],
    offer_topic=duplicate_rows(
        make_topic_rows(
            b'{"userId":1,"userId":"1"}',
            b'{"userId":"2","Give":{"take":1}}',
            b'{"give":1',
        )
    ),
    match_topic=make_topic_rows(b'{"userId":null}'),
)
example(
    history.audit_published_matches,
    [
        (0, 0, YES, NO, "incomplete"),
        (0, 1, NO, YES, "bad_pattern"),
        (0, 2, NO, YES, "not_mutual"),
        (0, 3, YES, YES, "own_offer"),
        (0, 4, YES, YES, "ok"),
    ],
    match_topic=make_topic_rows(
        make_match_message(Give=(None, "b"), Take=("b", "(")),
        *[
            make_match_message(Give=("a", "b"), Take=(take, ""), UserId=(1, 1))
            for take in "(Bb"
        ],
        make_match_message(Give=("a", "b"), Take=("b", "a")),
    ),
)
example(
    history.find_stale_matches,
    [(0, 1, "g1", "g3", "edited", "gone")],
    stored_offers=offers((1, "old", None), (1, "kept", None), (0, "ownerless", None)),
    offer_topic=make_topic_rows(
        offer("g1", 1, "new", None), offer("g2", 0, "ignored", None)
    ),
    match_topic=make_topic_rows(
        make_match_message(OfferGuid=("g1", "g2"), Give=("new", "kept")),
        make_match_message(OfferGuid=("g1", "g3"), Give=("old", "ownerless")),
        make_match_message(OfferGuid=("g3", None)),
    ),
)
example(
    history.find_outdated_contacts,
    [(0, 1, "stream", 1, "old", YES, "new"), (0, 1, "db", 2, "b", NO, None)],
    stored_users=users((1, "old"), (2, "b")),
    user_changes=[
        (1, "upsert", 1, 1, "new", None, None, minutes_after_noon(1)),
        (2, "delete", 2, 2, None, None, None, minutes_after_noon(0) + ONE_MICROSECOND),
    ],
    match_topic=duplicate_rows(
        make_topic_rows(*[make_match_message(UserId=(1, 2), Email=("old", "b"))] * 2)
    ),
)
example(
    history.user_match_summary,
    [
        (1, 3, 2, 1, 4, 1, minutes_after_noon(-5), minutes_after_noon(2)),
        (2, 1, 1, 0, 2, 1, minutes_after_noon(-5), minutes_after_noon(0)),
    ],
    archive_lines=make_archive_lines(
        (minutes_after_noon(-5), make_match_message(UserId=(1, 2)))
    ),
    match_topic=duplicate_rows(
        make_topic_rows(
            make_match_message(UserId=(2, 1)),
            make_match_message(UserId=(1, 1)),
            make_match_message(UserId=(1, 0)),
        )
    ),
)
example(
    history.archive_volume_report,
    [("2024-03-14", 2, 1, 1, 2, 0), ("2024-03-15", 2, 2, 2, 1, 2)]
    + [(period, 4, 3, 2, 2, 2) for period in ("2024-03", "2024", "all")],
    archive_lines=make_archive_lines(
        (
            minutes_after_noon(720) - ONE_MICROSECOND,
            make_match_message(OfferGuid="ab", UserId=(1, 2), Email="xy"),
        ),
        (
            minutes_after_noon(0),
            make_match_message(OfferGuid=("a", None), UserId=(3, 4)),
        ),
        (
            minutes_after_noon(720),
            make_match_message(OfferGuid="ab", UserId=(1, 0), Email=("x", None)),
        ),
        (minutes_after_noon(720), make_match_message(OfferGuid="ba")),
    ),
)
example(
    history.daily_offer_funnel,
    [(date(2024, 3, 14), 4, 2, 1, 0.25)],
    offer_topic=[
        *make_topic_rows(*[offer(guid, 1, "", "") for guid in [*"abcd", None]]),
        (1, 0, minutes_after_noon(720), offer("a", 1, "", "")),
    ],
    match_topic=duplicate_rows(make_topic_rows(make_match_message(OfferGuid="ab"))),
    mail_attempts=[
        (1, 0, 0, "db", "x", minutes_after_noon(0), YES, 250),
        (2, 0, 0, "stream", "x", minutes_after_noon(0), NO, 550),
    ],
)
example(
    history.trader_communities,
    [(n, 1, 3000, 2999) for n in range(1, 3001)]
    + [(n, 5000, 3001, 3000) for n in range(5000, 8001)]
    + [(9000, 9000, 1, 0)],
    archive_lines=make_archive_lines(
        *[
            (minutes_after_noon(0), make_match_message(UserId=pair))
            for pair in [(2, 1), (9000, 9000), (9000, 0), (0, 1)]
        ]
    ),
    match_topic=make_topic_rows(
        *[make_match_message(UserId=(n, n + 1)) for n in range(1, 3000)],
        *[make_match_message(UserId=(8000, n)) for n in range(5000, 8000)],
    ),
)
example(
    matching.match_and_upsert_replay,
    [
        (0, 0, None, "g1", 1, "saw", "saw"),
        (0, 2, "n", "g1", 5, "new saw", "saw"),
        (0, 3, "g1", "n", 2, "saw", "saw"),
    ],
    stored_offers=offers((1, "saw", "saw")),
    offer_topic=duplicate_rows(
        make_topic_rows(
            *[
                offer(None, 2, "saw", "saw"),
                offer("g1", 5, "new saw", "saw"),
                offer("n", 2, "saw", "saw"),
            ],
            *[
                offer("g1", 0, "saw", "saw"),
                offer("g1", 1, None, None),
                offer("n", 2, "saw", "saw"),
            ],
        )
    ),
)
example(
    matching.match_ignoring_case,
    [(0, 0, 1, "n", "g1", YES), (0, 0, 2, "n", "g2", NO), (0, 0, 4, "n", "g4", YES)],
    stored_offers=offers(
        (1, "é saw", "pot"),
        (1, " É\t SAW ", "POT"),
        (1, "e saw", "pot"),
        (1, "é saw", "^ pot"),
    ),
    offer_topic=duplicate_rows(make_topic_rows(offer("n", None, " pot", "^é saw$"))),
)
example(
    matching.top_matches_per_offer,
    [(0, 0, 1, 3, "g", 2, 4), (0, 0, 2, 4, "g", 2, 4), (0, 0, 3, 2, "g", 2, 4)],
    stored_offers=[
        *[
            (doc_id, "g", 2, "saw", "pot", timestamp)
            for doc_id, timestamp in enumerate(
                [
                    None,
                    minutes_after_noon(0),
                    minutes_after_noon(1),
                    minutes_after_noon(1),
                ],
                1,
            )
        ],
        (5, "own", 1, "saw", "pot", minutes_after_noon(2)),
    ],
    offer_topic=duplicate_rows(
        make_topic_rows(offer("n", 1, "pot", "saw"), offer("m", 0, "pot", "saw"))
    ),
)
SINGLE_MATCH_TABLES = {
    "stored_offers": offers((1, "saw", "pot"), (0, "saw", "pot"), (1, "saw", "(")),
    "stored_users": users((1, "a"), (1, "b"), (-1, "c")),
    "offer_topic": duplicate_rows(make_topic_rows(offer("n", -1, "pot", "saw"), None)),
}
example(matching.estimate_match_volume, [(4, 2, 2)], **SINGLE_MATCH_TABLES)
example(
    matching.match_enriched,
    [
        (
            "n",
            -1,
            "pot",
            "saw",
            "g1",
            1,
            "saw",
            "pot",
            None,
            None,
            None,
            email,
            None,
            None,
        )
        for email in "abab"
    ],
    **SINGLE_MATCH_TABLES,
)
MARKET_OFFERS = offers(
    (1, "saw", "pot"),
    (2, "pot", "pan"),
    (3, "pan", "saw"),
    (1, "pan", "saw"),
    (4, "axe", ""),
    (5, None, "("),
)
example(
    market.explain_unmatched_offers,
    [
        (1, 1, 1, 2, "not_mutual"),
        (2, 2, 2, 2, "not_mutual"),
        (3, 3, 1, 2, "not_mutual"),
        (4, 1, 0, 2, "no_supply"),
        (5, 4, 4, 0, "no_demand"),
        (6, 5, 0, 0, "unusable"),
    ],
    stored_offers=MARKET_OFFERS,
)
example(
    market.pattern_reach,
    [
        ("pot", 1, YES, 1, 1, 0.2),
        ("pan", 1, YES, 1, 2, 0.4),
        ("saw", 2, YES, 1, 1, 0.2),
        ("", 1, YES, 4, 5, 1),
        ("(", 1, NO, 0, 0, 0),
    ],
    stored_offers=MARKET_OFFERS,
)
example(
    market.give_supply_demand,
    [
        ("saw", 1, 1, 3, 3),
        ("pot", 1, 1, 2, 2),
        ("pan", 2, 2, 2, 1),
        ("axe", 1, 1, 1, 1),
    ],
    stored_offers=MARKET_OFFERS,
)
example(market.three_way_swaps, [(1, 2, 3, 1, 2, 3)], stored_offers=MARKET_OFFERS)
example(
    mail.throttle_notifications,
    [
        (0, 0, "db", "a@x", minutes_after_noon(0), YES, minutes_after_noon(0)),
        (0, 0, "stream", "a@x", minutes_after_noon(0), NO, minutes_after_noon(0)),
        (
            0,
            1,
            "db",
            "a@x",
            minutes_after_noon(60) - ONE_MICROSECOND,
            NO,
            minutes_after_noon(0),
        ),
        (0, 2, "db", "a@x", minutes_after_noon(60), YES, minutes_after_noon(60)),
    ],
    match_topic=[
        (0, offset, timestamp, make_match_message(Email=(stream_email, "a@x")))
        for offset, timestamp, stream_email in duplicate_rows(
            [
                (0, minutes_after_noon(0), " A@X "),
                (1, minutes_after_noon(60) - ONE_MICROSECOND, " "),
                (2, minutes_after_noon(60), None),
            ]
        )
    ],
)
MAIL_ATTEMPTS = [
    (1, 0, 0, "db", "a@b@X.test ", minutes_after_noon(2), YES, 550),
    (2, 0, 0, "db", "a@x.test", minutes_after_noon(1), YES, 250),
    (3, 0, 0, "stream", "a@x.test", minutes_after_noon(0), NO, 599),
    (4, 0, 1, "db", "a@x.test", minutes_after_noon(0), NO, 600),
    (5, 0, 1, "db", "no-at", minutes_after_noon(720), YES, 250),
    (6, 7, 7, "db", None, minutes_after_noon(720), NO, None),
]
example(
    mail.reconcile_notifications,
    [
        (0, 0, "db", 2, 2, minutes_after_noon(1), "delivered_repeatedly"),
        (0, 0, "stream", 1, 0, None, "failed"),
        (0, 1, "db", 2, 1, minutes_after_noon(720), "delivered"),
        (0, 1, "stream", 0, 0, None, "never_tried"),
        (7, 7, "db", 1, 0, None, "unexplained"),
    ],
    match_topic=duplicate_rows(make_topic_rows(None, b"{}")),
    mail_attempts=duplicate_rows(MAIL_ATTEMPTS),
)
example(
    mail.mail_delivery_by_domain,
    [
        (date(2024, 3, 14), "x.test", 4, 2, 1, 1, 0.5),
        (date(2024, 3, 15), "", 2, 1, 0, 1, 0.5),
    ],
    mail_attempts=duplicate_rows(MAIL_ATTEMPTS),
)


@pytest.mark.concurrent
@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, job):
    tables, expected = EXAMPLES[job]
    data_dir = add_rows(
        tmp_path, **{name: tables.get(name, []) for name in TABLE_SCHEMAS}
    )
    assert to_multiset(job(spark, data_dir)) == Counter(expected)
