"""Tests for incremental processing: micro-batches, live stores and reruns on changed input."""

import random
from itertools import combinations

import pytest

from swapmeet.plans import matching
from swapmeet.sources.dataset import Dataset
from swapmeet.sources.store import Store
from swapmeet.streaming.matcher import Matcher, SnapshotMatcher
from swapmeet.streaming.runner import RunSettings
from swapmeet.tables.standing_matches import ActiveMatches
from tests.compare import to_multiset
from tests.tables import NOON, add_rows, offer, make_topic_rows

GUID_COLUMNS = ["streamOfferGuid", "dbOfferGuid"]


def get_expected_matches(offers: dict[str, tuple[str, str]]) -> set[tuple[str, str]]:
    pairs = combinations(sorted(offers.items()), 2)
    return {
        (a, b)
        for (a, (a_give, a_take)), (b, (b_give, b_take)) in pairs
        if a_take in b_give and b_take in a_give
    }


@pytest.mark.concurrent
@pytest.mark.parametrize("service", [Matcher, SnapshotMatcher])
def test_micro_batches_find_matches_and_reject_invalid_stored_offer_once(
    spark, tmp_path, service
):
    valid_offers = [
        (doc_id, f"s{doc_id}", 1, f"item{doc_id}x", "tent", NOON)
        for doc_id in range(200)
    ]
    data_dir = add_rows(
        tmp_path,
        stored_offers=[*valid_offers, (200, "bad", 1, "saw", "(", NOON)],
        offer_topic=[],
    )
    dataset = Dataset(spark, data_dir)
    matcher = service(spark, f"{tmp_path}/out", dataset.store(contacts=False))
    query = matcher.start(
        dataset.offer_topic, settings=RunSettings(f"{tmp_path}/progress")
    )
    try:
        for batch_id, takes in enumerate([["item7x"], [r"[1][9][89]", "["]]):
            payloads = [offer(take, 2, "red tent", take) for take in takes]
            add_rows(
                tmp_path, offer_topic=make_topic_rows(*payloads, first_offset=batch_id)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [("[1][9][89]", "s198"), ("[1][9][89]", "s199"), ("item7x", "s7")]
    assert sorted(matcher.read().select(*GUID_COLUMNS).collect()) == expected
    assert to_multiset(matcher.rejects.read().select("offer_guid")) == {
        ("bad",): 1,
        ("[",): 1,
    }


def test_live_store_is_read_once_per_batch(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        read_count.add(1)
        yield from batches

    offers_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS doc_id",
        "'kept' AS offer_guid",
        "1L AS user_id",
        "'saw' AS give",
        "'axe' AS take",
    )
    live_store = Store(lambda _: offers_df.mapInArrow(count_reads, offers_df.schema))
    topic = Dataset(
        spark,
        add_rows(tmp_path, offer_topic=make_topic_rows(offer("new", 2, "axe", "saw"))),
    ).offer_topic
    assert Matcher(spark, f"{tmp_path}/out", live_store).drain(topic).select(
        *GUID_COLUMNS
    ).collect() == [("new", "kept")]
    assert read_count.value == 1


def test_incremental_runs_apply_store_and_topic_changes(spark, tmp_path):
    rng, output = random.Random(3), f"{tmp_path}/out"

    def generate_offers(count: int) -> dict[str, tuple[str, str]]:
        return {
            f"g{rng.randrange(60)}": tuple(rng.choices(["saw", "axe", "pot"], k=2))
            for _ in range(count)
        }

    store = generate_offers(50)
    for run in range(3):
        store, upserts = dict(
            rng.sample(sorted(store.items()), len(store) - 3)
        ) | generate_offers(3), generate_offers(4)
        data_dir = add_rows(
            tmp_path / str(run),
            stored_offers=[
                (doc_id, guid, 1, *terms, NOON)
                for doc_id, (guid, terms) in enumerate(store.items())
            ],
            offer_topic=make_topic_rows(
                *[offer(guid, 1, *terms) for guid, terms in upserts.items()]
            ),
        )
        before, after = get_expected_matches(store), get_expected_matches(
            store | upserts
        )
        expected = [
            (*pair, "gained" if pair in after else "lost")
            for pair in sorted(before ^ after)
        ]
        assert (
            sorted(
                matching.match_changes_after_upserts(spark, data_dir, output).collect()
            )
            == expected
        )
        assert sorted(ActiveMatches(spark, output).read().collect()) == sorted(after)


def test_changed_guids_are_available_only_after_complete_run(spark, tmp_path):
    def make_offers_df(*rows):
        return spark.createDataFrame(
            rows, "offer_guid string, give string, take string"
        )

    active_matches = ActiveMatches(spark, str(tmp_path))
    pair_df = spark.sql("SELECT 'a' guid_a, 'b' guid_b, false stands")
    previous_df = make_offers_df(
        ("a", "saw", "axe"), ("b", "axe", "saw"), ("gone", None, None)
    )
    current_df = make_offers_df(
        ("a", "saw", "axe"), ("b", "saw", "axe"), ("new", "pot", "pan")
    )
    assert active_matches.changed_guids(previous_df) is None
    active_matches.bring_to(pair_df, previous_df)
    assert {
        row.offer_guid for row in active_matches.changed_guids(current_df).collect()
    } == {"b", "gone", "new"}
    active_matches.apply(pair_df)
    assert active_matches.changed_guids(current_df) is None
