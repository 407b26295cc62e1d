"""Tests that compare market jobs with no SQL equivalent against a brute-force, all-pairs reference."""

import re
from collections import Counter, defaultdict
from functools import cached_property

import pytest

from swapmeet.plans import market
from swapmeet.plans.market import goods
from tests.brute_force import (
    edit_distance,
    select_greedily,
    find_strongly_connected_components,
)
from tests.compare import to_multiset
from tests.tables import add_rows, read_rows

DATA_SETS = ["sf0.001", "crowded", "empty"]


class BruteForceMarket:
    """Pure Python model of a dataset's stored offers that matches every take pattern against every give."""

    def __init__(self, data_dir: str):
        self.folder = data_dir
        rows = [
            row for row in read_rows(data_dir, "stored_offers") if (row[2] or 0) > 0
        ]
        self.user, self.give, self.take = (
            {row[0]: row[column] for row in rows} for column in (2, 3, 4)
        )
        self.goods = Counter(give for give in self.give.values() if give is not None)
        self.accepted = {
            take: self._goods_accepted(take) for take in set(self.take.values())
        }

    def _goods_accepted(self, take) -> set[str]:
        try:
            return (
                set()
                if take is None
                else set(filter(re.compile(take).search, self.goods))
            )
        except re.error:
            return set()

    @cached_property
    def wants(self) -> dict[int, set[int]]:
        return {
            a: {
                b
                for b in self.give
                if b != a and self.give[b] in self.accepted[self.take[a]]
            }
            for a in self.take
        }

    def wants_from_others(self, doc_ids: set[int]) -> dict[int, set[int]]:
        return {
            a: {b for b in self.wants[a] & doc_ids if self.user[a] != self.user[b]}
            for a in doc_ids
        }


@pytest.mark.concurrent
@pytest.mark.parametrize("name", DATA_SETS)
def test_swap_ring_groups(spark, data_sets, name):
    reference = BruteForceMarket(data_sets[name])
    components = find_strongly_connected_components(
        (a, b) for a in reference.wants for b in reference.wants[a]
    )
    expected = Counter(
        (doc_id, min(component), len(component))
        for component in components
        for doc_id in component
    )
    assert to_multiset(market.swap_ring_groups(spark, reference.folder)) == expected


@pytest.mark.concurrent
@pytest.mark.parametrize("name", DATA_SETS)
def test_allocate_single_partner(spark, data_sets, name):
    reference = BruteForceMarket(data_sets[name])
    graph = reference.wants_from_others(set(reference.user))
    selected_pairs = select_greedily(
        (a, b) for a in graph for b in graph[a] if a < b and a in graph[b]
    )
    expected = Counter(
        (a, b, reference.user[a], reference.user[b]) for a, b in selected_pairs
    )
    assert (
        to_multiset(market.allocate_single_partner(spark, reference.folder)) == expected
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", DATA_SETS)
def test_clear_swap_rings_is_valid_and_maximal(spark, data_sets, name):
    reference = BruteForceMarket(data_sets[name])
    rows = market.clear_swap_rings(spark, reference.folder).collect()
    assert sorted((row.doc_id, row.user_id) for row in rows) == sorted(
        reference.user.items()
    )
    receives_from = {
        row.doc_id: row.receives_from for row in rows if row.receives_from is not None
    }
    for row in rows:
        if row.doc_id not in receives_from:
            assert (row.ring_id, row.ring_size) == (None, None)
            continue
        ring = {
            row.doc_id,
            receives_from[row.doc_id],
            receives_from[receives_from[row.doc_id]],
        }
        assert {receives_from[doc_id] for doc_id in ring} == ring
        assert row.receives_from in reference.wants[row.doc_id]
        assert (row.ring_id, row.ring_size) == (min(ring), len(ring))
        assert len({reference.user[doc_id] for doc_id in ring}) == len(ring)
    graph = reference.wants_from_others(set(reference.user) - set(receives_from))
    assert not any(
        a in graph[b] or any(a in graph[c] for c in graph[b])
        for a in graph
        for b in graph[a]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", DATA_SETS)
def test_trade_chain_hops(spark, data_sets, name):
    reference = BruteForceMarket(data_sets[name])
    visited = {
        good: (0, None)
        for good in sorted(
            reference.goods, key=lambda good: (-reference.goods[good], good)
        )[:1]
    }
    frontier, depth = set(visited), 0
    while frontier:
        depth += 1
        for doc_id in sorted(reference.give):
            if (
                reference.give[doc_id] is not None
                and reference.accepted[reference.take[doc_id]] & frontier
            ):
                visited.setdefault(reference.give[doc_id], (depth, doc_id))
        frontier = {good for good, (hops, _) in visited.items() if hops == depth}
    assert to_multiset(market.trade_chain_hops(spark, reference.folder)) == Counter(
        (good, *hop) for good, hop in visited.items()
    )


def test_trade_chain_starts_from_good_not_in_any_offer(spark, tmp_path):
    chain_offers = [
        (step, None, 1, f"<{step}>", f"<{step - 1}>", None) for step in range(1, 13)
    ]
    data_dir = add_rows(tmp_path, stored_offers=chain_offers)
    expected = [("my <0>", 0, None)] + [
        (f"<{step}>", step, step) for step in range(1, 13)
    ]
    assert to_multiset(
        market.trade_chain_hops(spark, data_dir, start="my <0>")
    ) == Counter(expected)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", DATA_SETS)
def test_rank_goods_by_desire(spark, data_sets, name):
    reference = BruteForceMarket(data_sets[name])
    scores = {good: 1 / len(reference.goods) for good in reference.goods}
    for _ in range(20):
        contributions = defaultdict(float)
        for doc_id, good in reference.give.items():
            targets = reference.accepted[reference.take[doc_id]] or reference.goods
            for target in targets if good is not None else ():
                contributions[target] += (
                    scores[good] / reference.goods[good] / len(targets)
                )
        scores = {
            good: 0.15 / len(scores) + 0.85 * contributions[good] for good in scores
        }
    rows = market.rank_goods_by_desire(spark, reference.folder).collect()
    assert len(rows) == len(scores)
    assert dict(rows) == pytest.approx(scores, rel=1e-11)


def test_ranks_are_unchanged_when_channels_exceed_broadcast_limit(
    spark, data_sets, monkeypatch
):
    broadcast_scores = dict(
        market.rank_goods_by_desire(spark, data_sets["crowded"], steps=3).collect()
    )
    monkeypatch.setattr(goods, "MAX_BROADCAST_CHANNELS", 0)
    assert dict(
        market.rank_goods_by_desire(spark, data_sets["crowded"], steps=3).collect()
    ) == pytest.approx(broadcast_scores)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", DATA_SETS)
def test_suggest_take_corrections(spark, data_sets, name):
    reference = BruteForceMarket(data_sets[name])

    def is_literal(take):
        return take and all(char.isalpha() or char in "0123456789 " for char in take)

    literal_counts = Counter(filter(is_literal, reference.take.values()))
    matched_takes = {take for take in literal_counts if reference.accepted[take]}
    expected = Counter()
    for take in set(literal_counts) - matched_takes:
        distance, _, nearest = min(
            (edit_distance(take, other), -literal_counts[other], other)
            for other in matched_takes
        )
        expected[
            (
                take,
                literal_counts[take],
                *((nearest, distance) if distance <= 2 else (None, None)),
            )
        ] += 1
    assert (
        to_multiset(market.suggest_take_corrections(spark, reference.folder))
        == expected
    )
