"""Test operators against brute-force references, with thresholds low enough to exercise the large-data code paths."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, md5, when

from swapmeet.functions.times import HOUR, floor_div, timestamp_literal, month_before
from swapmeet.operators.allocation import allocate_partners
from swapmeet.operators.graph.components import connected_components
from swapmeet.operators.graph.disjoint import choose_disjoint
from swapmeet.operators.graph.strong_components import strongly_connected_components
from swapmeet.operators.joins import bloom_prefilter
from swapmeet.operators.market import Market
from swapmeet.operators.ordered import (
    with_following_aggregates,
    with_row_number,
    with_preceding_aggregates,
)
from swapmeet.operators.periods import max_value_as_of
from swapmeet.operators.spacing import throttle_events
from swapmeet.operators.spelling import suggest_spellings
from tests.brute_force import (
    edit_distance,
    select_greedily,
    find_strongly_connected_components,
)
from tests.compare import to_multiset
from tests.tables import minutes_after_noon


def collect_clusters(components_df) -> set[frozenset]:
    groups = defaultdict(set)
    for node, component in components_df.collect():
        groups[component] |= {node, component}
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def test_route_count_scales_with_offers_not_one_way_pairs(spark):
    id_col = col("id")
    item_name = concat(lit("thing "), md5(id_col.cast("string")))
    offers_df = spark.range(6000).select(
        id_col.alias("doc_id"),
        id_col.alias("user_id"),
        when(id_col % 3 == 0, "voucher").otherwise(item_name).alias("give"),
        when(id_col % 3 == 1, concat(item_name, lit("|voucher")))
        .otherwise("thing")
        .alias("take"),
    )
    assert Market(offers_df).routes().count() <= 4 * 6000


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
    )
    assert filtered_df.filter(col("id") % 100 == 0).count() == 1000
    assert filtered_df.count() < 1010


def test_running_aggregates_span_block_boundaries(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaab"), position, rng.randrange(-50, 50))
        for position in rng.sample(range(-300, 300), 200)
    ]
    df = spark.createDataFrame(rows, "key string, place long, value long")
    value = col("value")
    window_args = ["key"], floor_div(col("place"), 16), ["place"]
    preceding_df = with_preceding_aggregates(
        df, *window_args, total=(F.sum, value), top=(F.max, value)
    )
    result_df = with_following_aggregates(
        preceding_df, *window_args, low=(F.min, value)
    )

    def compute_expected(key, position):
        preceding = [v for k, p, v in rows if k == key and p < position]
        following = [v for k, p, v in rows if k == key and p > position]
        return (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert to_multiset(result_df) == Counter(
        (*row, *compute_expected(*row[:2])) for row in rows
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = with_row_number(spark.range(300_000), [desc("id")], "position")
    assert numbered_df.select((col("id") + col("position"))).distinct().collect() == [
        (300_000,)
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("links_per_merge", [40, 10_000])
def test_connected_components(spark, links_per_merge):
    rng = random.Random(5)
    nodes = rng.sample(range(-(10**12), 10**12), 900)
    chain = nodes[:400]
    star = nodes[400:600]
    other_nodes = nodes[600:]
    edges = [*zip(chain, chain[1:]), *[(max(star), node) for node in star]]
    edges += [rng.choices(other_nodes, k=2) for _ in range(150)]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_merge
    )
    assert collect_clusters(result_df) == find_strongly_connected_components(
        [*edges, *map(reversed, edges)]
    )
    assert all(component < node for node, component in result_df.collect())


@pytest.mark.concurrent
@pytest.mark.parametrize("max_part_rows", [3, 10_000])
def test_strongly_connected_components(spark, max_part_rows):
    rng = random.Random(5)
    cycle = [(node, (node + 1) % 200) for node in range(200)]
    chained_cycles = [
        edge
        for n in range(200, 230, 2)
        for edge in [(n, n + 1), (n + 1, n), (n, n + 2)]
    ]
    edges = [
        *cycle,
        (0, 200),
        *chained_cycles,
        *[tuple(rng.choices(range(230, 300), k=2)) for _ in range(110)],
    ]
    result_df = strongly_connected_components(
        spark.createDataFrame(edges, "source long, target long"), max_part_rows
    )
    assert collect_clusters(result_df) == find_strongly_connected_components(edges)


@pytest.mark.concurrent
@pytest.mark.parametrize("max_part_rows", [4, 10_000])
@pytest.mark.parametrize("members", [["a", "b"], ["a", "b", "c"]])
def test_choose_disjoint(spark, members, max_part_rows):
    rng = random.Random(5)
    chain = [tuple(range(start, start + len(members))) for start in range(100, 115)]
    candidates = chain + rng.sample(list(combinations(range(50), len(members))), 90)
    candidates_df = spark.createDataFrame(candidates, members)
    selected_df = choose_disjoint(candidates_df, members, members, max_part_rows)
    assert sorted(selected_df.collect()) == select_greedily(candidates)


@pytest.mark.concurrent
@pytest.mark.parametrize("max_part_rows", [60, 100, 10_000])
def test_allocate_partners(spark, max_part_rows):
    rng = random.Random(5)

    def random_text():
        return "".join(
            rng.sample(["saw ", "axe ", "pot ", "pan "], rng.choice([1, 1, 2]))
        )

    doc_ids = sorted(rng.sample(range(2**60, 2**60 + 1000), 150))
    offers = [
        (doc_id, rng.choice([1, 1, 1, 2, 3]), random_text(), random_text())
        for doc_id in doc_ids
    ]
    candidates = [
        (a[0], b[0])
        for a, b in combinations(offers, 2)
        if a[1] != b[1] and a[3] in b[2] and b[3] in a[2]
    ]
    offers_df = spark.createDataFrame(
        offers, "doc_id long, user_id long, give string, take string"
    )
    allocated_df = allocate_partners(offers_df, max_part_rows).select(
        "a_doc_id", "b_doc_id"
    )
    assert sorted(allocated_df.collect()) == select_greedily(candidates)


def test_allocation_does_not_materialize_pairs_of_duplicate_offers(spark):
    id_col = col("id")
    skewed_user_id = when(id_col < 50_000, 0).otherwise(id_col).alias("user_id")
    text_cols = lit("voucher").alias("give"), lit("voucher").alias("take")
    allocated_df = allocate_partners(
        spark.range(120_000).select(id_col.alias("doc_id"), skewed_user_id, *text_cols)
    )
    assert to_multiset(allocated_df.select(col("b_doc_id") - col("a_doc_id"))) == {
        (50_000,): 50_000,
        (1,): 10_000,
    }


@pytest.mark.concurrent
@pytest.mark.parametrize("max_fold", [20, 10_000])
def test_throttle_events(spark, max_fold):
    rng = random.Random(5)
    events = [
        (
            rng.choice(["hot"] * 30 + ["a", "b"]),
            minutes_after_noon(5 * rng.randrange(500)),
        )
        for _ in range(400)
    ]
    expected = set()
    for key in ("hot", "a", "b"):
        timestamps = sorted(ts for event_key, ts in events if event_key == key)
        emitted = accumulate(
            timestamps,
            lambda last_ts, ts: (
                ts
                if ts - last_ts >= minutes_after_noon(60) - minutes_after_noon(0)
                else last_ts
            ),
        )
        expected |= {(key, ts) for ts in emitted}
    result_df = throttle_events(
        spark.createDataFrame(events, "key string, ts timestamp"), "key", HOUR, max_fold
    )
    assert to_multiset(result_df) == Counter(expected)


@pytest.mark.concurrent
@pytest.mark.parametrize("few_periods", [0, 20, 10_000])
def test_max_value_as_of(spark, few_periods):
    rng = random.Random(5)

    def random_key():
        return rng.choice(["hot"] * 12 + ["a", "b"])

    starts = [rng.randrange(300) for _ in range(100)]
    periods = [
        (
            random_key(),
            minutes_after_noon(start),
            minutes_after_noon(start + rng.randrange(-1, 9)),
            value,
        )
        for value, start in enumerate(starts)
    ]
    periods += [
        ("hot", None, minutes_after_noon(3), -1),
        ("hot", minutes_after_noon(290), None, -2),
        ("a", None, None, -3),
    ]
    points = [
        (random_key(), minutes_after_noon(rng.randrange(-5, 320))) for _ in range(400)
    ]

    def get_values_as_of(key, ts):
        return [
            v
            for k, start, end, v in periods
            if k == key and (start or ts) <= ts and (not end or ts < end)
        ]

    values_by_point = {point: get_values_as_of(*point) for point in points}
    result_df = max_value_as_of(
        spark.createDataFrame(points, "key string, ts timestamp"),
        spark.createDataFrame(
            periods, "key string, valid_from timestamp, valid_to timestamp, value long"
        ),
        ["key"],
        "value",
        few_periods,
    )
    assert to_multiset(result_df) == Counter(
        (*point, max(values)) for point, values in values_by_point.items() if values
    )


def test_suggest_spellings_for_short_and_long_texts(spark):
    rng = random.Random(5)

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "a", "é", "𠮷"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    base_texts = [
        "".join(rng.choices("abé𠮷 ", k=size))
        for size in [1, 2, 3, 5, 9, 29, 30, 31, 32, 33, 34, 35, 36, 70]
    ]
    vocabulary = {
        add_typos(base_text): rng.randint(1, 2) for base_text in base_texts * 4
    } | dict.fromkeys(base_texts, 1)
    misspelt = {add_typos(base_text) for base_text in base_texts * 10} - set(vocabulary)
    nearest = {
        text: min(
            (edit_distance(text, term), -vocabulary[term], term) for term in vocabulary
        )
        for text in misspelt
    }
    result_df = suggest_spellings(
        spark.createDataFrame([(text,) for text in misspelt], "text string"),
        spark.createDataFrame(list(vocabulary.items()), "text string, uses long"),
    )
    assert to_multiset(result_df) == Counter(
        (text, term, distance)
        for text, (distance, _, term) in nearest.items()
        if distance <= 2
    )


def test_month_before_preserves_time_and_clamps_day(spark):
    cases = {
        "2024-03-31T01:30": "2024-02-29T01:30",
        "2024-01-01T00:00": "2023-12-01T00:00",
    }
    assert all(
        spark.range(1)
        .select(
            *[
                month_before(timestamp_literal(a)) == timestamp_literal(b)
                for a, b in cases.items()
            ]
        )
        .first()
    )
