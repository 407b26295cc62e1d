"""Test mutual offer matching against a brute-force reference and on inputs too large for brute force."""

import random
import re

import pytest
from pyspark.sql.functions import col, concat, explode, lit, md5, substring, when

from swapmeet.functions.patterns import accepts
from swapmeet.operators.matching import (
    OfferIndex,
    MatchRule,
    build_offer_indexes,
    match_batch,
    match_offers,
    match_within,
    match_offer_groups,
)
from swapmeet.operators.pattern_join import prefilter_by_patterns
from swapmeet.operators.probes import count_ngrams, with_probes, with_text_ngrams
from tests.random_patterns import random_pattern, random_text

OFFER_SCHEMA = "id long, user long, give string, take string"


def ids(pairs_df):
    return sorted(pairs_df.select("a.id", "b.id").collect())


def is_mutual_match(a, b) -> bool:
    return bool(a[2] and b[2] and re.search(a[3], b[2]) and re.search(b[3], a[2]))


def make_skewed_offers(size: int) -> list[tuple]:
    """Generate skewed offers in which one frequent give value matches many distinct take patterns."""
    rng = random.Random(5)

    def random_item():
        return f"item{rng.randrange(40)}x"

    def random_give():
        return rng.choice(["voucher", random_item(), random_item(), None])

    def random_take():
        return rng.choice(
            [f"{random_item()}|voucher", random_item(), "item", "Voucher", r"\d\d", ""]
        )

    return [
        (offer_id, rng.randrange(3), random_give(), random_take())
        for offer_id in range(size)
    ]


def make_brand_name(id_col):
    return md5(id_col.cast("string"))


@pytest.mark.concurrent
@pytest.mark.parametrize("max_bucket_kinds", [0, 3, 256])
def test_matching_agrees_with_brute_force_on_skewed_offers(spark, max_bucket_kinds):
    offers = make_skewed_offers(700)
    offers_df = spark.createDataFrame(offers, OFFER_SCHEMA)
    rule = MatchRule(max_bucket_kinds=max_bucket_kinds)
    expected = [(a[0], b[0]) for a in offers for b in offers if is_mutual_match(a, b)]
    assert ids(match_offers(offers_df, offers_df, rule)) == expected
    assert ids(match_within(offers_df, "id", rule)) == [
        (a, b) for a, b in expected if a < b
    ]
    group_pairs = match_offer_groups(
        *build_offer_indexes(offers_df, offers_df, rule)
    ).collect()
    assert sum(a.copies * b.copies for a, b in group_pairs) == len(expected)


@pytest.mark.concurrent
@pytest.mark.parametrize("max_bucket_kinds", [2, 256])
def test_matching_agrees_with_brute_force_on_random_patterns(spark, max_bucket_kinds):
    rng = random.Random(max_bucket_kinds)
    texts = sorted({random_text(rng) for _ in range(60)})
    offers = [
        (offer_id, 1, rng.choice(texts), random_pattern(rng))
        for offer_id in range(2500)
    ]
    offers_df = spark.createDataFrame(offers, OFFER_SCHEMA)
    candidates_df = offers_df.select("id", "take", explode(lit(texts)).alias("text"))
    accepted = set(
        map(
            tuple,
            candidates_df.filter(accepts(col("take"), col("text")))
            .select("id", "text")
            .collect(),
        )
    )
    expected = [
        (a[0], b[0])
        for a in offers
        for b in offers
        if (a[0], b[2]) in accepted and (b[0], a[2]) in accepted
    ]
    assert len(expected) > 10_000
    assert (
        ids(
            match_offers(
                offers_df, offers_df, MatchRule(max_bucket_kinds=max_bucket_kinds)
            )
        )
        == expected
    )


def test_match_rule_filters_on_same_and_different_columns(spark):
    offers = make_skewed_offers(150)
    df = spark.createDataFrame(offers, OFFER_SCHEMA)
    matches = [(a, b) for a in offers for b in offers if is_mutual_match(a, b)]
    assert ids(match_offers(df, df, MatchRule(same=("user",)))) == [
        (a[0], b[0]) for a, b in matches if a[1] == b[1]
    ]
    assert ids(match_within(df, "id", MatchRule(different=("user",)))) == [
        (a[0], b[0]) for a, b in matches if a[1] != b[1] and a[0] < b[0]
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "takes",
    [
        ["item7x", "item1.x|voucher"],
        [r"[1-3]\d", "item7x"],
        [rf"\d{{{n}}}|item7x" for n in range(1, 70)],
        ["("],
    ],
    ids=["worded", "wordless", "many wordless", "invalid"],
)
def test_match_batch_finds_all_matches_for_small_batch(spark, takes):
    stored = make_skewed_offers(1500)
    batch = [(offer_id, 1, "item12x", take) for offer_id, take in enumerate(takes)]
    result_df = match_batch(
        spark.createDataFrame(batch, OFFER_SCHEMA),
        len(batch),
        spark.createDataFrame(stored, OFFER_SCHEMA),
    )
    assert ids(result_df) == [
        (a[0], b[0])
        for a in batch
        for b in stored
        if a[3] != "(" and is_mutual_match(a, b)
    ]


def test_prefilter_prunes_most_stored_offers_for_small_batch(spark):
    stored_df = spark.range(20_000).select(
        "id", concat(make_brand_name(col("id")), lit(" saw")).alias("give")
    )
    batch_index = OfferIndex.of(
        spark.range(10).select(
            lit("axe").alias("give"), make_brand_name(col("id")).alias("take")
        )
    )
    candidate_ids = {
        row.id
        for row in prefilter_by_patterns(
            stored_df, batch_index.kinds, batch_index.kind_count
        ).collect()
    }
    assert candidate_ids >= set(range(10)) and len(candidate_ids) < 200


def test_pattern_probes_use_rarest_ngrams(spark):
    take = concat(substring(make_brand_name(col("id")), 1, 8), lit(".*kaleidoscope"))
    groups_df = OfferIndex.of(
        spark.range(2000).select(
            lit("old kaleidoscope").alias("give"), take.alias("take")
        )
    ).kinds
    probes_df = with_probes(groups_df, count_ngrams(groups_df))
    assert with_text_ngrams(probes_df).filter(col("gram") == col("probe")).count() == 0


def test_matching_does_not_materialize_one_way_pairs(spark):
    id_col = col("id")
    bicycle = concat(make_brand_name(id_col), lit(" bicycle"))
    # Every voucher offer accepts every bicycle, giving billions of one-way pairs. The reverse patterns are near misses.
    offers_df = spark.range(120_000).select(
        "id",
        when(id_col % 2 == 0, bicycle)
        .otherwise(concat(lit("gift voucher "), id_col))
        .alias("give"),
        when(id_col == 0, "voucher 7$")
        .when(id_col % 2 == 0, "Gift Voucher")
        .otherwise("bicycle")
        .alias("take"),
    )
    assert ids(match_within(offers_df, "id")) == [(0, 7)]


def test_matching_handles_long_repetitive_texts(spark):
    offers = [
        (0, 1, "a" * 200_000 + " saw", "bbb axe$"),
        (1, 2, "b" * 200_000 + " axe", "aaa"),
        (2, 3, "aaa", "bbb"),
    ]
    offers += [(3, 4, "a" * 200_000, "bbb")]
    assert ids(match_within(spark.createDataFrame(offers, OFFER_SCHEMA), "id")) == [
        (0, 1),
        (1, 2),
        (1, 3),
    ]
