"""Check that no valid regex can hang or crash a job. The pathological patterns here are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, explode, lit, rlike

from swapmeet.functions.hazards import detect_hazard
from swapmeet.functions.patterns import (
    ACCEPTS_FUNCTION,
    is_found,
    is_valid,
    needs_guard,
)
from swapmeet.functions.syntax import remove_redundant_wildcards
from swapmeet.operators.pattern_join import join_patterns
from swapmeet.plans import matching, services
from tests.compare import to_multiset
from tests.random_patterns import random_pattern, random_text
from tests.tables import NOON, add_rows, offer, make_topic_rows

LONG_GIVE = "old saw " * 2125
GIVE_OFFERS = [
    ("long", 1, LONG_GIVE, "tent"),
    ("short", 2, "sawaxe", "tent"),
    ("loud", 3, "!" + "x" * 60, "tent"),
]
TAKE_PATTERNS = {
    "deep": r"^(\w|\s)+$",
    "loose": r"(.\s?)+$",
    "endless": "(.{1,3}){1,50}!",
    "plain": "(saw|axe)+",
}
PATTERN_OFFERS = [(guid, 9, "tent", take) for guid, take in TAKE_PATTERNS.items()]
EXPECTED_MATCHES = [
    ("deep", "short"),
    ("loose", "loud"),
    ("loose", "short"),
    ("plain", "long"),
    ("plain", "short"),
]
STREAM_GUID_COLUMNS = ["streamOfferGuid", "dbOfferGuid"]


def make_stored_offer_rows(offers: list[tuple]) -> list[tuple]:
    return [(doc_id, *fields, NOON) for doc_id, fields in enumerate(offers)]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("job", "guids", "posted"),
    [
        (services.match_offer_stream, STREAM_GUID_COLUMNS, PATTERN_OFFERS),
        (services.match_offer_stream_snapshot, STREAM_GUID_COLUMNS, PATTERN_OFFERS),
        (services.match_recent_offers, STREAM_GUID_COLUMNS, PATTERN_OFFERS),
        (
            services.match_fresh_offers,
            ["b_guid", "a_guid"],
            GIVE_OFFERS + PATTERN_OFFERS,
        ),
    ],
)
def test_matcher_publishes_matches_and_reports_undecided_patterns(
    spark, tmp_path, job, guids, posted
):
    offers = make_stored_offer_rows(GIVE_OFFERS + [("other", 4, "pot", "pan")] * 100)
    topic_rows = make_topic_rows(*[offer(*fields) for fields in posted])
    data_dir = add_rows(
        tmp_path, stored_offers=offers, stored_users=[], offer_topic=topic_rows
    )
    assert (
        sorted(job(spark, data_dir, f"{tmp_path}/out").select(*guids).collect())
        == EXPECTED_MATCHES
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_offers").select(
        "offer_guid", "reason"
    )
    assert to_multiset(rejected_df) == {
        (guid, "undecided_pattern"): 1 for guid in ("deep", "loose", "endless")
    }


def test_pattern_join_returns_matches_and_reports_undecided_patterns(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        stored_offers=make_stored_offer_rows(GIVE_OFFERS + PATTERN_OFFERS),
        offer_topic=[],
    )
    pairs_df = matching.accepted_term_pairs(spark, data_dir, f"{tmp_path}/out")
    give_by_guid = {guid: give for guid, _, give, _ in GIVE_OFFERS}
    assert to_multiset(pairs_df.filter("give != 'tent'")) == {
        (TAKE_PATTERNS[take_guid], give_by_guid[give_guid]): 1
        for take_guid, give_guid in EXPECTED_MATCHES
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_patterns")
    assert to_multiset(rejected_df) == {
        (TAKE_PATTERNS[guid], "undecided_pattern"): 1
        for guid in ("deep", "loose", "endless")
    }


def test_pair_is_undecided_only_if_no_alternative_matches(spark, caplog):
    word_pattern = r"(\w+ ?)*?sajusuyax viewfinder"
    backtracking_pattern = TAKE_PATTERNS["endless"]
    takes_df = spark.createDataFrame(
        enumerate([word_pattern, backtracking_pattern, f"{backtracking_pattern}|old"]),
        "take_id long, take string",
    )
    gives_df = spark.createDataFrame(
        [(0, "old sajusuyax viewfinder!"), (1, "pot")], "give_id long, give string"
    )
    join_result = join_patterns(takes_df, gives_df, max_constant_patterns=0)
    assert to_multiset(join_result.pairs.select("take_id", "give_id")) == {(2, 0): 1}
    assert to_multiset(join_result.undecided.select("take_id", "give_id")) == {
        (0, 0): 1,
        (1, 0): 1,
    }
    assert "2 pairs of texts were left out" in caplog.text


def test_guarded_search_agrees_with_rlike(spark):
    rng = random.Random(1)
    takes = [random_pattern(rng) for _ in range(12_000)] + [
        r"(a)+\Qb)",
        "(?x)(a)+ # b)",
        r"(a)+\1",
        "(?<=b)(a)*$",
    ]
    texts = lit([random_text(rng) for _ in range(30)] + ["ab)", "aa", "ba\n"])
    guarded_df = spark.createDataFrame(
        [(take,) for take in takes], "take string"
    ).filter(needs_guard(col("take")))
    pairs_df = (
        guarded_df.filter(is_valid(col("take")))
        .checkpoint()
        .withColumn("give", explode(texts))
    )
    outcomes = to_multiset(
        pairs_df.select(is_found(col("take"), col("give")), rlike("give", "take"))
    )
    assert outcomes[True, False] == outcomes[False, True] == 0
    assert (
        outcomes[True, True] > 10 * outcomes[None, True] and outcomes[True, True] > 500
    )


def test_detect_hazard_distinguishes_ambiguous_from_safe_repetition(spark):
    safe_patterns = [
        "(saw|axe)+",
        "(red |blue )*bike",
        "(?:saw|sander)+",
        "(saws? )+",
        r"(\w+ )?saw",
        "(a~)+",
    ]
    expected = dict.fromkeys(safe_patterns)
    expected |= dict.fromkeys(["(.{1,3}){1,50}!", r"(.\s?)+$"], "nested_repeat")
    expected |= dict.fromkeys(
        ["(a|aa)+!", "(aa|b|a)+!", "(?i)(a|A)+!"], "repeated_choice"
    )
    takes_df = spark.createDataFrame([(take,) for take in expected], "take string")
    assert (
        dict(takes_df.select("take", detect_hazard(col("take"))).collect()) == expected
    )


def test_chained_quantifiers_are_simplified_or_left_undecided(spark):
    word_pattern = r"\w*\s*" * 8 + "saw"
    wildcard_pattern = ".*" * 7 + "saw"
    cases = [
        (word_pattern, "old hand saw", True),
        (word_pattern, "old axe", False),
        (word_pattern, "o" * 100 + "! saw", None),
    ]
    cases += [
        (wildcard_pattern, "o" * 5000 + " saw", True),
        (wildcard_pattern, "o" * 5000 + " Saw", False),
    ]
    cases_df = spark.createDataFrame(
        [case[:2] for case in cases], "take string, give string"
    )
    assert cases_df.select("*", is_found(col("take"), col("give"))).collect() == cases


def test_removing_redundant_wildcards_preserves_match_results(spark):
    rng = random.Random(2)
    tokens = [
        *[".*"] * 8,
        *"ab.*+?|()[]^$-\\ #",
        "(?x)",
        "(?s)",
        "(?>",
        "{2}",
        r"\Q",
        r"\E",
        r"\c",
        r"\1",
    ]
    takes = [
        ("".join(rng.choices(tokens, k=rng.randint(2, 7))),) for _ in range(20_000)
    ]
    texts = lit(["".join(rng.choices("ab.*\n ", k=size % 6)) for size in range(30)])
    take = col("take")
    simplified_take = remove_redundant_wildcards(col("take"))
    changed_df = (
        spark.createDataFrame(takes, "take string")
        .filter(is_valid(take) & (simplified_take != take))
        .checkpoint()
    )
    outcomes = to_multiset(
        changed_df.withColumn("give", explode(texts)).select(
            rlike("give", take), rlike("give", simplified_take)
        )
    )
    assert set(outcomes) == {(True, True), (False, False)}


def test_accepts_sql_function_handles_stack_overflow(spark):
    cases = [
        (TAKE_PATTERNS["deep"], LONG_GIVE, False),
        (TAKE_PATTERNS["deep"], "old saw", True),
        (TAKE_PATTERNS["plain"], LONG_GIVE, True),
    ]
    cases += [
        (r"(a)+\Qb)", "ab)", True),
        ("(?x)(a)+ # b)", "ba", True),
        ("(a)+b", "ba", False),
    ]
    spark.sql(ACCEPTS_FUNCTION)
    cases_df = spark.createDataFrame(
        [case[:2] for case in cases], "take string, give string"
    )
    assert cases_df.selectExpr("*", "accepts(take, give)").collect() == cases
