"""Test the pattern join against a brute-force cross join of patterns and texts."""

import random

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    explode,
    forall,
    lit,
    regexp_extract_all,
    rlike,
)

from swapmeet.functions.literals import fold_case, extract_literal_outlines, pieces
from swapmeet.functions.patterns import accepts, is_invalid, is_valid
from swapmeet.operators.pattern_join import join_patterns
from tests.random_patterns import random_pattern, random_text


def make_terms_df(spark, col_name, texts):
    return spark.createDataFrame(
        list(enumerate(sorted(set(texts)))), f"{col_name}_id long, {col_name} string"
    )


def brute_force_pattern_join(takes_df, gives_df):
    valid_df = takes_df.filter(is_valid(col("take"))).checkpoint()
    exploded_texts = explode(lit([row.give for row in gives_df.collect()]))
    return valid_df.select("take", exploded_texts.alias("give")).filter(
        rlike("give", "take")
    )


def assert_same_pairs(takes_df, gives_df, **options):
    result_df = (
        join_patterns(takes_df, gives_df, **options)
        .pairs.select("take", "give")
        .checkpoint()
    )
    expected_df = brute_force_pattern_join(takes_df, gives_df).checkpoint()
    assert expected_df.exceptAll(result_df).take(5) == []
    assert result_df.exceptAll(expected_df).take(5) == []
    return result_df.count()


@pytest.mark.concurrent
@pytest.mark.parametrize("seed", [1, 2])
def test_join_agrees_with_brute_force_on_random_patterns(spark, seed):
    rng = random.Random(seed)
    patterns = [random_pattern(rng) for _ in range(30_000)]
    texts = [random_text(rng) for _ in range(250)]
    assert (
        assert_same_pairs(
            make_terms_df(spark, "take", patterns), make_terms_df(spark, "give", texts)
        )
        > 100_000
    )


def test_matching_text_contains_all_literals_of_at_least_one_outline(spark):
    rng = random.Random(3)
    takes_df = make_terms_df(
        spark, "take", [random_pattern(rng) for _ in range(30_000)]
    ).filter(is_valid(col("take")))
    texts = lit([random_text(rng) for _ in range(250)])
    candidates_df = (
        takes_df.withColumn("outlines", extract_literal_outlines(col("take")))
        .checkpoint()
        .withColumn("give", explode(texts))
    )

    def contains_all_literals(outline):
        return forall(
            pieces(outline, 1),
            lambda literal: fold_case(col("give")).contains(literal.cast("string")),
        )

    assert (
        candidates_df.filter(
            rlike("give", "take") & ~exists("outlines", contains_all_literals)
        ).take(5)
        == []
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("max_constant_patterns", [0, 64])
def test_join_handles_patterns_without_literals(spark, max_constant_patterns):
    takes_df = make_terms_df(
        spark,
        "take",
        [rf"\d{{{digits}}}" for digits in range(1, 6)] + ["", "^$", "saw"],
    )
    gives_df = make_terms_df(
        spark, "give", ["", "saw"] + [str(7**power) for power in range(40)]
    )
    assert (
        assert_same_pairs(
            takes_df, gives_df, max_constant_patterns=max_constant_patterns
        )
        > 200
    )


def test_join_finds_matches_at_end_of_long_text(spark):
    takes_df = make_terms_df(
        spark,
        "take",
        ["acme saw$", "^acme", "(?iu)GRÖSSE|größe", "自転車", "x" * 3000 + "|acme"],
    )
    gives_df = make_terms_df(
        spark, "give", ["état neuf " * 5000 + "自転車 Größe acme saw"]
    )
    assert assert_same_pairs(takes_df, gives_df) == 4


def test_id_collisions_do_not_affect_results(spark):
    takes_df = make_terms_df(
        spark, "take", ["saw", "axe|pot", "^tent", ".", "(bad"]
    ).withColumn("take_id", lit(1))
    gives_df = make_terms_df(
        spark, "give", ["saw", "axe", "pot saw", "old tent"]
    ).withColumn("give_id", lit(2))
    assert assert_same_pairs(takes_df, gives_df) == 8


def test_extracts_literals_from_common_patterns(spark):
    expected = {
        "acme saw": [["ACME SAW"]],
        "acme saw|zeta axe": [["ACME SAW"], ["ZETA AXE"]],
        "^(used )?[Aa]cme saw$": [["CME SAW"]],
        "(?i)Acme.*Saw": [["ACME", "SAW"]],
        r"\bacme\s+saws?\b": [["ACME", "SAW"]],
        r"acme [a-z]\d{2,3}": [["ACME "]],
        "(new|old) (?:acme|zetamax) saw": [[" ACME SAW"], [" ZETAMAX SAW"]],
        "(acme (saw|axe)|tent)": [["ACME "], ["TENT"]],
        r"\Qacme saw\E": [["ACME SAW"]],
        "saw(?! blade)": [["SAW"], ["SAW BLADE"]],
        r"saw|\d": [["SAW"], []],
        r"saw\b{g}s": [["SAW", "S"]],
        "(?x) s a w": [[]],
        "(?!axe)(?!{2}saw)": [[]],
    }
    rows = (
        make_terms_df(spark, "take", expected)
        .select("take", extract_literal_outlines(col("take")))
        .collect()
    )
    assert {
        take: [
            [literal for literal in outline.split(".") if literal]
            for outline in outlines
        ]
        for take, outlines in rows
    } == expected


def test_fold_case_covers_java_case_insensitive_matches(spark):
    cased_chars = [
        chr(code_point)
        for code_point in range(0x1F000)
        if chr(code_point).lower() != chr(code_point).upper()
    ]
    letters_df = make_terms_df(spark, "letter", cased_chars).repartition(8)
    case_variants = regexp_extract_all(
        lit("".join(cased_chars)), concat(lit("(?iu)"), "letter"), 0
    )
    variants_df = letters_df.withColumn("give", explode(case_variants))
    assert variants_df.count() > len(cased_chars)
    assert (
        variants_df.filter(fold_case(col("letter")) != fold_case(col("give"))).collect()
        == []
    )


def test_take_pattern_matching_and_validation(spark):
    cases = [
        ("", "x", True, False),
        ("", "", True, False),
        ("b", "abc", True, False),
        ("B", "abc", False, False),
        ("^b", "abc", False, False),
        ("(", "(", False, True),
        (None, "x", False, False),
        ("x", None, False, False),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "take string, give string")
    assert (
        df.select(
            "*", accepts(col("take"), col("give")), is_invalid(col("take"))
        ).collect()
        == cases
    )
